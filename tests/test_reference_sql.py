"""Every job that states a DuckDB statement returns the same rows."""

import importlib

import pytest

from tests import sqlcheck

MODULES = ["plans.ledger", "plans.categories", "plans.dashboard", "plans.lines", "plans.search",
           "plans.reports", "plans.ingest", "plans.upsert", "plans.recurring", "plans.rollup",
           "streaming.ledger", "streaming.questions"]


def _cases():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"txnspark.{mod}")
        for attr in sorted(dir(m)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(m, name, None)):
                    out.append((mod, name))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_job_matches_reference_sql(spark, mod, name, scale):
    m = importlib.import_module(f"txnspark.{mod}")
    tables_dir = sqlcheck.data_dir(scale)
    con = sqlcheck.duck(tables_dir)
    sqlcheck.assert_same_rows(getattr(m, name)(spark, tables_dir), con, getattr(m, f"{name.upper()}_SQL"))
