"""Score text quality with a sparse ensemble of readable rules.

Small trees over text statistics propose rules: each path from a root is a
conjunction of bounds.  A logistic model with an absolute penalty then keeps the few
rules that help and weighs them.  The result is compiled into one column expression.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.words import documents, fold, map_texts
from txnspark.session import work_root
from txnspark.sources.tables import read_table

STATISTICS = ("bytes", "words", "word_bytes", "marks", "capitals", "digits", "bars", "symbols",
              "bare_words", "different_words", "doubled_words", "different_lines")
THRESHOLD = 0.3

_MARKS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
_CAPITALS, _DIGITS, _SYMBOLS = bytes(range(65, 91)), bytes(range(48, 58)), b"#$%&*!@^~+=<>"


def statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS``: two sizes, then means and shares; all 0 for a blank text."""
    words = text.split()
    if not words:
        return (float(len(text)),) + (0.0,) * (len(STATISTICS) - 1)
    n, size = len(words), sum(map(len, words))
    lines = [line for line in text.splitlines() if line.strip()]
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / size
    return (float(len(text)), float(n), size / n, share(_MARKS), share(_CAPITALS), share(_DIGITS),
            share(b"|"), share(_SYMBOLS), sum(map(bytes.isalpha, words)) / n, len(set(words)) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every text.  A null text counts as empty."""
    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found = list(zip(*map(statistics, texts))) or [()] * len(STATISTICS)
        return pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.float64()) for x in found)],
                                          ["doc_id", *STATISTICS])

    return map_texts(docs, rows, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


class Rule(NamedTuple):
    """A conjunction of bounds, such as ``bars > 0.1 AND words <= 40.0``, and its weight."""

    condition: str
    weight: float


class RuleModel(NamedTuple):
    intercept: float
    rules: list[Rule]

    def score(self) -> Column:
        """The probability of label 1 as a column over the statistics."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(F.expr(rule.condition), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(text: str) -> list[str]:
    """Every path of the trees in a model's printed form, as a condition over ``STATISTICS``."""
    found, path = {}, []
    for line in text.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\dEe.]+)\)", line):
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"{STATISTICS[int(m[2])]} {m[3]} {m[4]}D")]
            found[" AND ".join(p[1] for p in path)] = None
    return list(found)


def fit_rules(rows: DataFrame, label: str, trees: int = 12, depth: int = 3, penalty: float = 0.001,
              seed: int = 7) -> RuleModel:
    """Fit a rule ensemble to ``label`` (0 or 1) over the columns of ``STATISTICS``.

    Training runs on all given rows.  Rows with a null label are left out; with one
    class or none the model is a constant.
    """
    rows = rows.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    n, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < ones < n:
        return RuleModel(10.0 if n and ones else -10.0 if n else 0.0, [])
    forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird", minInstancesPerNode=5)
    conditions = tree_rules(forest.fit(rows.withColumn("x", array_to_vector(F.array(*STATISTICS)))).toDebugString)
    if not conditions:
        return RuleModel(math.log(ones / (n - ones)), [])
    fired = F.array(*[F.expr(c).cast("double") for c in conditions])
    lasso = LogisticRegression(featuresCol="x", elasticNetParam=1.0, regParam=penalty, maxIter=60,
                               standardization=False)
    model = lasso.fit(rows.select("label", array_to_vector(fired).alias("x")))
    return RuleModel(float(model.intercept),
                     [Rule(c, float(w)) for c, w in zip(conditions, model.coefficients) if abs(w) > 1e-6])


def fit_quality(spark: SparkSession, measured: DataFrame, tables_dir: str) -> RuleModel:
    """Learn ``labels.quality`` from four fifths of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "quality")
    return fit_rules(measured.join(labels, "doc_id"), "quality")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and 1 where it reaches 0.3.

    Documents whose id falls into the held-out fold teach the model nothing.  Empty and
    null texts are scored by their statistics, which are all 0.
    """
    work_root(spark)
    measured = with_statistics(documents(spark, tables_dir)).checkpoint()
    score = fit_quality(spark, measured, tables_dir).score()
    return measured.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), score.alias("score"),
                           (score >= THRESHOLD).cast("int").alias("predicted"))
