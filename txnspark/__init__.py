"""txnspark: bank-statement analytics as composable Spark DataFrame jobs.

The package turns statement files and statement-line feeds into one clean,
de-duplicated transaction table, categorises and summarises it, and answers
batches of plain-language questions with filtered nearest-neighbour search.

Layout:

* ``functions``  column expressions (text cleaning, money, dates, keyword
  rules, question phrases); pure built-ins, no Python on executors.
* ``operators``  DataFrame -> DataFrame building blocks (validity rules,
  de-duplication, global sequencing, aggregates, top-k, vector search).
* ``sources``    reading tables and statement files, writing sinks.
* ``plans``      end-to-end jobs over a folder of tables.
* ``streaming``  the continuous variants of the ingest, ledger and search jobs.
"""

__version__ = "0.1.0"
