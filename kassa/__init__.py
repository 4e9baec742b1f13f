"""kassa: retail sales, basket and member-graph analytics on Spark.

The package is a set of DataFrame-to-DataFrame functions plus whole jobs:

* ``kassa.functions`` - column expressions (day-first dates, product-code
  prefixes, money arithmetic, text rendering of patterns).
* ``kassa.sources`` - declared schemas, readers and writers for the sales
  exports, catalog tables and Parquet/CSV/text folders.
* ``kassa.operators`` - cleaning, reports, baskets, pattern mining and
  graph analysis, each built from Spark SQL operators.
* ``kassa.plans`` - the jobs a data team runs: each takes a Spark session and
  the folder that holds the raw tables and returns the job's result.
* ``kassa.streaming`` - Structured Streaming jobs over arriving order lines
  and store export files.
"""

__version__ = "0.1.0"
