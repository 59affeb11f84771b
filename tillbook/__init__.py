"""tillbook: store bookkeeping analytics on Spark.

The library turns landed ledger files and income-statement workbooks into
clean tables, and answers profit-and-loss, trend, risk and data-quality
questions over them.  Every operator is a function from DataFrame to
DataFrame; ``by`` style grouping keys let one job serve many stores.

Packages:

* ``tillbook.sources``   -- reading the stored tables, file manifests, sinks
* ``tillbook.functions`` -- shared column expressions (money, dates, names, statistics)
* ``tillbook.operators`` -- the analysis operators
* ``tillbook.plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``tillbook.streaming`` -- incremental loads on Structured Streaming
"""

__version__ = "0.1.0"
