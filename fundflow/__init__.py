"""Fund-flow analytics on Spark.

A per-user daily balance ledger, a user profile table, the fund's daily
yield and interbank rates go in; daily and monthly flows, active users,
city breakdowns, data-quality reports, incremental tables, streams and
trend forecasts come out.  Every analysis is a function from DataFrames to
a DataFrame, planned by Catalyst and run by Spark.

Layout:

* ``fundflow.sources``    canonical schemas, table readers, raw-line parsing,
                          CSV readers and file sinks
* ``fundflow.functions``  column expressions (date keys, strict integers,
                          text normalisation)
* ``fundflow.operators``  the analyses themselves, one module per area
* ``fundflow.plans``      ready-made queries over a data folder, with the
                          default parameters of each analysis
* ``fundflow.streaming``  Structured Streaming versions of the ledger jobs
"""

__version__ = "0.1.0"
