"""marketlake: equity market-data analytics on Spark.

Daily and hourly price bars, quote messages and price-board snapshots are
loaded, validated and turned into marts (returns, steady-growth screen),
alerts and monitoring reports, all as DataFrame and Structured Streaming
jobs built from Spark's own functions.  Importing the package does no work.
"""
