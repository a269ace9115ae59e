"""tidemark: e-commerce event analytics on Spark DataFrames and Structured Streaming.

The library turns the raw feeds of an online shop (behaviour log, web access
log, ad clicks, marketing events, logins, order events and payment receipts)
into the reports a shop's data team runs: hot items and URLs over sliding
windows, page views and unique visitors, channel and regional ad-click counts,
click-fraud filtering, failed-login alerts, order payment timeouts, late-event
accounting and payment-to-receipt reconciliation.

Layout:
  sources/    typed readers for the feeds and text-line ingestion
  functions/  column expressions (time arithmetic, visitor hashing, text)
  operators/  DataFrame -> DataFrame building blocks (windows, ranking, patterns, joins)
  plans/      ready-made reports: functions of (spark, data_dir) returning a DataFrame
  streaming/  the same reports as checkpointed Structured Streaming jobs
  sinks/      writing labelled results
"""

__version__ = "0.1.0"
