"""Ready-made reports over a data folder of the shop's feeds.

Every report is a function ``report(spark, data_dir) -> DataFrame`` that reads
the feeds it needs from ``data_dir`` (one Parquet table per feed, named after
the feed) and returns a lazy DataFrame; nothing is collected.
"""
