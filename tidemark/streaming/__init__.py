"""Checkpointed Structured Streaming jobs over the shop's feeds.

engine       exactly-once micro-batch steps with state kept as Parquet tables
windowed     windowed counts with lateness judged row by row in arrival order
keyed        results per key that later batches replace
keyed_state  rules over each key's recent events in Spark's keyed state
rules        the failed-login, order and receipt rules for it
jobs         the concrete jobs and their runners
"""
