"""Checkpointed Structured Streaming jobs: price store, daily statistics, hourly
volatility and the scraper's publishing stage.

Every job writes through foreachBatch into keyed tables whose merges are idempotent,
so a micro-batch replayed after a failure or restart changes nothing twice.
"""
