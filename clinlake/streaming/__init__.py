"""Structured Streaming queries for ingestion and its downstream tables.

Each function starts a query and returns it. Without a trigger interval, the query processes the available data and
stops; with one, it keeps polling at that interval. Progress is checkpointed and every sink is idempotent when a
batch is replayed, so a restart neither loses nor duplicates data.
"""
