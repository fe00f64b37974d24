"""Structured Streaming versions of the loads and running totals.

Each job reads arriving Parquet files with ``readStream``, keeps its source
progress (and any aggregation state) in a checkpoint folder under a root the
caller names, and writes every micro-batch into an append-only change log
(:class:`tessera.streaming.changelog.ChangeLog`). The current table is the
merge of that log: per key, the entry of the latest batch or extract.
"""
