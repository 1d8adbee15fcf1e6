"""Streaming jobs that update warehouse tables as new files arrive.

Retail data can arrive months late and late rows must not be dropped, so no watermark could safely expire state.
The streams are therefore stateless, and micro-batches never rewrite existing keys or date partitions. Sales are
checked only against existing rows for the same dates. Product and stock changes are appended to a changelog, from
which a view derives the current state.

In a SQL warehouse, appends are visible before the batch's bookmark is committed, so every stream is also idempotent.
"""
