"""Structured Streaming jobs that keep tables, KPIs, answers and the search index up to date.

Each ``start_*`` function takes a streaming DataFrame and an output directory, stores its checkpoint there and
returns the running query. By default a query processes the available data and stops; pass a trigger interval (such
as ``"1 minute"``) to keep it running. No job uses a watermark, because late data must never be dropped.
"""
