"""Structured Streaming jobs: intraday file loading, quote ingest, quote
snapshots, the live price board and price-drop alerts.  Every job takes a
streaming DataFrame (any source with the table's columns), writes through a
checkpoint and returns the ``StreamingQuery``; a restart from the checkpoint
neither repeats nor loses input."""
