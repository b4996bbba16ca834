"""Structured Streaming jobs that keep catalogs, freshness, alerts and
profiles current as listing, footer or data rows arrive.

Each job is one streaming query with a checkpoint, whose ``foreachBatch``
writes to logs with a folder per batch (``lakeaudit.sinks.batch_log``).  A
micro-batch replayed after a failure or restart rewrites its own folders, so
rows are never lost or counted twice.
"""
