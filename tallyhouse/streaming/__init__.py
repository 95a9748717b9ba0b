"""Structured Streaming jobs for incoming transactions, loans and feed messages.

Each job is a pipeline: a function from a streaming DataFrame to a configured ``DataStreamWriter``.
``runner.start`` runs one from a checkpoint, with any source and trigger. ``scheduled.STREAMS`` runs
them on an input directory, and the ``stream_*`` functions backfill them from a stored table.

Results are independent of batch boundaries, arrival order and restarts, and late rows are never
dropped.
"""
