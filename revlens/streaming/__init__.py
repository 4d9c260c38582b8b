"""Structured Streaming jobs: feed ingestion, business upserts and running aggregates.

Every query writes through ``foreachBatch`` into folders named after the
micro-batch (``<table>/batch_id=<n>``, or ``data/bucket=<k>/v=<n>`` for the
versioned business table) that a rerun of the batch replaces as a whole.
Spark replays an uncommitted batch with the same id and the same input after
a restart, so a table written this way receives each input row exactly once
however often the query is stopped and restarted from its checkpoint.
"""
