"""Structured Streaming jobs.

Every job reads its input with ``readStream`` and a declared schema, keeps
its progress in a checkpoint folder, and writes each micro-batch through
``foreachBatch`` into a :class:`~shoppulse.streaming.store.BatchStore`: a
Parquet table whose files are keyed by batch id, so a batch that is replayed
after a failure overwrites exactly its own output.  Readers resolve each key to
its latest (or first) version, which gives upsert semantics on plain Parquet.
"""
