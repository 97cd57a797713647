"""Starting micro-batch jobs and running them to completion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

LIVE_TRIGGER = {"processingTime": "3 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` on every micro-batch of ``stream``.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict: every 3 seconds
    by default, or ``BACKFILL_TRIGGER`` to process what is there and stop.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def preview(stream: DataFrame, rows: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch of ``stream`` (up to ``rows`` rows) to the console, for watching a job."""
    return (stream.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
            .outputMode("append").trigger(**(trigger or LIVE_TRIGGER)).start())
