"""Running Structured Streaming queries with one checkpoint per query.

Production runs use a processing-time trigger (8 seconds by default, the
feed's batch interval); catch-up runs and tests use ``availableNow``, which
processes everything present and stops. Either way the checkpoint records
source offsets and operator state, so a stopped query resumes where it was
without losing or double-counting records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cinemetric.plans.store import BatchLog, KeyedTable

AVAILABLE_NOW = "availableNow"
DEFAULT_INTERVAL = "8 seconds"


def start(stream: DataFrame, checkpoint: str, *, output_mode: str = "append",
          sink_path: str | None = None, sink_format: str = "parquet",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          trigger: str = AVAILABLE_NOW, query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a file sink or a ``foreachBatch`` function."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if query_name:
        writer = writer.queryName(query_name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def upsert_each_batch(store: KeyedTable,
                      preview: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function replacing the batch's keys in ``store``.

    A batch replayed after a failure replaces its keys with the same rows again.
    ``preview`` prints the first rows of each batch to the console.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if preview:
            batch.show(10, truncate=False)
        store.upsert(batch)
    return write


def append_each_batch(log: BatchLog, preview: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding each batch to ``log`` once; ``preview`` as above."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if preview:
            batch.show(10, truncate=False)
        log.append(batch, batch_id)
    return write
