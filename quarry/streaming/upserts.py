"""Keeping a keyed table current from a stream, across restarts and replayed micro-batches.

Every micro-batch is merged into a ``KeyedTable``, which rewrites only the buckets that the batch
touches. The stream itself keeps no state, so nothing in the state store grows with the table. An
older row never replaces a newer one, and late rows are applied whenever they arrive. A batch that
is replayed after a restart has been counted by the table already and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quarry.sources.keyed import KeyedTable


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, order: Sequence[str],
                  prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge what the stream holds into ``table``, batch by batch, then stop.

    Per key the row with the greatest ``order`` wins. ``checkpoint`` names the source of the batches: a
    stream that starts with a fresh checkpoint is a new source.
    """
    rows = prepare(stream) if prepare else stream

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, order, checkpoint, batch_id)

    query = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
