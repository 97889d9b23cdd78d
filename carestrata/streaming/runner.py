"""Write a stream to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carestrata.sources.store import PendingVersion, TableStore, Version

BatchHandler = Callable[[DataFrame, PendingVersion], None]

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    source: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Apply `handler` to each micro-batch and atomically commit all the tables it writes.

    The stream stops after processing the available data, unless `every` sets a trigger interval (such as
    "1 minute"). Spark replays the last micro-batch after a crash; each commit records its batch ID, so a
    replay is detected and skipped. Small parts are compacted as the stream runs so they do not accumulate.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        query_id = store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        committed_query_id, committed_batch_id = draft.facts.get(
            "stream", (query_id, -1)
        )
        if committed_query_id != query_id:
            raise RuntimeError(
                f"The stream's checkpoint under {store.root} was lost; start again in a new place"
            )
        if batch_id > committed_batch_id:
            handler(batch, draft)
            draft.merge_small_parts()
            draft.commit(stream=(query_id, batch_id))

    writer = source.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def process_available(
    source: DataFrame, store: TableStore, handler: BatchHandler
) -> Version:
    """Process all new data and return the latest version. Create empty tables if there has been no input yet."""
    start_stream(source, store, handler).awaitTermination()
    draft = store.draft()
    if draft.tables:
        return store.latest()
    handler(store.spark.createDataFrame([], source.schema).limit(0), draft)
    return draft.commit()
