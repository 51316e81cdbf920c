"""Helpers for starting streaming jobs against the store and replaying archived feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from squadbook.operators.joins import salt
from squadbook.scratch import materialize, new_scratch_dir, scratch_scope
from squadbook.sources.folder import StreamFolder, Tables
from squadbook.sources.store import Store

# Takes the store, the feed streams and a trigger interval, and starts the job's query.
StreamingJob = Callable[[Store, Tables, str | None], StreamingQuery]


def start(
    store: Store,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``batch_handler``.

    The handler must be idempotent. It also receives a stamp (an idempotency key) that repeats only
    when a batch is retried after a restart. The checkpoint is stored under ``name`` alongside the
    output tables, so restarting the job resumes it. ``every`` is the trigger interval; if None,
    the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            # Use the store's session, since AQE is disabled in a stateful stream's own session.
            batch_handler(materialize(batch_df, store.spark), f"{query_id}/{batch_id}")

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.location}/_progress/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def replay(
    job: StreamingJob,
    store: Store,
    archive: Tables,
    feed_names: Sequence[str],
    num_batches: int = 3,
) -> None:
    """Replay all archived responses through ``job`` in batches, out of event-time order.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    streams = StreamFolder(store.spark, new_scratch_dir(store.spark, "landing"))
    for batch_index in range(num_batches):
        for feed in feed_names:
            streams.land(
                feed,
                archive[feed].filter(salt(["fetch_id"], num_batches) == batch_index),
            )
        job(store, streams, None).awaitTermination()
