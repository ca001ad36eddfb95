"""A `foreachBatch` sink that publishes each micro-batch to a `Store` exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from settlebook.session import session_settings
from settlebook.storage.scratch import scratch_scope
from settlebook.storage.store import StagedWrite, Store
from settlebook.validation import InputError

BatchStep = Callable[[Store, DataFrame], Sequence[StagedWrite]]

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    stream: DataFrame,
    output: str,
    stage_batch: BatchStep,
    *,
    once: bool = False,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that publishes the writes staged by `stage_batch` for each micro-batch of new or updated rows.

    The batch ID is committed together with the writes, so a batch that Spark retries after a restart is not
    written twice. The checkpoint is kept inside the store because the two must stay in sync.

    Args:
        stream: The streaming DataFrame.
        output: Path of the store to update.
        stage_batch: Stages the writes for one micro-batch.
        once: Process the currently available input and then stop, as in a scheduled run.
        large_state: Keep state in RocksDB rather than on the executor heap, for state that grows with the
            number of orders. Ignored if the session already configures a state store provider.
    """
    spark = stream.sparkSession

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        published_id = store.notes.get("batch_id", -1)
        if batch_id < published_id:
            raise InputError(
                f"{output} holds batch {published_id}, but its stream checkpoint is back at {batch_id}"
            )
        if batch_id == published_id:
            # Already published, but streaming state only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                store.publish(*stage_batch(store, batch), batch_id=batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    if once:
        writer = writer.trigger(availableNow=True)
    use_rocksdb = large_state and spark.conf.get(_STATE_PROVIDER_KEY, None) is None
    with session_settings(spark, _ROCKSDB_STATE_CONFIG if use_rocksdb else {}):
        return writer.foreachBatch(publish_batch).start()
