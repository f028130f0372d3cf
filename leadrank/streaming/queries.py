"""Helpers for starting checkpointed streaming queries and deduplicating streams."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadrank.sources.output import Output

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    writer: DataStreamWriter, output: Output, name: str, interval: str | None
) -> StreamingQuery:
    """Start the query that maintains table ``name``, with its checkpoint next to that table.

    ``interval`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes
    the available data and stops. State is stored on disk in RocksDB unless the session configures
    its own state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", output.path(f"{name}_progress")
    )
    conf = output.spark.conf
    if conf.get(STATE_STORE_SETTING, None):
        return writer.start()
    # A query copies the session config on start, so the override can be unset afterwards.
    conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE_SETTING)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null column ``key``, however late the duplicates arrive.

    There is no watermark, because late rows must still be processed; the state holds only the keys.
    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the
    shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
