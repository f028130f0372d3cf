"""Streaming sinks with exactly-once semantics across query restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from leadrank.sources.output import JSON_DIALECT, Output
from leadrank.streaming.keyed_table import KeyedTable
from leadrank.streaming.queries import start


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def append_stream(
    output: Output, name: str, df: DataFrame, file_format: str, interval: str | None
) -> LiveTable:
    """Append a stream to a folder of files, using the file sink's commit log."""
    options = JSON_DIALECT if file_format == "json" else {}
    writer = df.writeStream.format(file_format).options(
        **options, path=output.path(name)
    )
    read_output = partial(
        output.spark.read.load, output.path(name), file_format, df.schema
    )
    return LiveTable(start(writer, output, name, interval), read_output)


def upsert_stream(
    output: Output,
    name: str,
    agg_df: DataFrame,
    key_cols: Sequence[str],
    interval: str | None,
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate into a keyed table."""
    table = KeyedTable(output, name, key_cols, agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(start(writer, output, name, interval), table.read)
