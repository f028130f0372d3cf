"""A Parquet table with one current row per key, written from ``foreachBatch``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from leadrank.operators.frames import union_by_name
from leadrank.sources.folders import list_committed_tables
from leadrank.sources.output import Output

CHANGES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one folder per micro-batch: changed rows or a full snapshot.

    Reads merge the latest snapshot with subsequent changes. Folders are named by batch id and are
    only visible once committed, so failed batches are ignored and replays are idempotent. Folders
    older than the second-latest snapshot are never read again and may be expired.
    """

    output: Output
    name: str
    key: Sequence[str]
    schema: StructType

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert rows by key; apart from periodic compaction, cost scales with the changed rows."""
        prior_folders = self._live_folders(before=batch_id)
        if len(prior_folders) < CHANGES_PER_SNAPSHOT:
            self._write(changes, batch_id, "changes")
        else:
            self.replace(
                self._merge([*map(self._read_folder, prior_folders), changes]), batch_id
            )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a full snapshot of the table."""
        self._write(rows, batch_id, "snapshot")

    def read(self, before: float = float("inf")) -> DataFrame:
        """Return the current rows, or the table state before the given batch id."""
        return self._merge(
            [self._read_folder(folder) for folder in self._live_folders(before)]
        )

    def _write(self, rows: DataFrame, batch_id: int, kind: str) -> None:
        if max(self._folders(), default=0) > batch_id:
            raise ValueError(
                f"{self.output.path(self.name)} is ahead of its query's checkpoint"
            )
        self.output.write(f"{self.name}/{batch_id:010d}-{kind}", rows)

    def _folders(self) -> dict[int, str]:
        names = list_committed_tables(self.output.spark, self.output.path(self.name))
        return {int(name.partition("-")[0]): name for name in names}

    def _live_folders(self, before: float) -> list[str]:
        active = []
        for batch_id, folder in self._folders().items():
            if batch_id < before:
                active = [folder] if folder.endswith("snapshot") else [*active, folder]
        return active

    def _read_folder(self, folder: str) -> DataFrame:
        return self.output.read(f"{self.name}/{folder}", self.schema)

    def _merge(self, versions: Sequence[DataFrame]) -> DataFrame:
        if not versions:
            return self.output.spark.createDataFrame([], self.schema)
        if len(versions) == 1:
            return versions[0]
        versioned_df = union_by_name(
            df.withColumn("_version", lit(n)) for n, df in enumerate(versions)
        )
        latest_row = max_by(struct(*self.schema.names), "_version").alias("_newest")
        return versioned_df.groupBy(*self.key).agg(latest_row).select("_newest.*")
