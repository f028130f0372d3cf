"""Write job results as Parquet, CSV or JSON tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadrank.session import run_concurrently
from leadrank.sources.folders import new_scratch_path

# Escape quotes by doubling them, with no other escapes. The second option would default to NUL.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
CSV_DIALECT = {
    **CSV_QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so limit their size.
CSV_ROWS_PER_FILE = 2_000_000

ISO_MILLISECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_DIALECT = {
    "ignoreNullFields": False,
    "timeZone": "UTC",
    "timestampFormat": ISO_MICROSECONDS,
}


@dataclass(frozen=True)
class Output:
    """A folder of named tables.

    Writing a table overwrites any table of that name and leaves the rest of the folder unchanged.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Output":
        """Create an output at ``folder``, or at a new scratch path if none is given."""
        return cls(spark, folder or new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def below(self, name: str) -> "Output":
        return Output(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def write_together(
        self, tables: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent Parquet tables concurrently, and read them back."""

        def write_table(name: str) -> DataFrame:
            return self.write(name, tables[name]())

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV files with a header, preserving whitespace, quotes and newlines in values."""
        writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
        writer.csv(self.path(name), mode="overwrite")

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read ``write_csv`` output, treating empty strings as null and failing on corrupt rows."""
        reader = self.spark.read.schema(schema).options(**CSV_DIALECT)
        return reader.csv(self.path(name), multiLine=True, mode="FAILFAST")

    def write_json(
        self, name: str, df: DataFrame, timestamp_format: str = ISO_MICROSECONDS
    ) -> None:
        """Write JSON Lines with explicit nulls and UTC timestamps."""
        writer = df.write.options(**JSON_DIALECT)
        writer.json(self.path(name), mode="overwrite", timestampFormat=timestamp_format)

    def read_json(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).json(self.path(name))
