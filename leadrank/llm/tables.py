"""Read corpus tables from a data directory, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from leadrank.sources.folders import get_folder_size

KEYS = {"documents": "doc_id", "embeddings": "vec_id", "pages": "page_id"}
# Spark's minimum split size when reading files.
MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its key if it is too small to split across all cores."""
    path = f"{data_dir}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if name in KEYS and get_folder_size(spark, path) < cores * MIN_SPLIT_BYTES:
        return df.repartition(cores, KEYS[name])
    return df
