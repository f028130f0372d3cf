"""Read WARC web archive files (ISO 28500) and parse their records into columns."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substr,
    substring_index,
)

BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 8 << 20
HEADERS_TYPE = "array<struct<name: string, value: string>>"
# Matches empty query parameters and tracking parameters.
IGNORED_PARAMETER = r"(?i)^$|^(utm_[^=]*|gclid|fbclid)(=|$)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path`` and the raw ``record`` for each record in plain or gzipped WARC files.

    Each task loads one file at a time, up to 2 GiB. Bytes between records are skipped, and a
    corrupt or truncated file yields the records read before the error.
    """

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_iter_records(content.as_py())):
                    paths = pa.repeat(file_path, len(records))
                    yield pa.record_batch({"path": paths, "record": records})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "path string, record binary")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into its WARC fields, HTTP status, headers and payload.

    ``url`` is normalized, and ``headers`` holds name-value pairs in their original order. Missing
    or malformed fields are null; a null record produces a row of nulls.
    """
    sections = (
        records.select("record", _header_block("record").alias("archive"))
        .select("archive", _message_body("record", "archive").alias("rest"))
        .withColumn("size", _warc_field("Content-Length").try_cast("int"))
        .selectExpr(
            "archive", "size", "substring(rest, 1, nvl(size, length(rest))) AS block"
        )
        .withColumn("http", _header_block("block"))
    )
    unfolded = regexp_replace("http", r"\r\n[ \t]+", " ")
    header_pattern = lit(r"\r\n([^:\r\n]+):[ \t]*([^\r\n]*[^\r\n \t]|)")
    names, values = (
        regexp_extract_all(unfolded, header_pattern, group) for group in (1, 2)
    )
    status = regexp_extract("http", r"^HTTP/[0-9.]+ ([0-9]{3})", 1).try_cast("int")
    is_incomplete = coalesce(F.length("block") < col("size"), lit(False))
    return sections.select(
        _warc_field("WARC-Record-ID").alias("record_id"),
        lower(_warc_field("WARC-Type")).alias("record_type"),
        _warc_field("WARC-Target-URI").alias("url"),
        _warc_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        _warc_field("WARC-Profile").alias("profile"),
        _warc_field("WARC-Refers-To").alias("refers_to"),
        _warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (_warc_field("WARC-Truncated").isNotNull() | is_incomplete).alias("truncated"),
        status.alias("status"),
        arrays_zip(names, values).cast(HEADERS_TYPE).alias("headers"),
        _message_body("block", "http").alias("payload"),
    ).withColumn("url", canonical_url(col("url")))


def canonical_url(url: Column) -> Column:
    """Normalize a URL, or return null if its scheme or host is missing.

    Lowercases the scheme and host, and strips credentials, default ports, the fragment and tracking
    parameters. An empty path becomes ``/``, and the remaining query parameters are sorted.
    """
    pattern = (
        r"^<?([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#>]+)([^?#>]*)\??([^#>]*)"
    )
    scheme, host, path, query = (
        regexp_extract(url, pattern, group) for group in range(1, 5)
    )
    default_port = r"^(?:(http://.*):80|(https://.*):443)$"
    origin = regexp_replace(lower(concat(scheme, host)), default_port, "$1$2")
    params = F.filter(split(query, "&"), lambda param: ~param.rlike(IGNORED_PARAMETER))
    return concat(
        nullif(origin, lit("")),
        regexp_replace(path, "^$", "/"),
        regexp_replace(array_join(sort_array(params), "&"), "^(?=.)", "?"),
    )


def header_value(headers: Column | str, name: str) -> Column:
    """Return the value of the first HTTP header whose lowercased name is ``name``, or null."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def _header_block(message_col: str) -> Column:
    return substring_index(col(message_col).cast("string"), BLANK_LINE, 1)


def _message_body(message_col: str, header_col: str) -> Column:
    return substr(col(message_col), octet_length(header_col) + len(BLANK_LINE) + 1)


def _warc_field(name: str) -> Column:
    value = regexp_extract("archive", rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return nullif(rtrim(value), lit(""))


def _iter_records(content: bytes) -> Iterator[bytes]:
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header = []
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        for line in stream:
            if line.startswith(b"WARC/"):
                header = [line]
            elif header and line != b"\r\n":
                header.append(line)
            elif length := re.search(
                rb"(?i)\nContent-Length:[ \t]*([0-9]{1,10})", b"".join(header)
            ):
                yield b"".join([*header, line, stream.read(int(length[1]))])
                header = []


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, num_bytes = [], 0
    for record in records:
        batch.append(record)
        num_bytes += len(record)
        if num_bytes >= BATCH_BYTES:
            yield batch
            batch, num_bytes = [], 0
    if batch:
        yield batch
