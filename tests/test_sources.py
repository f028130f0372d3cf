"""Tests for CSV, JSON and JDBC round trips and for shared scratch directories."""

import csv
import io
import itertools
from pathlib import Path

import pytest
from leadrank.sources import folders
from leadrank.sources.csv_lines import parse_lead_lines, read_lines
from leadrank.sources.output import Output
from tests.support import create_df, collect_tuples

# Synthetic strings: every short combination of characters that file formats treat specially.
SPECIAL_CHARS = ['"', ",", "\\", " ", "\t", "#", "'", "é", " ", "﻿", "\0", "\n", "\r"]
TEXTS = [
    *[
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ],
    *["null", "NaN", "first", "🚗", "long " * 20_000, None],
]
SCHEMA = "first string, id bigint, amount double, last string"
ROWS = [(text, (n - 5) * 2**50 + 1, n / 7e-9, text) for n, text in enumerate(TEXTS)]


def collect_sorted_by_id(df):
    return sorted(collect_tuples(df), key=lambda row: row[1])


def test_csv_round_trip_preserves_text_and_overwrites_only_target_table(
    spark, tmp_path
):
    output = Output(spark, str(tmp_path))
    df = create_df(spark, ROWS, SCHEMA)
    (tmp_path / "notes.txt").write_text("kept")
    output.write_csv("rows", df.limit(3))
    output.write_csv("rows", df)
    assert collect_sorted_by_id(output.read_csv("rows", df.schema)) == ROWS
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_json_round_trip_preserves_text_and_writes_explicit_nulls(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    df = create_df(spark, ROWS, SCHEMA)
    output.write_json("rows", df)
    assert collect_sorted_by_id(output.read_json("rows", df.schema)) == ROWS
    assert any(
        '"first":null' in file.read_text() for file in tmp_path.glob("rows/*.json")
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parser_preserves_text_from_stdlib_csv_writer(spark, quoting):
    def format_csv_line(text):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            [1, text, *[""] * 11, text]
        )
        return buffer.getvalue()

    texts = [text for text in TEXTS if text and not {"\n", "\r"} & set(text)]
    lines = [
        ("file", line_no, format_csv_line(text))
        for line_no, text in enumerate(texts, start=2)
    ]
    schema = "file_name string, line_no long, raw_line string"
    parsed_df = parse_lead_lines(create_df(spark, lines, schema))
    actual_df = parsed_df.orderBy("line_no").select(
        "gender", "vehicle_damage", "reason"
    )
    assert collect_tuples(actual_df) == [(text, text, None) for text in texts]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 501)]
    (tmp_path / "long.csv").write_text("\r\n".join(lines))
    (tmp_path / "short.csv").write_text("header\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    actual_rows = collect_tuples(read_lines(session, str(tmp_path)))
    assert sorted(
        (Path(file_path).name, *rest) for file_path, *rest in actual_rows
    ) == [
        *[("long.csv", line_no, line) for line_no, line in enumerate(lines, start=1)],
        ("short.csv", 1, "header"),
    ]


def test_staged_tables_are_written_under_scratch_root(spark):
    root_uri = Path(folders.get_scratch_root(spark).removeprefix("file:")).as_uri()
    files = folders.stage(spark.range(3)).inputFiles()
    assert files and all(file.startswith(root_uri) for file in files)


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(folders, "SCRATCH_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(folders, "is_local", lambda _: False)
    with pytest.raises(ValueError, match="every executor"):
        folders.get_scratch_root(spark)
