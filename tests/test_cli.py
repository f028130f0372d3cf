import json

import pytest

from leadrank import cli
from leadrank.sources.tables import read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_job_accepts_cli_options_and_saves_result(spark, small_data, tmp_path):
    cli.main(
        [
            "reach_at_capacity",
            small_data,
            "--budgets",
            "5",
            "9",
            "--save-in",
            str(tmp_path),
        ]
    )
    saved_rows = spark.read.parquet(f"{tmp_path}/reach_at_capacity").collect()
    assert {row.calls for row in saved_rows} == {5, 9}
