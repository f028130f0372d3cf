"""Fold assignment shuffles rows without helper columns and matches a round-robin reference."""

import hashlib
import re
from collections import Counter

import pytest

from leadrank.operators.sampling import assign_repeated_folds
from leadrank.session import PARTITIONS_SETTING, overridden
from tests.support import create_df, collect_tuples

SCHEMA = "id bigint, response bigint"
# Synthetic data: typical responses, duplicate and null ids, and a null and a rare response.
LEAD_RESPONSES = [(lead_id, int(lead_id % 8 == 0)) for lead_id in range(-5, 400)]
LEAD_RESPONSES += [
    (7, 0),
    (7, 0),
    (7, 1),
    (None, 0),
    (None, 0),
    (None, 1),
    (500, None),
    (501, 2),
]


def hash_prefix(seed, lead_id):
    return (
        ""
        if lead_id is None
        else hashlib.md5(f"{seed}:{lead_id}".encode()).hexdigest()[:8]
    )


def assign_reference_folds(rows, folds, repeats, seed):
    for repeat in range(1, repeats + 1):
        hashes = [hash_prefix(f"{seed}/{repeat}", lead_id) for lead_id, _ in rows]
        class_counts = Counter()
        for _, (lead_id, response) in sorted(
            zip(hashes, rows), key=lambda pair: pair[0]
        ):
            if response is not None:
                yield lead_id, response, repeat, class_counts[response] % folds + 1
                class_counts[response] += 1


@pytest.mark.parametrize("answers", [LEAD_RESPONSES, []], ids=["odd", "empty"])
def test_repeated_folds_match_round_robin_reference(spark, answers):
    folds_df = assign_repeated_folds(create_df(spark, answers, SCHEMA), 10, 3, 1)
    assert Counter(collect_tuples(folds_df)) == Counter(
        assign_reference_folds(answers, 10, 3, 1)
    )


def test_rows_are_shuffled_once_without_hash_columns(spark, capsys):
    assign_repeated_folds(create_df(spark, LEAD_RESPONSES, SCHEMA), 10, 3, 1).explain(
        "formatted"
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    shuffled_columns = [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]
    assert [names for names in shuffled_columns if "id" in names] == [
        ["id", "response", "repeat_no"]
    ]


@pytest.mark.parametrize(
    ("partitions", "repeats", "used"),
    [(1, 3, 3), (8, 3, 6), (12, 3, 12), (12, 5, 10), (2, 1, 2)],
)
def test_each_partition_holds_one_repeat_and_folds_are_unchanged(
    spark, partitions, repeats, used
):
    with overridden(spark, {PARTITIONS_SETTING: str(partitions)}):
        folds_df = assign_repeated_folds(
            create_df(spark, LEAD_RESPONSES, SCHEMA), 10, repeats, 1
        )
        rows = folds_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({(row.task, row.repeat_no) for row in rows}) == used
    assert len({row.task for row in rows}) == used
    assert Counter(row[:-1] for row in rows) == Counter(
        assign_reference_folds(LEAD_RESPONSES, 10, repeats, 1)
    )
