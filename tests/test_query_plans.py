"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from leadrank.operators import joins
from leadrank.operators.joins import Lookup
from leadrank.plans import evaluation, exploration, preparation, profiling
from leadrank.session import overridden
from leadrank.sources.tables import read_table
from leadrank.streaming.campaign import join_users
from tests.support import collect_tuples

NO_AQE_OR_AUTO_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_prune_unused_columns(spark, small_data, plan_of):
    plan = plan_of(exploration.summary_by_age(spark, small_data))
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<id:bigint,age:bigint>",
        "struct<id:bigint,annual_premium:double,vintage:bigint>",
    }


def test_sampled_id_filter_is_pushed_down_to_all_scans(spark, small_data, plan_of):
    plan = plan_of(profiling.sample_leads(spark, small_data))
    assert len(re.findall(r"PushedFilters: \[.*In\(id", plan)) == 3


@pytest.mark.parametrize(
    "job",
    [evaluation.gain_lift_curves, evaluation.roc_area, preparation.train_test_split],
    ids=lambda job: job.__name__,
)
def test_ranking_plans_avoid_single_partitions_and_cross_joins(
    spark, small_data, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)
    window_specs = re.findall(r"windowspecdefinition\((.*?) (?:ASC|DESC)", plan)
    assert all("_before#" in partition_keys for partition_keys in window_specs)


def test_large_lookup_join_avoids_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_FREQUENT_KEYS", 1)
    lookup = Lookup.of(
        spark.range(3).selectExpr("nullif(id, 0) AS key", "id + 10 AS found")
    )
    skewed_df = spark.range(0, 3000, 1, 30).selectExpr(
        "nullif(if(id < 2000, 0, id % 4), 0) AS key"
    )
    with overridden(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        joined_df = lookup.attach(skewed_df, ["key"])
        counts = dict(collect_tuples(joined_df.groupBy("found").count()))
        partition_counts = dict(
            collect_tuples(
                joined_df.where("found = 10").groupBy(spark_partition_id()).count()
            )
        )
    assert counts == {10: 2250, 11: 250, 12: 250, None: 250}
    assert max(partition_counts.values()) == 100


def test_joining_small_response_batch_does_not_shuffle_users(
    spark, small_data, plan_of
):
    responses_df, users_df = (
        read_table(spark, small_data, name) for name in ("insurance", "users")
    )
    with overridden(spark, NO_AQE_OR_AUTO_BROADCAST_CONF):
        assert "hashpartitioning" not in plan_of(join_users(responses_df, users_df))
