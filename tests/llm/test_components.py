import random

from pyspark.sql.functions import lit, spark_partition_id

from leadrank.llm import steps
from leadrank.llm.components import connected_components, link_buckets
from leadrank.llm.steps import HotKeys, stored_steps
from leadrank.session import overridden
from tests.llm.support import find_connected_components
from tests.support import create_df, collect_tuples


def test_components_match_brute_force_on_path_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(steps, "FEWEST_ROWS_PER_TASK", 40)
    shuffled = random.Random(0).sample(range(100, 130), 30)
    edges = [(n, n + 1) for n in range(30)] + [
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (1, 0),
    ]
    edges += [(250, leaf) for leaf in range(200, 300)]
    with stored_steps(spark) as store:
        actual = collect_tuples(
            connected_components(create_df(spark, edges, "a long, b long"), store)
        )
    roots = {
        node: min(group)
        for node, group in find_connected_components(range(300), edges).items()
    }
    assert sorted(actual) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def test_links_two_large_components_in_one_bucket_with_one_pair_per_node(spark):
    members = spark.range(900).selectExpr(
        "0L bucket", "id node", "id % 7 weight", "id traits"
    )
    verified_counts = []

    def verify_pairs(pairs):
        same_group_pairs = pairs.where("(a < 600) = (b < 600)")
        verified_counts.append(same_group_pairs.count())
        return same_group_pairs

    with stored_steps(spark) as store:
        actual = dict(
            collect_tuples(
                link_buckets(members, lambda *_: lit(True), verify_pairs, store)
            )
        )
    assert actual == {node: node // 600 * 600 for node in range(900) if node % 600}
    assert sum(verified_counts) == 898


def test_skew_join_spreads_duplicate_hot_key_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(steps, "FEWEST_ROWS_PER_TASK", 100)
    skewed_df = spark.range(0, 3000, 1, 30).selectExpr("if(id % 3 = 0, id, 1) AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS found").hint("merge")
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = HotKeys.find(skewed_df, "key").join(
            skewed_df, lookup_df, ["key"], "left"
        )
        actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(actual) == 3000 and actual.found.count() == 2334
    assert actual.task[actual.found == -1].nunique() > 3
