"""Streaming queries that track a running campaign's top customers and response rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from leadrank.operators.encoding import compute_category_rates
from leadrank.operators.features import TARGET_ENCODED
from leadrank.operators.ranking import select_top_customers
from leadrank.sources.folders import short_lived_scratch, stage
from leadrank.sources.output import Output
from leadrank.streaming.keyed_table import KeyedTable
from leadrank.streaming.queries import start
from leadrank.streaming.sinks import LiveTable

CALL_LIST_SCHEMA = "model_name string, call_order bigint, id bigint, score double"
RATE_KEY = ["attribute", "category"]
RATE_SCHEMA = "attribute string, category double, answered bigint, positives bigint, response_rate double"
MAX_BROADCAST_RESPONSES = 2_000_000


def track_call_lists(
    scores: DataFrame, max_calls: int, output: Output, interval: str | None = None
) -> LiveTable:
    """Maintain the top ``max_calls`` customers per model in the ``call_lists`` table.

    The stored list is the only state needed, because an evicted row can never re-enter it.
    """
    schema = StructType.fromDDL(CALL_LIST_SCHEMA)
    table = KeyedTable(output, "call_lists", ["model_name", "call_order"], schema)

    def update_call_lists(batch: DataFrame, batch_id: int) -> None:
        candidates = batch.unionByName(table.read(before=batch_id).drop("call_order"))
        with short_lived_scratch(batch.sparkSession):
            table.replace(
                select_top_customers(candidates, max_calls, by=["model_name"]), batch_id
            )

    writer = scores.select("model_name", "id", "score").writeStream.foreachBatch(
        update_call_lists
    )
    return LiveTable(start(writer, output, table.name, interval), table.read)


def track_response_rates(
    responses: DataFrame, users: DataFrame, output: Output, interval: str | None = None
) -> LiveTable:
    """Maintain the response rate of each gender, region and channel in ``response_rates``.

    Each batch's counts are added to the table state before that batch, so replays are idempotent.
    """
    table = KeyedTable(
        output, "response_rates", RATE_KEY, StructType.fromDDL(RATE_SCHEMA)
    )

    def upsert_rates(batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            deltas = stage(
                compute_category_rates(join_users(stage(batch), users), TARGET_ENCODED)
            )
            previous_totals = table.read(before=batch_id).join(deltas, RATE_KEY, "semi")
            sums = [F.sum(name).alias(name) for name in ("answered", "positives")]
            totals = deltas.unionByName(previous_totals).groupBy(RATE_KEY).agg(*sums)
            table.upsert(
                totals.selectExpr("*", "positives / answered AS response_rate"),
                batch_id,
            )

    writer = (
        responses.select("id", "response")
        .dropna()
        .writeStream.foreachBatch(upsert_rates)
    )
    return LiveTable(start(writer, output, table.name, interval), table.read)


def join_users(responses: DataFrame, users: DataFrame) -> DataFrame:
    """Join a batch of responses to users, broadcasting small batches to avoid shuffling users."""
    is_small = responses.count() <= MAX_BROADCAST_RESPONSES
    return (broadcast(responses) if is_small else responses).join(users, "id")
