"""Schedule monthly calls based on customer scores and listing dates."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from leadrank.functions.values import utc_date
from leadrank.operators.ranking import select_top_customers
from leadrank.sources.folders import stage

SCHEDULE_SCHEMA = "call_month date, call_order bigint, id bigint, score double"


def generate_monthly_call_lists(
    scores: DataFrame, calls: int
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each UTC month's label and call list from rows of ``id``, ``listed_at`` and ``score``.

    Each month selects the top customers who are listed but not yet called, ranked by their highest
    score to date. The schedule ends with the month of the last listing.
    """
    listed_date = utc_date(col("listed_at"))
    month_col = (F.year(listed_date) * 12 + F.month(listed_date) - 1).alias("month")
    listings = stage(
        scores.dropna().groupBy(month_col, "id").agg(F.max("score").alias("score"))
    )
    months = sorted(row.month for row in listings.select("month").distinct().collect())
    called_ids = listings.select("id").limit(0)
    for start, stop in zip(months, [*months[1:], max(months, default=0) + 1]):
        for month in range(start, stop):
            eligible = stage(
                listings.where(col("month") <= month).join(called_ids, "id", "anti")
            )
            if eligible.isEmpty():
                break
            call_list = select_top_customers(eligible, calls)
            called_ids = called_ids.union(call_list.select("id"))
            year, index = divmod(month, 12)
            first_day = make_date(lit(year), lit(index + 1), lit(1))
            yield f"{year:04d}-{index + 1:02d}", call_list.select(
                first_day.alias("call_month"), "*"
            )
