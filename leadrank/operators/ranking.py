"""Customer rankings by score, with top-k and call campaign metrics.

Every function takes rows of ``id``, ``score`` and ``response``, grouped on the ``by`` columns.
Rows are ranked by descending score, with ties broken by ascending id. Rows without a score are
ignored, as are rows without a response wherever responses are counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    least,
    row_number,
    try_divide,
)

from leadrank.operators.frames import add_missing_keys
from leadrank.operators.ordering import (
    ROWS_PER_RANGE,
    RankCutoff,
    OrderedRows,
    CumulativeScan,
)
from leadrank.sources.folders import stage

AT_K_METRICS = ("precision_at_k", "recall_at_k", "f1_at_k")
LEAD_COUNTS = {"leads": "1", "positives": "response"}
ROWS_READ_PER_CALL = 2


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows that have both a score and a response."""
    return scores.where(col("response").isNotNull()).dropna(subset=["score"])


def rank_by_score(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return sorted rows with ``ranking`` and cumulative hits, precision and recall."""
    ranked_df = (
        _order_by_score(scores, by)
        .numbered(in_order=True)
        .withColumnRenamed("position", "ranking")
    )
    hits = _hits_at_rank(col("ranking"))
    return ranked_df.select(
        *by,
        "ranking",
        "id",
        "score",
        (hits - _hits_at_rank(col("ranking") - 1)).alias("response"),
        hits.alias("hits"),
        (hits / col("ranking")).alias("precision_at_rank"),
        try_divide(hits, "positives_total").alias("recall_at_rank"),
    )


def compute_gain_and_lift(
    scores: DataFrame, by: Sequence[str] = (), classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Return gain and lift at every rank from 0; class 0 is ranked by ascending score."""
    scans = [
        CumulativeScan(target, f"class{target}", rising=target == 0)
        for target in classes
    ]
    class_counts = {scan.count: f"int(response = {scan.label})" for scan in scans}
    ranked_df = _order_by_score(scores, by, {"leads": "1", **class_counts}).numbered(
        start=0, sides=scans
    )
    ranked_df = ranked_df.withColumnsRenamed(
        {
            f"counted{suffix}": f"positives{suffix}"
            for suffix in ("", "_before", "_total")
        }
    )
    sample_share = col("ranking") / col("leads_total")
    gain = try_divide(_hits_at_rank(col("ranking")), "positives_total")
    return ranked_df.withColumnRenamed("position", "ranking").select(
        *by,
        col("side").alias("target_class"),
        "ranking",
        sample_share.alias("sample_share"),
        gain.alias("gain"),
        try_divide(gain, sample_share).alias("lift"),
    )


def compute_top_percent_metrics(
    scores: DataFrame,
    percents: Sequence[int],
    by: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Return precision, recall and F1 for the top ``k_percent`` of each group.

    ``inclusive`` adds the first row past the cutoff, so a small group gets at least one call.
    """
    calls = {
        percent: f"leads_total * {percent} div 100 + {int(inclusive)}"
        for percent in percents
    }
    return _compute_cutoff_metrics(scores, by, calls).selectExpr(
        *by,
        "label AS k_percent",
        "leads",
        "positives",
        "calls",
        "hits",
        "try_divide(hits, calls) AS precision_at_k",
        "reach AS recall_at_k",
        "try_divide(2 * hits, calls + positives) AS f1_at_k",
    )


def average_fold_metrics(fold_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Average per-fold metrics, weighting folds equally and ignoring nulls."""
    return fold_metrics.groupBy(*by).agg(
        count("*").cast("int").alias("folds"),
        F.sum("leads").alias("leads"),
        *[avg(name).alias(name) for name in AT_K_METRICS],
    )


def compute_reach_by_budget(
    scores: DataFrame, budgets: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the fraction of positives reached (recall) for each call budget."""
    metrics_df = _compute_cutoff_metrics(
        scores, by, {budget: budget for budget in budgets}
    )
    return metrics_df.selectExpr(
        *by, "bigint(label) AS budget", "calls", "positives", "hits", "reach"
    )


def compute_calls_to_reach(
    scores: DataFrame, percent: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the fewest calls needed to reach ``percent`` of positives; null if there are none."""
    return _compute_cutoff_metrics(scores, by, reach={percent: percent}).selectExpr(
        *by,
        "leads",
        "positives",
        "if(positives > 0, calls, NULL) AS calls",
        "if(positives > 0, hits, NULL) AS hits",
        "if(positives > 0, score, NULL) AS cutoff_score",
        "if(positives > 0, calls / leads, NULL) AS list_share",
    )


def compute_campaign_metrics(
    scores: DataFrame,
    budgets: Sequence[int],
    reach_percent: int,
    top_percents: Sequence[int] = (),
) -> DataFrame:
    """Return one ranking's reach at each call cutoff and the calls needed for a target reach."""
    calls = {
        f"top_{percent}_percent": f"leads_total * {percent} div 100"
        for percent in top_percents
    }
    calls |= {f"calls_{budget}": budget for budget in budgets}
    reach = {f"reach_{reach_percent}": reach_percent}
    metrics_df = _compute_cutoff_metrics(scores, [], calls, reach).selectExpr(
        "label AS question",
        "leads AS holdout_leads",
        "positives",
        "calls",
        "hits",
        "reach",
    )
    count_cols = ["holdout_leads", "positives", "calls", "hits"]
    return add_missing_keys(metrics_df, "question", [*calls, *reach]).fillna(
        0, count_cols
    )


def forecast_campaign_metrics(
    scores: DataFrame, budgets: Sequence[int], reach_percent: int
) -> DataFrame:
    """Forecast campaign metrics without labels, treating each score as a response probability.

    Requires one row per id. Probabilities are summed as integer millionths to keep the sums exact.
    """
    reach_cutoff = RankCutoff(
        f"reach_{reach_percent}",
        "chance",
        f"ceil(chance_total * {reach_percent / 100})",
    )
    budget_cutoffs = [
        RankCutoff(f"calls_{budget}", "rows", f"least({budget}, rows_total)")
        for budget in budgets
    ]
    counts = {"rows": "1", "chance": "bigint(round(score * 1e6))"}
    scored_df = scores.dropna(subset=["score"])
    ordered_rows = OrderedRows(scored_df, [], ["score", "id"], counts, distinct=True)
    return ordered_rows.at([*budget_cutoffs, reach_cutoff]).selectExpr(
        "label AS question",
        "rows_total AS customers",
        "chance_total / 1e6 AS expected_positives",
        "if(position > 0, rows_before + 1, 0) AS calls",
        "if(position > 0, chance_before + chance, 0) / 1e6 AS expected_hits",
        "try_divide(expected_hits, expected_positives) AS expected_reach",
    )


def select_top_customers(
    scores: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` distinct ids, each with its highest score and ``call_order``.

    The top-ranked rows almost always contain enough distinct customers, so only they are shuffled.
    If they contain too many duplicates or are too large for one task, the full input is first
    deduplicated to each customer's highest score.
    """
    scored_df = scores.dropna(subset=["score"])
    num_candidates = ROWS_READ_PER_CALL * limit
    max_score = F.max("score").alias("score")

    def select_top_rows(df: DataFrame, n: int) -> DataFrame:
        return OrderedRows(df, by, ["score", "id"], {"rows": "1"}).where(
            f"rows_before < {n}"
        )

    def deduplicate_and_rank() -> DataFrame:
        top_df = select_top_rows(
            stage(scored_df.groupBy(*by, "id").agg(max_score)), limit
        )
        return top_df.selectExpr(*by, "rows_before + 1 AS call_order", "id", "score")

    if num_candidates > ROWS_PER_RANGE:
        return deduplicate_and_rank()
    # rows_total is constant within a group, which has at most `num_candidates` rows here.
    rank_window = Window.partitionBy(*by, "rows_total").orderBy(desc("score"), "id")
    top_df = stage(
        select_top_rows(scored_df, num_candidates)
        .groupBy(*by, "rows_total", "id")
        .agg(max_score)
        .withColumn("call_order", row_number().over(rank_window).cast("bigint"))
        .where(col("call_order") <= limit)
    )
    truncated_groups = (
        top_df.where(col("rows_total") > num_candidates)
        .groupBy(*by, "rows_total")
        .count()
    )
    if not truncated_groups.where(col("count") < limit).isEmpty():
        return deduplicate_and_rank()
    return top_df.select(*by, "call_order", "id", "score")


def _order_by_score(
    scores: DataFrame, by: Sequence[str], counts: Mapping[str, str] = LEAD_COUNTS
) -> OrderedRows:
    return OrderedRows(filter_labelled_scores(scores), by, ["score", "id"], counts)


def _hits_at_rank(rank: Column) -> Column:
    """Count the positives up to ``rank``, which falls among the current sort key's duplicates."""
    return col("positives_before") + least("positives", rank - col("leads_before"))


def _compute_cutoff_metrics(
    scores: DataFrame,
    by: Sequence[str],
    calls: Mapping[int | str, int | str] | None = None,
    reach: Mapping[int | str, int] | None = None,
) -> DataFrame:
    """Return the score, calls, hits and reach at each cutoff, per group and ``label``.

    A cutoff is either a number of ``calls``, which may be a SQL expression over ``leads_total``,
    or a ``reach`` target given as a percentage of the positives.
    """
    cutoffs = [
        RankCutoff(label, "leads", f"least({budget}, leads_total)")
        for label, budget in (calls or {}).items()
    ] + [
        RankCutoff(label, "positives", f"(positives_total * {percent} + 99) div 100")
        for label, percent in (reach or {}).items()
    ]
    num_calls = expr(
        "if(count = 'leads', position, leads_before + position - positives_before)"
    )
    cutoff_df = (
        _order_by_score(scores, by)
        .at(cutoffs)
        .withColumns({"calls": num_calls, "hits": _hits_at_rank(num_calls)})
    )
    return cutoff_df.selectExpr(
        *by,
        "label",
        "score",
        "leads_total AS leads",
        "positives_total AS positives",
        "calls",
        "hits",
        "try_divide(hits, positives_total) AS reach",
    )
