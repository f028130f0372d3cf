"""DuckDB reference queries for the ``evaluation`` jobs."""

from leadrank.plans.inputs_sql import AT_K_METRICS, SCORED

_RANKED = f"""{SCORED},
answered AS (SELECT * FROM scored WHERE response IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER best_first AS ranking,
           (sum(response) OVER best_first)::BIGINT AS hits, count(*) OVER model AS leads,
           (sum(response) OVER model)::BIGINT AS positives
    FROM answered
    WINDOW model AS (PARTITION BY model_name),
           best_first AS (PARTITION BY model_name ORDER BY score DESC, id ROWS UNBOUNDED PRECEDING)
)"""

RANKED_LEADS = f"""
WITH {_RANKED}
SELECT model_name, ranking, id, score, response, hits, hits / ranking AS precision_at_rank,
       hits / nullif(positives, 0) AS recall_at_rank
FROM ranked"""

CALL_LISTS = f"""
WITH {SCORED}
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY score DESC, id) AS call_order, id, score
FROM (SELECT DISTINCT model_name, id, score FROM scored)
QUALIFY call_order <= 20000"""

TOP_PERCENT_METRICS = f"""
WITH {_RANKED}
SELECT model_name, k_percent, leads, positives, ranking AS calls, hits, {AT_K_METRICS}
FROM ranked JOIN (VALUES (20), (30)) shares (k_percent) ON ranking = leads * k_percent // 100 + 1"""

FOLD_MEANS = f"""
WITH {_RANKED},
in_fold AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, fold ORDER BY score DESC, id)
              <= 3 * count(*) OVER (PARTITION BY model_name, fold) // 10 + 1 AS is_called
    FROM answered
),
per_fold AS (
    SELECT model_name, count(*) FILTER (is_called) AS calls, sum(response) AS positives,
           sum(response) FILTER (is_called) AS hits, {AT_K_METRICS}
    FROM in_fold GROUP BY model_name, fold
)
SELECT model_name, count(*)::INTEGER AS folds, avg(COLUMNS('_at_k'))
FROM per_fold GROUP BY model_name"""

GAIN_AND_LIFT = f"""
WITH {_RANKED},
sided AS (
    SELECT *, 1 AS target_class, -score AS place, response AS member FROM answered
    UNION ALL SELECT *, 0, score, 1 - response FROM answered
),
curves AS (
    SELECT model_name, target_class, row_number() OVER so_far AS ranking,
           ranking / count(*) OVER curve AS sample_share,
           sum(member) OVER so_far / nullif(sum(member) OVER curve, 0) AS gain
    FROM sided
    WINDOW curve AS (PARTITION BY model_name, target_class),
           so_far AS (PARTITION BY model_name, target_class ORDER BY place, id
                      ROWS UNBOUNDED PRECEDING)
)
SELECT *, gain / sample_share AS lift FROM curves
UNION ALL SELECT model_name, target_class, 0, 0, 0 * gain, NULL FROM curves WHERE ranking = 1"""

REACH_PER_BUDGET = f"""
WITH {_RANKED}
SELECT model_name, budget::BIGINT AS budget, ranking AS calls, positives, hits,
       hits / nullif(positives, 0) AS reach
FROM ranked JOIN (VALUES (1000), (20000), (40000)) budgets (budget)
  ON ranking = least(budget, leads)"""

CALLS_FOR_REACH = f"""
WITH {_RANKED},
reached AS (
    SELECT model_name, min(ranking) AS calls, min(hits) AS hits, max(score) AS cutoff_score
    FROM ranked WHERE positives > 0 AND 5 * hits >= 4 * positives GROUP BY model_name
)
SELECT *, calls / leads AS list_share
FROM (SELECT DISTINCT model_name, leads, positives FROM ranked) LEFT JOIN reached USING (model_name)
"""

ROC_POINTS = f"""
WITH {_RANKED},
steps AS (
    SELECT model_name, score AS threshold, max(ranking - hits) AS false_positives,
           max(hits) AS true_positives, leads, positives
    FROM ranked GROUP BY ALL
    UNION SELECT model_name, NULL, 0, 0, leads, positives FROM ranked
)
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST) - 1 AS point,
       threshold, false_positives, true_positives,
       false_positives / nullif(leads - positives, 0) AS fpr,
       true_positives / nullif(positives, 0) AS tpr
FROM steps"""

ROC_AUC = f"""
WITH {_RANKED},
mid_ranks AS (
    SELECT *, leads + 1 - avg(ranking) OVER (PARTITION BY model_name, score) AS mid_rank FROM ranked
)
SELECT model_name, positives, leads - positives AS negatives,
       (sum(response * mid_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc,
       0 * auc + 0.5 AS no_skill_auc
FROM mid_ranks GROUP BY model_name, leads, positives"""

CONFUSION_COUNTS = f"""
WITH {_RANKED}
SELECT model_name,
       count(*) FILTER (score > 0.5 AND response = 1) AS true_positives,
       count(*) FILTER (score > 0.5 AND response = 0) AS false_positives,
       count(*) FILTER (score <= 0.5 AND response = 0) AS true_negatives,
       count(*) FILTER (score <= 0.5 AND response = 1) AS false_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM answered GROUP BY model_name"""

CALIBRATION_BANDS = f"""
WITH {SCORED}
SELECT model_name, least(floor(10 * score), 9)::INTEGER AS band, count(*) AS leads,
       sum(response)::BIGINT AS positives, avg(score) AS mean_score,
       avg(response) AS response_rate, avg((score - response) ** 2) AS brier
FROM scored WHERE response IS NOT NULL GROUP BY ALL"""
