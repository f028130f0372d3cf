"""DuckDB reference queries for the ``campaign`` jobs that need no trained model."""

from leadrank.plans.inputs_sql import (
    AT_K_METRICS,
    LEADS_WITH_FOLDS,
    IN_HOLDOUT,
    LEADS,
    NEW_CUSTOMERS,
)

_SAME_SEGMENT = """policy_sales_channel IS NOT DISTINCT FROM own.policy_sales_channel
    AND vehicle_damage IS NOT DISTINCT FROM own.vehicle_damage"""

SEGMENT_CALL_LIST = f"""
WITH {LEADS}, {NEW_CUSTOMERS},
scored AS (
    SELECT id, coalesce((SELECT avg(response) FROM leads WHERE {_SAME_SEGMENT}),
                        (SELECT avg(response) FROM leads)) AS score
    FROM new_customers own
)
SELECT row_number() OVER (ORDER BY max(score) DESC, id) AS call_order, id, max(score) AS score
FROM scored GROUP BY id QUALIFY call_order <= 20000"""

SEGMENT_CAMPAIGN_METRICS = f"""
WITH {LEADS},
answered AS (SELECT *, {IN_HOLDOUT} AS holdout FROM leads WHERE response IS NOT NULL),
scored AS (
    SELECT id, response,
           coalesce((SELECT avg(response) FROM answered WHERE NOT holdout AND {_SAME_SEGMENT}),
                    (SELECT avg(response) FROM answered WHERE NOT holdout)) AS score
    FROM answered own WHERE holdout
),
curve AS (
    SELECT row_number() OVER best_first AS calls, sum(response) OVER best_first AS hits
    FROM scored WINDOW best_first AS (ORDER BY score DESC, id)
    UNION ALL SELECT 0, 0
),
asked AS (
    SELECT *, unnest(['top_20_percent', 'top_40_percent', 'calls_20000', 'calls_40000', 'reach_80'])
              AS question
    FROM (SELECT *, max(calls) OVER () AS n, max(hits) OVER () AS p FROM curve)
)
SELECT question, n AS holdout_leads, p::BIGINT AS positives, min(calls) AS calls,
       min(hits)::BIGINT AS hits, min(hits) / nullif(p, 0) AS reach
FROM asked
WHERE CASE question WHEN 'top_20_percent' THEN calls = n // 5
                    WHEN 'top_40_percent' THEN calls = 2 * n // 5
                    WHEN 'calls_20000' THEN calls = least(n, 20000)
                    WHEN 'calls_40000' THEN calls = least(n, 40000)
                    ELSE 5 * hits >= 4 * p END
GROUP BY question, n, p"""

SEGMENT_FOLD_METRICS = f"""
WITH {LEADS_WITH_FOLDS},
scored AS (
    SELECT id, fold, response,
           coalesce((SELECT avg(response) FROM folded WHERE fold <> own.fold AND {_SAME_SEGMENT}),
                    (SELECT avg(response) FROM folded WHERE fold <> own.fold)) AS score
    FROM folded own
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fold ORDER BY score DESC, id)
              <= 3 * count(*) OVER (PARTITION BY fold) // 10 + 1 AS is_called
    FROM scored
)
SELECT fold, count(*) AS leads, sum(response)::BIGINT AS positives,
       count(*) FILTER (is_called) AS calls, (sum(response) FILTER (is_called))::BIGINT AS hits,
       {AT_K_METRICS}
FROM ranked GROUP BY fold"""
