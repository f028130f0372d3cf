"""DuckDB common table expressions (CTEs) shared by the SQL queries of several jobs."""

# Detect NaN via a string cast: DuckDB optimizes isnan() away when a file's min/max show no NaN.
_NAN_AS_NULL = "if({0}::VARCHAR LIKE '%nan', NULL, {0}) AS {0}"

LEADS = f"""
leads AS (
    SELECT id, gender, age,
           {_NAN_AS_NULL.format("region_code")},
           {_NAN_AS_NULL.format("policy_sales_channel")},
           previously_insured, {_NAN_AS_NULL.format("annual_premium")},
           vintage, response, driving_license, vehicle_age, vehicle_damage
    FROM users LEFT JOIN insurance USING (id) LEFT JOIN vehicle USING (id)
)"""

NEW_CUSTOMERS = f"""
new_customers AS (
    SELECT * REPLACE (
        {_NAN_AS_NULL.format("region_code")},
        {_NAN_AS_NULL.format("policy_sales_channel")},
        {_NAN_AS_NULL.format("annual_premium")})
    FROM prospects
)"""

SCORED = f"""
scored AS (
    FROM (SELECT * REPLACE ({_NAN_AS_NULL.format("score")}) FROM scored_leads)
    WHERE score IS NOT NULL
)"""

ENGINEERED = f"""{LEADS},
engineered AS (
    SELECT * REPLACE (
               CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 END::BIGINT AS gender,
               CASE vehicle_damage WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END::BIGINT AS vehicle_damage,
               CASE vehicle_age WHEN '< 1 Year' THEN 1 WHEN '1-2 Year' THEN 2
                                WHEN '> 2 Years' THEN 3 END::BIGINT AS vehicle_age),
           annual_premium / nullif(age, 0) AS annual_premium_per_age,
           annual_premium / nullif(vintage, 0) AS premium_per_day
    FROM leads
),
feature_values AS (
    UNPIVOT (SELECT id AS lead_id, response AS answer, COLUMNS(*)::DOUBLE FROM engineered)
    ON COLUMNS(* EXCLUDE (lead_id, answer)) INTO NAME feature VALUE x
)"""

NUMERIC_COLUMNS = """('id', 'age', 'region_code', 'policy_sales_channel', 'previously_insured',
    'annual_premium', 'vintage', 'response', 'driving_license')"""

IN_HOLDOUT = "('0x' || left(md5('split:' || id), 8))::BIGINT % 100 < 20"

LEADS_WITH_FOLDS = f"""{LEADS},
folded AS (
    SELECT *, ((row_number() OVER shuffled - 1) % 5 + 1)::INTEGER AS fold
    FROM leads WHERE response IS NOT NULL
    WINDOW shuffled AS (PARTITION BY response ORDER BY left(md5('7:' || id), 8), id)
)"""

FITTED = f"""{LEADS},
usable AS (
    SELECT *, {IN_HOLDOUT} AS holdout FROM leads
    WHERE response IS NOT NULL AND annual_premium IS NOT NULL AND age <> 0 AND vintage <> 0
      AND vehicle_damage IN ('Yes', 'No')
),
fitted AS (
    SELECT avg(response) AS overall, min(age) AS youngest, max(age) AS oldest,
           quantile_cont(annual_premium, [0.25, 0.5, 0.75]) AS whole,
           quantile_cont(annual_premium / age, [0.25, 0.5, 0.75]) AS per_age,
           quantile_cont(annual_premium / vintage, [0.25, 0.5, 0.75]) AS per_day
    FROM usable WHERE NOT holdout
),
channels AS (
    SELECT policy_sales_channel AS channel, avg(response) AS rate
    FROM usable WHERE NOT holdout GROUP BY ALL
)"""

JOIN_FITTED_STATE = (
    "LEFT JOIN channels ON policy_sales_channel = channel JOIN fitted ON true"
)

MODEL_INPUTS = """
    coalesce(rate, overall) AS policy_sales_channel,
    CASE raw.vehicle_damage WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END::DOUBLE AS vehicle_damage,
    (raw.age - youngest) / greatest(oldest - youngest, 1) AS age,
    (raw.annual_premium - whole[2])
        / coalesce(nullif(whole[3] - whole[1], 0), 1) AS annual_premium,
    (raw.annual_premium / nullif(raw.age, 0) - per_age[2])
        / coalesce(nullif(per_age[3] - per_age[1], 0), 1) AS annual_premium_per_age,
    (raw.annual_premium / nullif(raw.vintage, 0) - per_day[2])
        / coalesce(nullif(per_day[3] - per_day[1], 0), 1) AS premium_per_day"""

AT_K_METRICS = """
    hits / calls AS precision_at_k, hits / nullif(positives, 0) AS recall_at_k,
    2 * hits / (calls + positives) AS f1_at_k"""
