"""DuckDB SQL for the expected output of the ``profiling`` jobs."""

from leadrank.plans.inputs_sql import (
    ENGINEERED,
    FITTED,
    LEADS,
    NEW_CUSTOMERS,
    NUMERIC_COLUMNS,
)

LEAD_PROFILE = f"""
WITH {ENGINEERED},
present AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM leads) ON * INTO NAME attribute VALUE n),
statistics AS (
    SELECT feature AS attribute, stddev_pop(x) AS std, min(x) AS min_value, max(x) AS max_value,
           max(x) - min(x) AS value_range, avg(x) AS mean, median(x) AS median,
           CASE WHEN count(*) >= 3 THEN if(value_range = 0, 0, skewness(centred)) END AS skew,
           CASE WHEN count(*) >= 4 THEN if(value_range = 0, 0, kurtosis(centred)) END AS kurtosis
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY feature) AS centred FROM feature_values)
    WHERE feature IN {NUMERIC_COLUMNS} GROUP BY feature
)
SELECT attribute,
       CASE WHEN attribute IN ('region_code', 'policy_sales_channel', 'annual_premium')
            THEN 'double'
            WHEN attribute IN {NUMERIC_COLUMNS} THEN 'bigint' ELSE 'string' END AS data_type,
       if(data_type = 'string', 'categorical', 'numeric') AS kind,
       (SELECT count(*) FROM leads) AS row_count, (SELECT count(*) FROM leads) - n AS missing,
       statistics.* EXCLUDE (attribute)
FROM present LEFT JOIN statistics USING (attribute)"""

TEXT_VALUE_COUNTS = f"""
WITH {LEADS}
SELECT attribute, value, count(*) AS leads
FROM leads UNPIVOT INCLUDE NULLS (value FOR attribute IN (gender, vehicle_age, vehicle_damage))
GROUP BY ALL"""

TRANSPOSED_PREVIEW = f"""
WITH {LEADS},
first_leads AS (
    SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM leads ORDER BY id LIMIT 5
)
SELECT id, attribute,
       CASE WHEN attribute NOT IN {NUMERIC_COLUMNS} THEN content END AS text_value,
       CASE WHEN attribute IN {NUMERIC_COLUMNS} THEN content::DOUBLE END AS number_value
FROM first_leads UNPIVOT INCLUDE NULLS (content FOR attribute IN (COLUMNS(* EXCLUDE (id))))"""

MISSING_BY_STAGE = f"""
WITH {ENGINEERED},
encoded AS (
    SELECT * REPLACE (
        0 * gender + avg(response) OVER (PARTITION BY gender) AS gender,
        0 * region_code + avg(response) OVER (PARTITION BY region_code) AS region_code,
        0 * policy_sales_channel + avg(response) OVER (PARTITION BY policy_sales_channel)
            AS policy_sales_channel)
    FROM engineered
),
present AS (
    SELECT 'loaded' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM leads
    UNION ALL BY NAME
    SELECT 'engineered' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM engineered
    UNION ALL BY NAME
    SELECT 'encoded' AS stage, count(*) AS row_count, count(COLUMNS(*)) FROM encoded
)
SELECT stage, attribute, row_count - n AS missing, row_count
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME attribute VALUE n)"""

UNMAPPED_CATEGORIES = f"""
WITH {LEADS},
customers AS (
    SELECT 'leads' AS source, id, gender, vehicle_age, vehicle_damage FROM leads
    UNION ALL SELECT 'prospects', id, gender, vehicle_age, vehicle_damage FROM prospects
)
SELECT source, attribute, raw_value, count(*) AS row_count, min(id) AS first_id
FROM (UNPIVOT customers ON gender, vehicle_age, vehicle_damage INTO NAME attribute VALUE raw_value)
WHERE CASE attribute WHEN 'gender' THEN raw_value NOT IN ('Male', 'Female')
                     WHEN 'vehicle_damage' THEN raw_value NOT IN ('Yes', 'No')
                     ELSE raw_value NOT IN ('< 1 Year', '1-2 Year', '> 2 Years') END
GROUP BY ALL"""

UNSEEN_CODES = f"""
WITH {ENGINEERED}, {NEW_CUSTOMERS}
SELECT attribute, category, count(*) AS row_count, count(DISTINCT id) AS customers,
       count(*) / (SELECT count(*) FROM prospects) AS row_share
FROM (UNPIVOT new_customers ON region_code, policy_sales_channel INTO NAME attribute VALUE category)
ANTI JOIN (FROM feature_values WHERE answer IS NOT NULL) ON feature = attribute AND x = category
GROUP BY attribute, category"""

FEATURES_BY_RESPONSE = f"""
WITH {ENGINEERED}
SELECT feature, answer AS response, count(*) AS leads, avg(x) AS mean, stddev_pop(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM feature_values
WHERE answer IS NOT NULL AND (feature IN ('age', 'vintage') OR feature LIKE '%premium%')
GROUP BY ALL"""

FEATURE_DRIFT = f"""
WITH {FITTED}, {NEW_CUSTOMERS},
sides AS (
    SELECT 1 AS trains, * FROM usable WHERE NOT holdout
    UNION ALL BY NAME SELECT 0 AS trains, * FROM new_customers
),
coded AS (
    SELECT trains, age, region_code, policy_sales_channel, previously_insured, annual_premium,
           vintage, driving_license, list_position(['Male', 'Female'], gender) AS gender,
           list_position(['No', 'Yes'], vehicle_damage) AS vehicle_damage,
           list_position(['< 1 Year', '1-2 Year', '> 2 Years'], vehicle_age) AS vehicle_age,
           annual_premium / nullif(age, 0) AS annual_premium_per_age,
           annual_premium / nullif(vintage, 0) AS premium_per_day
    FROM sides
),
cells AS (
    FROM (SELECT COLUMNS(*)::DOUBLE FROM coded)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE trains)))
),
counts AS (
    SELECT feature, x, sum(trains) AS t, sum(1 - trains) AS p
    FROM cells WHERE x IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT feature, p,
           feature IN ('age', 'vintage') OR feature LIKE '%premium%' AS is_quantity,
           abs(if(is_quantity, sum(t) OVER so_far, t) / nullif(sum(t) OVER whole, 0)
               - if(is_quantity, sum(p) OVER so_far, p) / nullif(sum(p) OVER whole, 0)) AS gap,
           if(is_quantity, x < min(x) FILTER (t > 0) OVER whole
                           OR x > max(x) FILTER (t > 0) OVER whole, t = 0) AS is_outside
    FROM counts
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
),
shifts AS (
    SELECT feature, if(is_quantity, max(gap), sum(gap) / 2) AS distance,
           sum(if(is_outside, p, 0))::BIGINT AS outside
    FROM gaps WHERE gap IS NOT NULL GROUP BY feature, is_quantity
)
SELECT feature, avg((x IS NULL)::INT) FILTER (trains = 1) AS training_missing,
       avg((x IS NULL)::INT) FILTER (trains = 0) AS prospect_missing, distance, outside
FROM cells LEFT JOIN shifts USING (feature) GROUP BY ALL"""
