"""DuckDB reference queries for the ``exploration`` jobs."""

from leadrank.plans.inputs_sql import ENGINEERED, LEADS, NUMERIC_COLUMNS

HYPOTHESIS_EVIDENCE = f"""
WITH {LEADS},
segments AS (
    SELECT response, annual_premium, previously_insured::VARCHAR AS H1,
           CASE WHEN vehicle_damage IN ('Yes', 'No') THEN vehicle_damage END AS H2,
           CASE age > 30 WHEN true THEN '>30' WHEN false THEN '<=30' END AS H3,
           vehicle_age AS H4, gender AS H5,
           CASE annual_premium > 40000 WHEN true THEN '>40000' WHEN false THEN '<=40000' END AS H6,
           H2 AS H7
    FROM leads
)
SELECT hypothesis, segment, count(*) AS leads, count(*) FILTER (response = 0) AS declined,
       count(*) FILTER (response = 1) AS interested, avg(response) AS response_rate,
       coalesce(sum(annual_premium), 0) AS premium_sum, avg(annual_premium) AS premium_mean
FROM (UNPIVOT segments ON H1, H2, H3, H4, H5, H6, H7 INTO NAME hypothesis VALUE segment)
GROUP BY ALL"""

AGE_SUMMARY = f"""
WITH {LEADS}
SELECT age, count(*) AS leads, count(vintage) AS vintage_count,
       coalesce(sum(vintage), 0)::BIGINT AS vintage_sum, avg(vintage) AS vintage_mean,
       count(annual_premium) AS premium_count, coalesce(sum(annual_premium), 0) AS premium_sum,
       avg(annual_premium) AS premium_mean
FROM leads WHERE age IS NOT NULL GROUP BY age"""

CATEGORY_SUMMARY = f"""
WITH {ENGINEERED}
SELECT feature AS attribute, x AS category, count(*) AS leads,
       count(vehicle_damage) AS damage_count, count(response) AS answered,
       avg(response) AS response_rate, coalesce(sum(annual_premium), 0) AS premium_sum
FROM feature_values JOIN engineered ON lead_id = id
WHERE feature IN ('gender', 'vehicle_age', 'vehicle_damage', 'region_code', 'policy_sales_channel')
GROUP BY ALL"""

CROSS_COUNTS = f"""
WITH {LEADS},
texts AS (
    UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM leads)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME attribute VALUE content
),
pairs (x_attribute, y_attribute) AS (
    VALUES ('age', 'response'), ('vehicle_damage', 'gender'), ('vehicle_age', 'gender'),
           ('vehicle_damage', 'vehicle_age'), ('response', 'previously_insured'),
           ('vehicle_age', 'response'), ('response', 'gender')
)
SELECT x_attribute, y_attribute, x.content AS x_value, y.content AS y_value, count(*) AS leads
FROM pairs JOIN texts x ON x.attribute = x_attribute
           JOIN texts y ON y.attribute = y_attribute AND y.id = x.id
GROUP BY ALL"""

BAND_MEANS = f"""
WITH {ENGINEERED},
series (measure, band_width) AS (VALUES ('vintage', 5), ('vintage', 10), ('annual_premium', 10)),
by_age AS (
    SELECT measure, band_width, age, count(*) AS n, sum(x) AS total
    FROM feature_values JOIN leads ON lead_id = id JOIN series ON measure = feature
    WHERE age BETWEEN 21 AND 80 GROUP BY ALL
)
SELECT measure, band_width, (20 + (age - 21) // band_width * band_width)::INTEGER AS band_lo,
       band_lo + band_width AS band_hi, sum(n)::BIGINT AS leads, count(*) AS ages,
       avg(total / n) AS mean_of_means, sum(total) / sum(n) AS lead_mean
FROM by_age GROUP BY measure, band_width, band_lo"""

_BIN_COUNTS = """
widened AS (
    SELECT * REPLACE (lo - if(lo = hi, 0.5, 0) AS lo, hi + if(lo = hi, 0.5, 0) AS hi) FROM extents
),
placed AS (
    SELECT feature, least(floor(bins * (x - lo) / (hi - lo)) + 1, bins) AS bin, count(*) AS held
    FROM feature_values JOIN widened USING (feature) GROUP BY ALL
),
bin_counts AS (
    SELECT feature AS attribute, bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / bins AS bin_lo,
           lo + bin * (hi - lo) / bins AS bin_hi, coalesce(held, 0) AS leads,
           coalesce(held, 0) / (n * (hi - lo) / bins) AS density
    FROM (SELECT *, unnest(generate_series(1, bins::BIGINT)) AS bin FROM widened)
    LEFT JOIN placed USING (feature, bin)
)"""

EQUAL_WIDTH_HISTOGRAMS = f"""
WITH {ENGINEERED},
extents AS (
    SELECT feature, count(*) AS n, min(x) AS lo, max(x) AS hi, 25 AS bins
    FROM feature_values WHERE feature IN {NUMERIC_COLUMNS} GROUP BY feature
), {_BIN_COUNTS}
SELECT * EXCLUDE (density) FROM bin_counts"""

SPREAD_HISTOGRAMS = f"""
WITH {ENGINEERED},
extents AS (
    SELECT feature, count(*) AS n, min(x) AS lo, max(x) AS hi,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / pow(n, 1 / 3) AS h,
           least(if(h = 0, floor(sqrt(n)), ceil((hi - lo) / h)), 50) AS bins
    FROM feature_values WHERE feature IN ('annual_premium', 'age') GROUP BY feature
), {_BIN_COUNTS}
SELECT * FROM bin_counts"""

_DENSITIES = """
grids AS (
    SELECT curve, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) - 3 * h AS lo,
           max(x) + 3 * h AS hi
    FROM premiums GROUP BY curve HAVING min(x) < max(x)
),
points AS (
    SELECT curve, h, point::INTEGER AS point, lo + (point - 1) * (hi - lo) / 199 AS premium
    FROM (SELECT *, unnest(generate_series(1, 200)) AS point FROM grids)
),
densities AS (
    SELECT curve, point, premium,
           sum(exp(-pow((premium - x) / h, 2) / 2))
               / ((SELECT count(*) FROM premiums) * h * sqrt(2 * pi())) AS density
    FROM points JOIN premiums USING (curve) GROUP BY curve, point, premium, h
)"""

PREMIUM_DENSITY = f"""
WITH {LEADS},
premiums AS (SELECT 0 AS curve, annual_premium AS x FROM leads WHERE x IS NOT NULL), {_DENSITIES}
SELECT point, premium, if(density < 1e-18, 0, density) AS density FROM densities"""

PREMIUM_DENSITY_BY_GENDER = f"""
WITH {LEADS},
premiums AS (
    SELECT gender AS curve, annual_premium AS x
    FROM leads WHERE x IS NOT NULL AND gender IN ('Male', 'Female')
), {_DENSITIES}
SELECT curve AS gender, point, premium, if(density < 1e-18, 0, density) AS density FROM densities"""

_VALUE_PAIRS = """
value_pairs AS (
    SELECT a.feature AS x_attribute, b.feature AS y_attribute, a.x, b.x AS y
    FROM chosen a JOIN chosen b USING (lead_id)
)"""

PEARSON_MATRIX = f"""
WITH {ENGINEERED},
chosen AS (
    SELECT lead_id, feature, x - min(x) OVER (PARTITION BY feature) AS x
    FROM feature_values WHERE feature IN {NUMERIC_COLUMNS}
), {_VALUE_PAIRS}
SELECT x_attribute, y_attribute, count(*) AS leads,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM value_pairs GROUP BY x_attribute, y_attribute"""

KENDALL_MATRIX = f"""
WITH {ENGINEERED},
chosen AS (FROM feature_values WHERE feature IN ('gender', 'vehicle_age', 'vehicle_damage')),
{_VALUE_PAIRS},
cells AS (SELECT x_attribute, y_attribute, x, y, count(*) AS n FROM value_pairs GROUP BY ALL)
SELECT x_attribute, y_attribute, (sum(a.n) FILTER (a.x = b.x AND a.y = b.y))::BIGINT AS leads,
       sum(a.n * b.n * sign(a.x - b.x) * sign(a.y - b.y))
           / sqrt(sum(a.n * b.n) FILTER (a.x <> b.x) * sum(a.n * b.n) FILTER (a.y <> b.y)) AS tau
FROM cells a JOIN cells b USING (x_attribute, y_attribute) GROUP BY x_attribute, y_attribute"""

FEATURE_ROC_AUC = f"""
WITH {ENGINEERED},
ranked AS (
    SELECT feature, answer, rank() OVER (PARTITION BY feature ORDER BY x)
                            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mid_rank
    FROM feature_values
    WHERE answer IS NOT NULL
      AND feature NOT IN ('id', 'response', 'region_code', 'policy_sales_channel')
)
SELECT feature, sum(answer)::BIGINT AS positives, count(*) - positives AS negatives,
       (sum(answer * mid_rank) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY feature"""
