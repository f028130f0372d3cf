"""DuckDB SQL for the expected output of the ``preparation`` jobs."""

from leadrank.plans.inputs_sql import (
    ENGINEERED,
    FITTED,
    LEADS_WITH_FOLDS,
    LEADS,
    MODEL_INPUTS,
    NEW_CUSTOMERS,
    JOIN_FITTED_STATE,
)

ENGINEERED_LEADS = f"WITH {ENGINEERED} SELECT * FROM engineered"

TEXT_FLAGS = f"""
WITH {ENGINEERED}
SELECT COLUMNS(['id', 'gender', 'previously_insured', 'driving_license', 'vehicle_damage'])::VARCHAR
FROM engineered"""

MINMAX_SCALED_CUSTOMERS = f"""
WITH {LEADS},
customers AS (
    SELECT 'leads' AS source, id, age, vintage FROM leads
    UNION ALL SELECT 'prospects', id, age, vintage FROM prospects
)
SELECT source, id,
       (age - (SELECT min(age) FROM leads))
           / (SELECT greatest(max(age) - min(age), 1) FROM leads) AS age_scaled,
       (vintage - (SELECT min(vintage) FROM leads))
           / (SELECT greatest(max(vintage) - min(vintage), 1) FROM leads) AS vintage_scaled
FROM customers"""

ROBUST_SCALED_PREMIUMS = f"""
WITH {ENGINEERED}
SELECT id, (COLUMNS('premium') - median(COLUMNS('premium')) OVER ())
           / coalesce(nullif(quantile_cont(COLUMNS('premium'), 0.75) OVER ()
                             - quantile_cont(COLUMNS('premium'), 0.25) OVER (), 0), 1)
FROM engineered"""

CATEGORY_RATES = f"""
WITH {ENGINEERED}
SELECT id, 0 * gender + avg(response) OVER (PARTITION BY gender) AS gender_rate,
       0 * region_code + avg(response) OVER (PARTITION BY region_code) AS region_rate,
       0 * policy_sales_channel + avg(response) OVER (PARTITION BY policy_sales_channel)
           AS channel_rate
FROM engineered"""

STRATIFIED_FOLDS = f"WITH {LEADS_WITH_FOLDS} SELECT id, response, fold FROM folded"

OUT_OF_FOLD_RATES = f"""
WITH {LEADS_WITH_FOLDS},
rated AS (
    SELECT *, (SELECT avg(response) FROM folded WHERE fold <> own.fold) AS overall FROM folded own
)
SELECT id, fold,
       coalesce((SELECT avg(response) FROM folded WHERE fold <> own.fold AND gender = own.gender
                 AND gender IN ('Male', 'Female')), overall) AS gender_rate,
       coalesce((SELECT avg(response) FROM folded WHERE fold <> own.fold
                 AND region_code = own.region_code), overall) AS region_rate,
       coalesce((SELECT avg(response) FROM folded WHERE fold <> own.fold
                 AND policy_sales_channel = own.policy_sales_channel), overall) AS channel_rate
FROM rated own"""

FITTED_VALUES = f"""
WITH {FITTED},
training AS (
    UNPIVOT (SELECT response AS answer, response::DOUBLE AS response, age::DOUBLE AS age,
                    vintage::DOUBLE AS vintage, annual_premium,
                    annual_premium / age AS annual_premium_per_age,
                    annual_premium / vintage AS premium_per_day, region_code, policy_sales_channel,
                    CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 END::DOUBLE AS gender
             FROM usable WHERE NOT holdout)
    ON COLUMNS(* EXCLUDE (answer)) INTO NAME feature VALUE x
),
scalars AS (
    UNPIVOT (SELECT feature, min(x) AS min, max(x) AS max, avg(x) AS mean, median(x) AS median,
                    quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
             FROM training GROUP BY feature)
    ON COLUMNS(* EXCLUDE (feature)) INTO NAME statistic VALUE value
)
SELECT feature, statistic, NULL::DOUBLE AS category, value FROM scalars
WHERE feature IN ('age', 'vintage') AND statistic IN ('min', 'max')
   OR feature LIKE '%premium%' AND statistic IN ('median', 'iqr')
   OR feature = 'response' AND statistic = 'mean'
UNION ALL
SELECT feature, 'rate', x, avg(answer) FROM training
WHERE feature IN ('gender', 'region_code', 'policy_sales_channel') GROUP BY feature, x"""

TRAINING_SET = f"""
WITH {FITTED} SELECT id, holdout, response, {MODEL_INPUTS} FROM usable raw {JOIN_FITTED_STATE}"""

PROSPECT_INPUTS = f"""
WITH {FITTED}, {NEW_CUSTOMERS}
SELECT id, {MODEL_INPUTS} FROM new_customers raw {JOIN_FITTED_STATE}"""
