"""DuckDB SQL for the expected output of the ``feeds`` jobs after all input is processed."""

from leadrank.plans.ingest_sql import REQUEST_RECORDS
from leadrank.plans.inputs_sql import (
    ENGINEERED,
    FITTED,
    MODEL_INPUTS,
    JOIN_FITTED_STATE,
)

REQUEST_INPUTS = f"""
WITH {FITTED}, {REQUEST_RECORDS}
SELECT request_id, position, id, {MODEL_INPUTS} FROM request_records raw {JOIN_FITTED_STATE}"""

LATEST_RECORDS = f"""
WITH {REQUEST_RECORDS}
SELECT * EXCLUDE (response, received_at, request_id, position), received_at, request_id, position,
       count(*) OVER (PARTITION BY id) AS times_seen
FROM request_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY received_at DESC, request_id DESC, position DESC) = 1"""

DAILY_REQUEST_COUNTS = f"""
WITH {REQUEST_RECORDS}
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, caller, count(*) AS requests,
       count(*) FILTER (status = 'empty') AS empty_requests,
       count(*) FILTER (status = 'malformed') AS malformed_requests,
       sum(if(status = 'ok', len(items), 0))::BIGINT AS records
FROM requests GROUP BY ALL"""

RESPONSE_RATES = f"""
WITH {ENGINEERED}
SELECT feature AS attribute, x AS category, count(*) AS answered, sum(answer)::BIGINT AS positives,
       avg(answer) AS response_rate
FROM feature_values
WHERE answer IS NOT NULL AND feature IN ('gender', 'region_code', 'policy_sales_channel')
GROUP BY ALL"""
