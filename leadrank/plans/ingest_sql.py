"""DuckDB SQL for the expected output of the ``ingest`` jobs."""

from leadrank.plans.inputs_sql import LEADS, NEW_CUSTOMERS
from leadrank.sources.schemas import LEAD

LEAD_SNAPSHOT = f"""
WITH {LEADS}
SELECT * REPLACE (nullif(gender, '') AS gender, nullif(vehicle_age, '') AS vehicle_age,
                  nullif(vehicle_damage, '') AS vehicle_damage)
FROM leads"""

UNIONED_SOURCES = f"""
WITH {LEADS}, {NEW_CUSTOMERS}
SELECT 'leads' AS source, * FROM leads
UNION ALL BY NAME SELECT 'prospects' AS source, * FROM new_customers"""

PROSPECT_RECORDS = f"""
WITH {NEW_CUSTOMERS}
SELECT * REPLACE (
    strftime(make_timestamp(epoch_us(listed_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS listed_at)
FROM new_customers"""

_SPLIT_LINES = """
pieces AS (
    SELECT *, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM lead_lines
),
split_lines AS (
    SELECT *,
           line_no <> 1 AND len(quoted) = 14 AND array_to_string(quoted, ',') = raw_line AS whole,
           [nullif(CASE WHEN q[1] = '"' THEN replace(q[2:-2], '""', '"') ELSE q END, '')
            FOR q IN quoted] AS f
    FROM pieces
)"""

ACCEPTED_LINES = rf"""
WITH {_SPLIT_LINES},
typed AS (
    SELECT *, [try_cast(regexp_extract(t, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT) FOR t IN f] AS i,
              [try_cast(regexp_extract(t, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) FOR t IN f] AS d
    FROM split_lines WHERE whole
)
SELECT file_name, line_no, i[1] AS id, f[2] AS gender, i[3] AS age, d[4] AS region_code,
       d[5] AS policy_sales_channel, i[7] AS previously_insured, d[8] AS annual_premium,
       i[9] AS vintage, i[10] AS response, i[12] AS driving_license, f[13] AS vehicle_age,
       f[14] AS vehicle_damage
FROM typed
WHERE i[1] IS NOT NULL
  AND list_bool_and([f[k] IS NULL OR i[k] IS NOT NULL FOR k IN [3, 7, 9, 10, 12]])
  AND list_bool_and([f[k] IS NULL OR d[k] IS NOT NULL FOR k IN [4, 5, 8]])"""

LINE_AUDIT = f"""
WITH {_SPLIT_LINES}
SELECT file_name,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(*) FILTER (line_no <> 1 AND raw_line = '') AS empty_lines,
       count(*) FILTER (whole) AS full_lines,
       data_lines - empty_lines - full_lines AS misshapen_lines,
       count(*) FILTER (whole AND f[1] IS NULL) AS without_id,
       count(*) FILTER (whole AND f[6] IS NULL) AS without_insurance,
       count(*) FILTER (whole AND f[11] IS NULL) AS without_vehicle,
       count(DISTINCT f[1]) FILTER (whole) AS distinct_ids
FROM split_lines GROUP BY file_name"""

_NUMBER = "json_type(item, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
_FIELD_READERS = {
    "string": "CASE WHEN json_type(item, '$.{0}') = 'VARCHAR' THEN item ->> '{0}' END AS {0}",
    "double": f"CASE WHEN {_NUMBER} THEN nullif((item ->> '{{0}}')::DOUBLE, 'NaN') END AS {{0}}",
    "bigint": f"""CASE WHEN {_NUMBER} AND try_cast(item ->> '{{0}}' AS DOUBLE) % 1 = 0
                       THEN try_cast(item ->> '{{0}}' AS BIGINT) END AS {{0}}""",
}
_FIELDS = ", ".join(
    _FIELD_READERS[f.dataType.simpleString()].format(f.name) for f in LEAD
)

REQUEST_RECORDS = f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN json(payload) END AS body
    FROM (SELECT DISTINCT * FROM score_requests)
),
listed AS (
    SELECT *, CASE json_type(body) WHEN 'OBJECT' THEN [body]
                                   WHEN 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM bodies
),
requests AS (
    SELECT *, CASE WHEN regexp_full_match(coalesce(payload, ''), '\\s*')
                     OR body::VARCHAR IN ('null', '{{}}', '[]') THEN 'empty'
                   WHEN list_bool_and([json_type(x) = 'OBJECT' FOR x IN items]) THEN 'ok'
                   ELSE 'malformed' END AS status
    FROM listed
),
request_records AS (
    SELECT received_at, request_id, position::INTEGER AS position, {_FIELDS}
    FROM (SELECT received_at, request_id, unnest(items) AS item,
                 generate_subscripts(items, 1) AS position
          FROM requests WHERE status = 'ok')
)"""

DECODED_RECORDS = (
    f"WITH {REQUEST_RECORDS} SELECT * EXCLUDE (received_at) FROM request_records"
)

REQUEST_CHECKS = f"""
WITH {REQUEST_RECORDS}
SELECT request_id, status, count(position) AS records,
       count(*) FILTER (age <> 0 AND vintage <> 0 AND annual_premium IS NOT NULL
                        AND vehicle_damage IN ('Yes', 'No')) AS scorable,
       records - count(nullif(age, 0)) AS bad_age,
       records - count(nullif(vintage, 0)) AS bad_vintage,
       records - count(annual_premium) AS bad_premium,
       records - count(*) FILTER (vehicle_damage IN ('Yes', 'No')) AS bad_damage
FROM requests LEFT JOIN request_records USING (request_id) GROUP BY request_id, status"""
