"""Reference SQL (DuckDB) for the posted history batches."""

from auditlens.policy import DEFAULT_POLICY as P
from auditlens.sources.schemas import HISTORY_BOOL_FIELDS, HISTORY_TEXT_FIELDS
from auditlens.sources.uploads import ISO_TIMESTAMP

_SENS = "(?i)(" + "|".join(P.sens7) + ")"

RECORDS_CTE = rf"""
batches AS (
  SELECT batch_id, PostedAt, from_json(Body, '["json"]') AS elems
  FROM history_uploads
  WHERE coalesce(json_valid(Body), false) AND json_type(Body) = 'ARRAY'
),
valid AS (
  SELECT * FROM batches
  WHERE coalesce(list_bool_and([json_type(x) = 'OBJECT' for x in elems]), true)
),
recs AS (
  SELECT batch_id, PostedAt, CAST(i - 1 AS INTEGER) AS position, elems[i] AS rec
  FROM valid, range(1, len(elems) + 1) AS r(i)
),
timed AS (
  SELECT *, rec->>'EventTime' AS et_text FROM recs
),
parsed AS (
  SELECT *, CASE WHEN regexp_matches(et_text, '{ISO_TIMESTAMP}')
                 THEN TRY_CAST(CASE WHEN regexp_matches(et_text, '(Z|z|[+-]\d{{2}}(:?\d{{2}})?)$')
                                    THEN et_text ELSE et_text || 'Z' END AS TIMESTAMPTZ) END AS et
  FROM timed
)
"""

HISTORY_FIELDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT batch_id, position, et AS EventTime, coalesce(rec->>'ObjectName', '') AS ObjectName,
       split_part(coalesce(rec->>'ObjectName', ''), '.', 1) AS SchemaName,
       regexp_matches(coalesce(rec->>'ObjectName', ''), '{_SENS}') AS IsSensitiveObject,
       (extract(hour FROM et AT TIME ZONE 'UTC') < 6 OR extract(hour FROM et AT TIME ZONE 'UTC') >= 18)
         AS IsAfterHours
FROM parsed WHERE et IS NOT NULL
"""

_TEXT = ", ".join(f"rec->>'{f}' AS {f}_s" for f in HISTORY_TEXT_FIELDS)
_BOOL = ", ".join(f"TRY_CAST(lower(rec->>'{f}') AS BOOLEAN) AS {f}_b" for f in HISTORY_BOOL_FIELDS)

HISTORY_INGEST_SQL = f"""
WITH {RECORDS_CTE}
SELECT PostedAt AS TimeGenerated, et AS EventTime_t, {_TEXT}, {_BOOL},
       TRY_CAST(rec->>'AnomalyScore' AS DOUBLE) AS AnomalyScore_d,
       CAST(et AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM parsed WHERE et IS NOT NULL
"""

_EVENT = ", ".join([*(f"{f}_s" for f in HISTORY_TEXT_FIELDS), *(f"{f}_b" for f in HISTORY_BOOL_FIELDS), "AnomalyScore_d"])

HISTORY_MERGE_SQL = f"""
WITH {RECORDS_CTE},
both_sides AS (
  SELECT TimeGenerated, EventTime_t, {_EVENT} FROM history_audit
  UNION ALL
  SELECT PostedAt, et, {_TEXT}, {_BOOL}, TRY_CAST(rec->>'AnomalyScore' AS DOUBLE) FROM parsed WHERE et IS NOT NULL
)
SELECT min(TimeGenerated) AS TimeGenerated, EventTime_t, {_EVENT},
       CAST(EventTime_t AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM both_sides GROUP BY EventTime_t, {_EVENT}
"""
