"""Reference SQL (DuckDB dialect) for the log queries. Tests compare the Spark jobs against it."""


def _text_field_sql(name: str) -> str:
    return f"if(json_type(body, '$.{name}') = 'VARCHAR', body ->> '{name}', NULL) AS {name}"


def _integer_field_sql(name: str) -> str:
    is_integer = f"ends_with(json_type(body, '$.{name}'), 'BIGINT')"
    return f"if({is_integer}, try_cast(body ->> '{name}' AS BIGINT), NULL) AS {name}"


_TEXT_FIELDS = (
    "status",
    "dataset",
    "file",
    "source",
    "target",
    "destination",
    "reference",
)

EVENTS = rf"""
log_lines AS (
    SELECT *,
           CASE WHEN json_valid(line_text) AND starts_with(ltrim(line_text), '{{')
                THEN line_text::JSON END AS body,
           try_strptime(regexp_extract(
               log_path,
               '^logs/(?:validation/validate|transformation/transform)_(.{{19}})Z\.json$', 1),
               '%Y-%m-%dT%H-%M-%S') AS run_ts
    FROM run_logs WHERE line_text <> ''
),
log_events AS (
    SELECT *, {", ".join(map(_text_field_sql, _TEXT_FIELDS))}, {_integer_field_sql("invalid_count")}, {_integer_field_sql("attempt")}
    FROM log_lines
)"""

RUN_LOG_EVENTS = f"""
WITH {EVENTS}
SELECT DISTINCT log_path, line_no,
       if(run_ts IS NULL, NULL, split_part(log_path, '/', 2)) AS stage, run_ts,
       CASE WHEN body IS NULL THEN 'malformed' WHEN status IS NOT NULL THEN status
            WHEN (body ->> 'target') IS NOT NULL THEN 'moved'
            WHEN (body ->> 'destination') IS NOT NULL THEN 'archived'
            WHEN (body ->> 'missing_datasets') IS NOT NULL THEN 'datasets_missing'
            ELSE 'note' END AS kind,
       dataset, coalesce(file, source) AS file, coalesce(target, destination) AS target,
       reference, invalid_count, attempt
FROM log_events
"""

RUN_LOG_FILE_TRACE = f"""
WITH {EVENTS},
acceptances AS (
    SELECT target AS raw_path, run_ts AS accepted_at,
           lead(run_ts) OVER (PARTITION BY target ORDER BY run_ts) AS accepted_again_at
    FROM log_events WHERE starts_with(target, 'raw/') AND run_ts IS NOT NULL GROUP BY target, run_ts
)
SELECT raw_path, accepted_at, min(e.run_ts) AS archived_at,
       date_diff('second', accepted_at, archived_at) AS wait_seconds,
       CASE WHEN archived_at IS NOT NULL THEN 'archived'
            WHEN accepted_again_at IS NOT NULL THEN 'replaced' ELSE 'pending' END AS state
FROM acceptances LEFT JOIN log_events e
  ON e.source = raw_path AND e.destination IS NOT NULL AND e.run_ts >= accepted_at
 AND e.run_ts < coalesce(accepted_again_at, 'infinity')
GROUP BY raw_path, accepted_at, accepted_again_at
"""

RUN_LOG_REJECTION_CAUSES = f"""
WITH {EVENTS},
causes AS (
    SELECT *, 'missing' AS cause, unnest(body -> '$.missing_columns[*]') AS element FROM log_events
    UNION ALL SELECT *, 'extra', unnest(body -> '$.extra_columns[*]') FROM log_events
)
SELECT date_trunc('month', run_ts)::DATE AS log_month, dataset, cause,
       element ->> '$' AS column_name, count(DISTINCT file) AS files, max(run_ts) AS last_seen
FROM causes
WHERE status = 'rejected' AND run_ts IS NOT NULL AND dataset IS NOT NULL AND file IS NOT NULL
  AND json_type(element) = 'VARCHAR'
GROUP BY ALL
"""
