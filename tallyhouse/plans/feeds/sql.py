"""DuckDB reference implementations of the feed queries, used by tests. Written for clarity rather than scale."""

from tallyhouse.sources.sql import csv_ctes

SLOT_KEY = "advertiser, end_date, audience, report"
_PRECEDENCE_DESC = "file_name DESC, arrived_at DESC, file_id DESC"

_FILE_NAME_CTES = r"""
judged AS (
  SELECT *, CASE WHEN NOT regexp_full_match(file_name, '(?s).*-analytics-.*-.*-mom-.*-\d{8}-\d{8}.csv.*')
                 THEN 'no_match'
                 WHEN NOT regexp_matches(file_name, 'counts|key_value') THEN 'wrong_kind'
                 WHEN split_part(file_name, '-', 1) = 'default' THEN 'excluded'
                 WHEN len(string_split(file_name, '-')) > 8
                   OR NOT regexp_full_match(split_part(file_name, '-', 8), '\d{8}\.csv') THEN 'malformed'
                 ELSE 'eligible' END AS verdict
  FROM feed_files
),
eligible AS (
  SELECT *, split_part(file_name, '-', 1) AS advertiser, split_part(file_name, '-', 3) AS audience,
         split_part(file_name, '-', 4) AS report, split_part(file_name, '-', 6) AS file_format,
         split_part(file_name, '-', 7) AS start_date, split_part(file_name, '-', 8)[:8] AS end_date,
         (SELECT min(run_ts) FROM feed_runs WHERE run_ts >= arrived_at) AS run_ts
  FROM judged WHERE verdict = 'eligible'
)"""

PARSED_CTES = f"""{_FILE_NAME_CTES}, {csv_ctes("eligible", "file_id")},
files AS (
  SELECT *, CASE WHEN n_columns = 0 THEN 'empty' WHEN n_records = 0 THEN 'header_only'
                 WHEN file_format = 'key_value' AND n_columns <> 2 THEN 'bad_width'
                 WHEN file_format IN ('key_value', 'counts') THEN file_format ELSE 'unknown_format' END AS status
  FROM eligible JOIN shapes USING (file_id)
)"""

_WINNERS = f"""
SELECT *, 150 AS min_value FROM files QUALIFY row_number() OVER (PARTITION BY {SLOT_KEY} ORDER BY {_PRECEDENCE_DESC}) = 1
"""
RUN_WINNERS = f"""
SELECT * FROM files JOIN feed_runs USING (run_ts)
QUALIFY row_number() OVER (PARTITION BY run_ts, {SLOT_KEY} ORDER BY {_PRECEDENCE_DESC}) = 1
"""


def entries_ctes(winners_query: str) -> str:
    """Build the `winners` and `entries` CTEs from a query that selects files, each with a `min_value`."""
    return f"""{PARSED_CTES},
winners AS ({winners_query}),
pairs AS (
  SELECT file_id, min_value, k.cell AS entry_key, v.cell, v.number,
         row_number() OVER (PARTITION BY file_id ORDER BY v.number DESC, record_no) AS place,
         count(*) FILTER (v.number > 100) OVER (PARTITION BY file_id) AS n_heavy
  FROM winners JOIN cells k USING (file_id) JOIN cells v USING (file_id, record_no)
  WHERE status = 'key_value' AND k.column_no = 1 AND v.column_no = 2 AND k.cell IS NOT NULL AND v.number > 0
),
listed AS (
  SELECT file_id, entry_key, cell, number, place FROM pairs
  WHERE CASE WHEN n_heavy > 1000 THEN number >= min_value ELSE place <= 1000 END
  UNION ALL SELECT file_id, column_name, cell, number, column_no FROM winners JOIN cells USING (file_id)
            WHERE status = 'counts' AND record_no = 1
  UNION ALL SELECT file_id, column_name, '', NULL, column_no FROM winners JOIN headers USING (file_id)
            WHERE status = 'header_only'
),
entries AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY min(place)) AS position, entry_key,
         last(cell ORDER BY place) AS cell, last(number ORDER BY place) AS value_number,
         last(CASE WHEN number IS NULL THEN cell END ORDER BY place) AS value_text
  FROM listed GROUP BY file_id, entry_key
)"""


_RUN_REPORTS_CTE = """
run_reports AS (
  SELECT *, floor(epoch(created_ts))::BIGINT::TEXT AS created,
         concat(target_root, strftime(run_ts - INTERVAL 1 DAY, '%Y%m%d'), '/', advertiser, '-analytics-mom-',
                start_date, '-', end_date, '_', created, '.json') AS report_key
  FROM (SELECT run_ts, advertiser, end_date, arg_max(start_date, file_name) AS start_date,
               count(DISTINCT file_name) AS n_files
        FROM eligible GROUP BY ALL)
  JOIN feed_runs USING (run_ts)
)"""

FEED_NAME_MANIFEST = f"""
WITH {_FILE_NAME_CTES}
SELECT file_id, judged.file_name, judged.verdict, advertiser, audience, report, file_format, start_date, end_date
FROM judged LEFT JOIN eligible USING (file_id)
"""

FEED_FILES_BY_ADVERTISER = f"""
WITH {_FILE_NAME_CTES}
SELECT *, row_number() OVER (PARTITION BY advertiser ORDER BY file_name) AS position,
       count(*) OVER (PARTITION BY advertiser) AS n_files
FROM (SELECT DISTINCT advertiser, file_name FROM eligible)
"""

FEED_FILES_BY_PERIOD = f"""
WITH {_FILE_NAME_CTES}
SELECT advertiser, end_date, arg_max(start_date, file_name) AS start_date, count(DISTINCT start_date) AS n_start_dates,
       count(*) AS n_files, list(file_name ORDER BY file_name) AS file_names,
       (sum(count(*)) OVER (PARTITION BY advertiser))::BIGINT AS advertiser_files
FROM (SELECT DISTINCT advertiser, start_date, end_date, file_name FROM eligible) GROUP BY advertiser, end_date
"""

FEED_DELIVERY_TIMELINESS = f"""
WITH {_FILE_NAME_CTES},
deliveries AS (
  SELECT advertiser, audience, report, date_trunc('month', last)::DATE AS month_start,
         min(arrived_at) <= last + INTERVAL 36 HOUR AS on_time
  FROM (SELECT *, try_strptime(end_date, '%Y%m%d')::DATE AS last FROM eligible)
  WHERE last = last_day(last) GROUP BY advertiser, audience, report, last
),
spans AS (
  SELECT advertiser, audience, report, min(month_start) AS since,
         max(max(month_start)) OVER (PARTITION BY advertiser) AS until
  FROM deliveries GROUP BY advertiser, audience, report
),
expected AS (SELECT *, unnest(generate_series(since, until, INTERVAL 1 MONTH))::DATE AS month_start FROM spans)
SELECT advertiser, month_start, count(*) AS n_expected, count(*) FILTER (on_time) AS n_on_time,
       count(*) FILTER (NOT on_time) AS n_late, count(*) FILTER (on_time IS NULL) AS n_missing
FROM expected LEFT JOIN deliveries USING (advertiser, audience, report, month_start) GROUP BY ALL
"""

FEED_FOLDER_LISTING = """
SELECT file_name, strlen(coalesce(csv_text, '')) AS size_bytes, md5(coalesce(csv_text, '')) AS checksum
FROM feed_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
"""

FEED_REJECTED_FILES = f"""
WITH {PARSED_CTES}
SELECT file_id, file_name, verdict AS reason FROM judged WHERE verdict <> 'eligible'
UNION ALL SELECT file_id, file_name, status FROM files WHERE status IN ('empty', 'bad_width', 'unknown_format')
"""

FEED_CELLS = f"""
WITH {PARSED_CTES},
everything AS (
  SELECT file_id, record_no, column_no, column_name, cell FROM cells
  UNION ALL SELECT file_id, 0, coalesce(column_no, 0), column_name, NULL
            FROM shapes LEFT JOIN headers USING (file_id) WHERE n_records = 0
)
SELECT file_id, advertiser, audience, report, end_date, record_no, column_no, column_name, cell
FROM eligible JOIN everything USING (file_id)
"""

FEED_STATUS_AUDIT = f"WITH {PARSED_CTES} SELECT file_id, advertiser, file_format, n_columns, n_records, status FROM files"

FEED_SUPERSEDED_FILES = f"""
WITH {PARSED_CTES}
SELECT f.file_id, {SLOT_KEY}, w.file_id AS winner_id,
       CASE WHEN f.file_name = w.file_name THEN 'same_name' WHEN f.file_format <> w.file_format THEN 'other_format'
            ELSE 'other_start' END AS reason,
       coalesce(f.csv_text, '') = coalesce(w.csv_text, '') AS same_content,
       f.status IN ('counts', 'key_value') AND w.status NOT IN ('counts', 'key_value') AS data_lost
FROM files f JOIN ({_WINNERS}) w USING ({SLOT_KEY}) WHERE f.file_id <> w.file_id
"""

FEED_RECORD_RECONCILIATION = f"""
WITH {PARSED_CTES},
records AS (
  SELECT file_id, record_no, k.cell AS entry_key, v.number,
         CASE WHEN k.cell IS NULL THEN 'no_key' WHEN v.cell IS NULL THEN 'no_value'
              WHEN v.number IS NULL THEN 'not_number' WHEN v.number <= 0 THEN 'not_positive' END AS fault
  FROM files JOIN cells k USING (file_id) JOIN cells v USING (file_id, record_no)
  WHERE status = 'key_value' AND k.column_no = 1 AND v.column_no = 2
),
weighed AS (
  SELECT *, count(*) FILTER (fault IS NULL AND number > 100) OVER (PARTITION BY file_id) AS n_heavy,
         row_number() OVER (PARTITION BY file_id, fault ORDER BY number DESC, record_no) AS place
  FROM records
),
fates AS (
  SELECT *, coalesce(fault, if(if(n_heavy > 1000, number < 150, place > 1000), 'cut', 'left')) AS fate FROM weighed
)
SELECT file_id, if(n_heavy > 1000, 'minimum', 'top') AS cut_rule, count(*) AS n_records, n_heavy,
       count(*) FILTER (fate = 'no_key') AS n_no_key, count(*) FILTER (fate = 'no_value') AS n_no_value,
       count(*) FILTER (fate = 'not_number') AS n_not_number, count(*) FILTER (fate = 'not_positive') AS n_not_positive,
       count(*) FILTER (fate = 'cut') AS n_cut,
       count(*) FILTER (fate = 'left') - count(DISTINCT entry_key) FILTER (fate = 'left') AS n_repeated,
       count(DISTINCT entry_key) FILTER (fate = 'left') AS n_kept
FROM fates GROUP BY file_id, n_heavy
"""

FEED_COLUMN_PROFILE = f"""
WITH {PARSED_CTES}
SELECT report, file_format, column_name, count(DISTINCT file_id) AS n_files,
       count(record_no) FILTER (cell IS NULL) AS n_missing,
       count(number) FILTER (NOT regexp_matches(cell, '[.eE]')) AS n_integer,
       count(number) FILTER (regexp_matches(cell, '[.eE]')) AS n_decimal, count(cell) - count(number) AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal > 0 THEN 'decimal' WHEN n_integer > 0 THEN 'integer'
            ELSE 'unknown' END AS inferred_type
FROM eligible JOIN headers USING (file_id) LEFT JOIN cells USING (file_id, column_no, column_name)
GROUP BY report, file_format, column_name
"""

FEED_HEADER_DRIFT = f"""
WITH {PARSED_CTES},
layouts AS (
  SELECT {SLOT_KEY}, list(column_name ORDER BY column_no) AS layout FROM ({_WINNERS}) JOIN headers USING (file_id)
  GROUP BY ALL
),
compared AS (
  SELECT *, lag(layout) OVER in_time AS previous, lag(end_date) OVER in_time AS previous_end_date
  FROM layouts WINDOW in_time AS (PARTITION BY advertiser, audience, report ORDER BY end_date)
)
SELECT advertiser, audience, report, end_date, previous_end_date,
       list_sort(list_distinct([c FOR c IN layout IF NOT list_contains(previous, c)])) AS added,
       list_sort(list_distinct([c FOR c IN previous IF NOT list_contains(layout, c)])) AS removed
FROM compared WHERE layout <> previous
"""

METRIC_MONTH_OVER_MONTH = f"""
WITH {PARSED_CTES},
amounts AS (
  SELECT advertiser, audience, report, column_name AS metric, date_trunc('month', last)::DATE AS month_start,
         last(number ORDER BY column_no) AS amount
  FROM (SELECT *, try_strptime(end_date, '%Y%m%d')::DATE AS last FROM ({_WINNERS})) JOIN cells USING (file_id)
  WHERE file_format = 'counts' AND record_no = 1 AND last = last_day(last) GROUP BY ALL HAVING amount IS NOT NULL
),
carried AS (
  SELECT advertiser, audience, report, metric, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
         amount AS previous_amount
  FROM amounts
)
SELECT *, amount / nullif(previous_amount, 0) AS ratio
FROM amounts LEFT JOIN carried USING (advertiser, audience, report, metric, month_start)
"""

FEED_REPORTS = f"""
WITH {entries_ctes(_WINNERS)}
SELECT advertiser, arg_max(start_date, file_name) OVER (PARTITION BY advertiser, end_date) AS start_date, end_date,
       audience, report, coalesce(position, 0) AS position, entry_key, value_number, value_text
FROM winners LEFT JOIN entries USING (file_id)
"""

FEED_PENDING_WORK = f"""
WITH {_FILE_NAME_CTES}
SELECT run_ts, count(DISTINCT file_name) AS n_files, count(DISTINCT advertiser) AS n_advertisers,
       n_files > 0 AS proceed,
       strftime(run_ts, '%Y-%m-%d') AS run_day, strftime(run_ts - INTERVAL 1 DAY, '%Y-%m-%d') AS previous_day,
       strftime(run_ts, '%Y%m%d') AS run_day_compact,
       strftime(run_ts - INTERVAL 1 DAY, '%Y%m%d') AS previous_day_compact
FROM feed_runs LEFT JOIN eligible USING (run_ts) GROUP BY run_ts
"""

FEED_ARCHIVE_LEDGER = f"""
WITH {_FILE_NAME_CTES},
fates AS (
  SELECT file_id, run_ts,
         CASE WHEN run_ts IS NULL THEN 'waiting'
              WHEN row_number() OVER (PARTITION BY run_ts, file_name ORDER BY {_PRECEDENCE_DESC}) > 1 THEN 'overwritten'
              ELSE 'archived' END AS fate
  FROM eligible
)
SELECT file_id, file_name, coalesce(fate, 'left') AS outcome, run_ts,
       CASE fate WHEN 'archived' THEN archive_root || strftime(run_ts, '%Y-%m-%d %H:%M:%S/') || file_name END
         AS archive_key,
       coalesce(strlen(csv_text), 0) AS size_bytes
FROM feed_files LEFT JOIN fates USING (file_id) LEFT JOIN feed_runs USING (run_ts)
"""

FEED_NOTIFICATION_OUTBOX = f"""
WITH {_FILE_NAME_CTES}, {_RUN_REPORTS_CTE}
SELECT run_ts, advertiser, end_date, generate_subscripts(string_split(destinations, ','), 1)::INT AS destination_no,
       unnest(string_split(destinations, ',')) AS destination,
       strftime(run_ts, 'analytics_dashboard_%Y-%m-%d %H:%M:%S_') || created AS message_id, report_key,
       json_object(
         'source', 'tallyhouse', 'message_id', message_id, 'message_type', 'response', 'job_name', 'feed_reports',
         'status', 'complete',
         'result', json_object(
           'report_for', json_object('type', 'analytics_report', 'group_name', 'analytics', 'advertiser', advertiser,
                                     'processed_file_loc', archive_root, 'count', '1'),
           'report_data_location', json_object('bucket', target_bucket, 'key', report_key)),
         'created_ts', created)::TEXT AS payload
FROM run_reports
"""

FEED_SCHEDULED_RUNS = f"""
WITH {entries_ctes(RUN_WINNERS)}, {_RUN_REPORTS_CTE},
sizes AS (
  SELECT run_ts, advertiser, end_date, count(position) AS n_entries FROM winners LEFT JOIN entries USING (file_id)
  GROUP BY ALL
)
SELECT run_ts, advertiser, start_date, end_date, report_key, n_files, n_entries,
       coalesce(len(string_split(destinations, ',')), 0)::INT AS n_messages
FROM run_reports JOIN sizes USING (run_ts, advertiser, end_date)
"""

FEED_CURRENT_UPSERT = f"""
WITH {entries_ctes(f"FROM ({RUN_WINNERS}) QUALIFY run_ts = max(run_ts) OVER (PARTITION BY {SLOT_KEY})")}
SELECT {SLOT_KEY}, position, entry_key, value_number, value_text, run_ts, file_id FROM winners JOIN entries USING (file_id)
"""

FEED_REPORT_IMPORT = f"""
WITH {entries_ctes(RUN_WINNERS)}, {_RUN_REPORTS_CTE},
announced AS (
  SELECT run_ts, advertiser, end_date, start_date, target_bucket AS bucket, report_key FROM run_reports
  WINDOW same_place AS (PARTITION BY target_bucket, report_key)
  QUALIFY run_ts = max(run_ts) OVER same_place
      AND bool_or(list_contains(string_split(destinations, ','), 'queue_board')) OVER same_place
)
SELECT bucket, report_key, advertiser, announced.start_date, end_date, audience, report,
       coalesce(position, 0) AS position, entry_key, value_number,
       CASE WHEN value_number IS NOT NULL AND NOT regexp_matches(cell, '[.eE]') THEN try_cast(cell AS BIGINT)
            WHEN value_number = floor(value_number) THEN try_cast(value_number AS BIGINT) END AS value_integer,
       value_text
FROM announced JOIN winners USING (run_ts, advertiser, end_date) LEFT JOIN entries USING (file_id)
"""
