"""DuckDB reference queries that tests use to check each streaming job's output after a full table replay."""

from tallyhouse.plans.densities.sql import KERNEL, SILVERMAN, shown
from tallyhouse.plans.feed_rows.sql import FEED_KEY, RANKED_CTES
from tallyhouse.plans.feeds.sql import (
    FEED_ARCHIVE_LEDGER,
    FEED_SCHEDULED_RUNS,
    PARSED_CTES,
    RUN_WINNERS,
    SLOT_KEY,
    entries_ctes,
)
from tallyhouse.plans.passengers.sql import labelled
from tallyhouse.plans.words.sql import BOOK_WORDS_CTE

STREAM_WORD_COUNTS = f"""
WITH {BOOK_WORDS_CTE} SELECT word, count(*) AS n, max(loaded_at) AS last_seen FROM words GROUP BY word
"""

STREAM_COHORT_MEANS = f"""
WITH {labelled()}
SELECT pclass, person, count(*) AS n, count(survived) AS n_outcomes, avg(survived) AS mean_survived,
       count(age) AS n_ages, avg(age) AS mean_age, max(received_at) AS last_received
FROM labelled WHERE pclass IS NOT NULL AND person IS NOT NULL GROUP BY ALL
"""

STREAM_MONTHLY_BANDWIDTH = f"""
SELECT series, month_start, count(*) AS n, {shown("avg(v)", "mean")}, {shown("min(v)", "smallest")},
       {shown("max(v)", "largest")}, {shown(SILVERMAN, "bandwidth")}
FROM (SELECT DISTINCT point_id, series, date_trunc('month', observed_at)::DATE AS month_start, reading AS v
      FROM observations WHERE isfinite(reading) AND series IS NOT NULL AND observed_at IS NOT NULL)
GROUP BY series, month_start
"""

STREAM_SERIES_DENSITY = f"""
SELECT series, i, {shown("max(x)", "x")}, count(*) AS n, {shown(f"sum({KERNEL})", "kernel_sum")},
       {shown(f"avg({KERNEL})", "density")}
FROM (SELECT *, -8 + i * (16 / 99) AS x, 0.25e0 AS h
      FROM (SELECT series, reading AS v, unnest(range(100))::INT AS i FROM observations))
WHERE isfinite(v) AND series IS NOT NULL GROUP BY series, i
"""

STREAM_FEED_INTAKE = f"""
WITH {PARSED_CTES}
SELECT file_id, advertiser, audience, report, file_format, start_date, end_date, arrived_at,
       coalesce(strlen(csv_text), 0) AS size_bytes, n_records
FROM files
"""

STREAM_FEED_REPORTS = f"""
WITH {entries_ctes(RUN_WINNERS)}
SELECT run_ts, {SLOT_KEY}, (dense_rank() OVER (PARTITION BY advertiser, end_date ORDER BY run_ts))::INT AS edition,
       file_id, count(position) AS n_entries
FROM winners LEFT JOIN entries USING (file_id) GROUP BY run_ts, {SLOT_KEY}, file_id
"""

STREAM_FEED_DELIVERY = f"""
SELECT file_id, run_ts, archive_key, md5(coalesce(csv_text, '')) AS checksum, report_key,
       coalesce(given, 0) AS n_entries, n_messages
FROM (SELECT *, split_part(file_name, '-', 1) AS advertiser, split_part(file_name, '-', 8)[:8] AS end_date
      FROM ({FEED_ARCHIVE_LEDGER}) WHERE outcome = 'archived')
JOIN feed_files USING (file_id)
JOIN ({FEED_SCHEDULED_RUNS}) USING (run_ts, advertiser, end_date)
LEFT JOIN (SELECT file_id, n_entries AS given FROM ({STREAM_FEED_REPORTS})) USING (file_id)
"""

STREAM_ADAPTIVE_TOP_ROWS = f"WITH {RANKED_CTES} SELECT row_id, {FEED_KEY}, entry_key, entry_value, cut_rule FROM kept"
