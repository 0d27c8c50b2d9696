"""DuckDB reference queries for the feed-row tests, written for clarity rather than scale."""

from tallyhouse.plans.densities.sql import log_density_query

FEED_KEY = "advertiser, audience, report, end_date"
_IS_USABLE = "entry_key IS NOT NULL AND isfinite(entry_value) AND entry_value > 0"
_USABLE_CTE = f"usable AS (SELECT * FROM feed_rows WHERE {_IS_USABLE})"

RANKED_CTES = f"""{_USABLE_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {FEED_KEY} ORDER BY entry_value DESC, row_id) AS place,
         CASE WHEN count(*) FILTER (entry_value > 100) OVER (PARTITION BY {FEED_KEY}) > 1000
              THEN 'minimum' ELSE 'top' END AS cut_rule
  FROM usable
),
kept AS (SELECT * FROM ranked WHERE CASE cut_rule WHEN 'top' THEN place <= 1000 ELSE entry_value >= 150 END)"""

RANKED_FEED_ROWS = f"""
SELECT *, row_number() OVER (PARTITION BY {FEED_KEY} ORDER BY entry_value DESC NULLS LAST, row_id) AS position
FROM (SELECT row_id, {FEED_KEY}, entry_key, CASE WHEN isfinite(entry_value) THEN entry_value END AS entry_value
      FROM feed_rows WHERE entry_key IS NOT NULL)
"""

TOP_ROWS_PER_FEED = f"""
WITH {RANKED_CTES} SELECT row_id, {FEED_KEY}, entry_key, entry_value, place::INT AS position FROM ranked WHERE place <= 1000
"""

ADAPTIVE_TOP_KEYS = f"""
WITH {RANKED_CTES}
SELECT {FEED_KEY}, entry_key, arg_max(entry_value, place) AS entry_value,
       row_number() OVER (PARTITION BY {FEED_KEY} ORDER BY min(place)) AS position, cut_rule
FROM kept GROUP BY {FEED_KEY}, entry_key, cut_rule
"""

ADVERTISER_TOP_KEYS = f"""
WITH {_USABLE_CTE},
totals AS (
  SELECT advertiser, audience, report, entry_key, sum(entry_value) AS total, count(DISTINCT end_date) AS n_periods
  FROM usable GROUP BY ALL
)
SELECT advertiser, audience, report, entry_key,
       (row_number() OVER (subject ORDER BY round(total, 4) DESC, entry_key))::INT AS position,
       total, n_periods, total / sum(total) OVER subject AS share
FROM totals WINDOW subject AS (PARTITION BY advertiser, audience, report) QUALIFY position <= 1000
"""

MIN_VALUE_IMPACT = f"""
WITH {RANKED_CTES},
tried AS (
  SELECT *, CASE cut_rule WHEN 'top' THEN place <= 1000 ELSE entry_value >= min_value END AS is_kept
  FROM (SELECT *, unnest((SELECT list(DISTINCT min_value) FROM feed_runs)) AS min_value FROM ranked)
)
SELECT min_value, advertiser, report, count(*) FILTER (place = 1 AND cut_rule = 'minimum') AS n_heavy_feeds,
       count(*) AS n_usable, count(*) FILTER (is_kept) AS n_kept,
       coalesce(sum(entry_value) FILTER (is_kept), 0) / sum(entry_value) AS kept_share
FROM tried GROUP BY ALL
"""

FEED_VOLUME_SUMMARY = f"""
SELECT {FEED_KEY}, count(*) AS n_rows, count(entry_key) AS n_keyed, count(*) FILTER ({_IS_USABLE}) AS n_usable,
       count(*) FILTER ({_IS_USABLE} AND entry_value > 100) AS n_heavy,
       count(DISTINCT entry_key) FILTER ({_IS_USABLE}) AS n_keys,
       coalesce(sum(entry_value) FILTER ({_IS_USABLE}), 0) AS total_value,
       CASE WHEN n_heavy > 1000 THEN 'minimum' ELSE 'top' END AS cut_rule
FROM feed_rows GROUP BY {FEED_KEY}
"""

FEED_TOTALS_ROLLUP = f"""
WITH {_USABLE_CTE}
SELECT (4 - grouping(audience) - grouping(end_date) - grouping(advertiser))::INT AS depth,
       report, audience, end_date, advertiser, count(*) AS n_rows, count(DISTINCT entry_key) AS n_keys,
       count(DISTINCT advertiser) AS n_advertisers, sum(entry_value) AS total_value
FROM usable GROUP BY report, ROLLUP (audience, end_date, advertiser)
"""

KEY_MONTH_OVER_MONTH = f"""
WITH {_USABLE_CTE},
totals AS (
  SELECT advertiser, audience, report, date_trunc('month', end_date)::DATE AS month_start, entry_key,
         sum(entry_value) AS total
  FROM usable GROUP BY ALL
),
carried AS (
  SELECT advertiser, audience, report, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, entry_key,
         total AS previous_total
  FROM totals
),
comparable AS (
  SELECT advertiser, audience, report, month_start FROM totals
  INTERSECT SELECT advertiser, audience, report, month_start FROM carried
)
SELECT *, total / previous_total AS ratio,
       CASE WHEN previous_total IS NULL THEN 'new' WHEN total IS NULL THEN 'gone' ELSE 'stayed' END AS movement
FROM (FROM totals FULL JOIN carried USING (advertiser, audience, report, month_start, entry_key))
JOIN comparable USING (advertiser, audience, report, month_start)
"""

FEED_VALUE_DENSITY = log_density_query(
    f"SELECT report, log10(CASE WHEN {_IS_USABLE} THEN entry_value END) AS v FROM feed_rows",
    "report",
)

PUBLISHED_ROW_HISTORY = f"""
WITH {_USABLE_CTE},
taken AS (SELECT *, (SELECT min(run_ts) FROM feed_runs WHERE run_ts >= arrived_at) AS own_run FROM usable),
verdicts AS (
  SELECT row_id, {FEED_KEY}, entry_key, entry_value, run_ts,
         CASE WHEN count(*) FILTER (entry_value > 100) OVER (PARTITION BY {FEED_KEY}, run_ts) > 1000
              THEN entry_value >= min_value
              ELSE row_number() OVER (PARTITION BY {FEED_KEY}, run_ts ORDER BY entry_value DESC, row_id) <= 1000
              END AS shown
  FROM taken JOIN (SELECT DISTINCT {FEED_KEY}, own_run AS run_ts FROM taken) USING ({FEED_KEY}) JOIN feed_runs USING (run_ts)
  WHERE own_run <= run_ts
),
flips AS (FROM verdicts QUALIFY shown <> lag(shown, 1, false) OVER (PARTITION BY row_id ORDER BY run_ts))
SELECT row_id, {FEED_KEY}, entry_key, entry_value, run_ts AS valid_from,
       lead(run_ts) OVER (PARTITION BY row_id ORDER BY run_ts) AS valid_to
FROM flips QUALIFY shown
"""
