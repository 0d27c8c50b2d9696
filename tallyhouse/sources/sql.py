"""DuckDB reference SQL for parsing `csv_text`. It parses field by field, unlike the Spark code tested against it."""

from tallyhouse.functions.csv_text import MISSING_TOKENS


def csv_ctes(files_table: str, key: str) -> str:
    """Build the `headers`, `cells` and `shapes` CTEs for a table of CSV files."""
    return rf"""
tokens AS (
  SELECT {key}, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
  FROM (
    SELECT {key}, regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', '') || chr(10),
                                     '(?:"(?:[^"]|"")*"|[^,\r\n]*)(?:,|\r?\n)') AS found
    FROM {files_table}
  )
),
lined AS (
  SELECT {key}, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
         count(*) FILTER (ends_with(token, chr(10)))
           OVER (PARTITION BY {key} ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
  FROM tokens
),
fields AS (
  SELECT {key}, dense_rank() OVER (PARTITION BY {key} ORDER BY line) - 1 AS record_no,
         (row_number() OVER (PARTITION BY {key}, line ORDER BY token_no))::INT AS column_no,
         CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS field
  FROM (FROM lined QUALIFY count(*) OVER (PARTITION BY {key}, line) > 1 OR NOT regexp_full_match(raw, '[ \t]*'))
),
headers AS (
  SELECT {key}, column_no,
         concat_ws('.', given, nullif(row_number() OVER (PARTITION BY {key}, given ORDER BY column_no) - 1, 0))
           AS column_name
  FROM (SELECT *, coalesce(nullif(field, ''), 'Unnamed: ' || (column_no - 1)) AS given FROM fields WHERE record_no = 0)
),
cells AS (
  SELECT *, CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number
  FROM (
    SELECT {key}, record_no, column_no, column_name, CASE WHEN field NOT IN {MISSING_TOKENS} THEN field END AS cell
    FROM (SELECT DISTINCT {key}, record_no FROM fields WHERE record_no > 0)
    JOIN headers USING ({key}) LEFT JOIN fields USING ({key}, record_no, column_no)
  )
),
shapes AS (
  SELECT {key}, (count(*) FILTER (record_no = 0))::INT AS n_columns, coalesce(max(record_no), 0) AS n_records
  FROM {files_table} LEFT JOIN fields USING ({key}) GROUP BY {key}
)"""
