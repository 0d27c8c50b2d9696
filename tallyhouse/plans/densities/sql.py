"""DuckDB reference queries for the density tests, evaluating one kernel per row and grid point."""

from tallyhouse.plans.words.sql import tokenize_sql

SILVERMAN = (
    "CASE WHEN min(v) < max(v) THEN stddev_pop(v) * pow(4 / (3 * count(v)), 0.2) END"
)
SCOTT = "CASE WHEN min(v) < max(v) THEN stddev_samp(v) * pow(count(v), -0.2) END"
KERNEL = "exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))"


def shown(expr: str, alias: str | None = None) -> str:
    """Build an aliased SELECT expression that replaces near-zero values with zero."""
    return f"CASE WHEN abs({expr}) < 1e-12 THEN 0 ELSE {expr} END AS {alias or expr}"


def density_curve_ctes(
    sample_query: str, keys: str, bandwidth: str = SILVERMAN, margin: str = "2"
) -> str:
    """Build the `sample`, `extents`, `grid` and `curves` CTEs from a query returning the keys and a value `v`."""
    return f"""
sample AS (SELECT * FROM ({sample_query}) WHERE isfinite(v)),
extents AS (
  SELECT {keys}, count(*) AS n, {bandwidth} AS h, min(v) - {margin} AS low, max(v) + {margin} AS high
  FROM sample GROUP BY {keys}
),
grid AS (
  SELECT *, CASE WHEN i = 99 THEN high ELSE low + i * ((high - low) / 99) END AS x
  FROM (SELECT *, unnest(range(100))::INT AS i FROM extents)
),
curves AS (
  SELECT {keys}, i, x, n, h, sum({KERNEL}) AS kernel_sum, avg({KERNEL}) AS density
  FROM sample JOIN grid USING ({keys}) GROUP BY ALL
)"""


def log_density_query(sample_query: str, key: str) -> str:
    ctes = density_curve_ctes(
        f"SELECT * FROM ({sample_query}) WHERE {key} IS NOT NULL", key, SCOTT, "3 * h"
    )
    return f"WITH {ctes} SELECT {key}, i, {shown('x')}, n, {shown('density')} FROM curves WHERE h IS NOT NULL"


_ALL_READINGS_CTES = density_curve_ctes(
    "SELECT 1 AS whole, point_id, reading AS v FROM observations", "whole"
)
_SERIES_SAMPLE = "SELECT series, point_id, observed_at, reading AS v FROM observations WHERE series IS NOT NULL"
_SERIES_CTES = density_curve_ctes(_SERIES_SAMPLE, "series")

KERNEL_DENSITY_CURVE = f"""
WITH {_ALL_READINGS_CTES}
SELECT i, {shown("x")}, n, {shown("h", "bandwidth")}, {shown("kernel_sum")}, {shown("density")} FROM curves
"""

OBSERVATION_KERNELS = f"""
WITH {_ALL_READINGS_CTES}
SELECT point_id, i, {shown("x")}, kernel, count(*) AS copies
FROM (SELECT *, {KERNEL} AS kernel FROM sample JOIN grid USING (whole))
WHERE kernel >= 1e-12 GROUP BY point_id, i, x, kernel
"""

SCALED_KERNEL_CURVES = f"""
WITH {_ALL_READINGS_CTES}
SELECT point_id, i, {shown("x")},
       0.4 * exp(-(pow(grid.x - v, 2) - min(pow(grid.x - v, 2)) OVER (PARTITION BY point_id)) / (2 * h * h)) AS scaled
FROM (SELECT DISTINCT * FROM sample) JOIN grid USING (whole) QUALIFY scaled >= 1e-12
"""

DOCUMENT_LENGTH_DENSITY = log_density_query(
    f"SELECT lang, log10(nullif(len({tokenize_sql('text')}), 0)) AS v FROM documents",
    "lang",
)

SERIES_BANDWIDTHS = f"""
SELECT series, count(v) AS n, count(*) - count(v) AS n_unusable, {shown("avg(v)", "mean")},
       {shown("stddev_pop(v)", "deviation")}, {shown("min(v) - 2", "grid_low")}, {shown("max(v) + 2", "grid_high")},
       {shown(SILVERMAN, "silverman")}, {shown(SCOTT, "scott")}
FROM (SELECT series, CASE WHEN isfinite(reading) THEN reading END AS v FROM observations)
WHERE series IS NOT NULL GROUP BY series
"""

RUG_POINTS = """
SELECT series, reading + 0.0 AS reading, count(*) AS n FROM observations WHERE isfinite(reading) GROUP BY ALL
"""

SERIES_DENSITY_CURVES = f"""
WITH {_SERIES_CTES} SELECT series, i, {shown("x")}, {shown("kernel_sum")}, {shown("density")} FROM curves
"""

SERIES_DENSITY_PEAKS = f"""
WITH {_SERIES_CTES},
peaks AS (
  SELECT * FROM curves WINDOW along AS (PARTITION BY series ORDER BY i)
  QUALIFY density * (1 - 1e-9) > lag(density) OVER along AND density >= lead(density) OVER along * (1 - 1e-9)
      AND density >= 1e-12 AND density >= 0.05 * max(density) OVER (PARTITION BY series) * (1 - 1e-9)
)
SELECT series, i, {shown("x")}, density, (count(*) OVER (PARTITION BY series))::INT AS n_peaks FROM peaks
"""

MONTHLY_DENSITY_DRIFT = f"""
WITH {density_curve_ctes(f"{_SERIES_SAMPLE} AND observed_at IS NOT NULL", "series")},
months AS (
  SELECT series, date_trunc('month', observed_at)::DATE AS month_start, i, (high - low) / 99 AS spacing,
         count(*) AS n_readings, avg({KERNEL}) AS own_density
  FROM sample JOIN grid USING (series) WHERE h IS NOT NULL GROUP BY ALL
)
SELECT series, month_start, n_readings, {shown("sum(abs(own_density - density) * spacing / 2)", "distance")}
FROM months JOIN curves USING (series, i) GROUP BY series, month_start, n_readings
"""
