"""Reference DuckDB SQL for the passenger queries. Tests use it for expected results; it is not tuned for scale."""

from tallyhouse.plans.densities.sql import SCOTT, density_curve_ctes, shown
from tallyhouse.sources.sql import csv_ctes


def labelled(table: str = "passengers") -> str:
    return f"""
labelled AS (
  SELECT * REPLACE (CASE WHEN isfinite(age) THEN age END AS age),
         CASE WHEN isfinite(age) AND age < 12 THEN 'child' ELSE sex END AS person, sibsp::BIGINT + parch AS relatives,
         CASE WHEN relatives > 0 THEN 'With Family' WHEN relatives = 0 THEN 'Alone' END AS company
  FROM {table}
)"""


_LOADED_CTES = f"""{csv_ctes("passenger_files", "list_id")},
checked AS (
  SELECT *, CASE WHEN number = floor(number) THEN try_cast(number AS INT) END AS whole,
         cell IS NOT NULL AND (column_name IN ('Survived', 'Pclass', 'SibSp', 'Parch') AND whole IS NULL
                               OR column_name IN ('Age', 'Fare') AND number IS NULL) AS is_bad
  FROM cells
),
loaded AS (
  SELECT list_id, record_no,
         max(whole) FILTER (column_name = 'Survived') AS survived, max(whole) FILTER (column_name = 'Pclass') AS pclass,
         max(cell) FILTER (column_name = 'Name') AS full_name, max(cell) FILTER (column_name = 'Sex') AS sex,
         max(number) FILTER (column_name = 'Age') AS age, max(whole) FILTER (column_name = 'SibSp') AS sibsp,
         max(whole) FILTER (column_name = 'Parch') AS parch, max(number) FILTER (column_name = 'Fare') AS fare,
         max(cell) FILTER (column_name = 'Cabin') AS cabin, max(cell) FILTER (column_name = 'Embarked') AS embarked,
         (count(*) FILTER (is_bad))::INT AS n_bad_cells
  FROM checked GROUP BY list_id, record_no
)"""

PASSENGER_CSV_LOAD = f"WITH {_LOADED_CTES} SELECT * FROM loaded"

PASSENGER_BAD_CELLS = f"""
WITH {_LOADED_CTES}
SELECT list_id, file_name, record_no, column_name, cell FROM checked JOIN passenger_files USING (list_id) WHERE is_bad
"""

COHORT_REPORT = f"""
WITH {_LOADED_CTES}, {labelled("loaded")},
members(breakdown, x, hue, position, measure) AS (
  SELECT 'class_sex', pclass::TEXT, sex, NULL::INT, survived::DOUBLE FROM labelled
  UNION ALL SELECT 'class_person', pclass::TEXT, person, NULL, survived FROM labelled
  UNION ALL SELECT 'age_class_person', pclass::TEXT, person, NULL, age FROM labelled
  UNION ALL SELECT 'person_class', person, pclass::TEXT, NULL, survived FROM labelled
  UNION ALL SELECT 'port', embarked, '', NULL, survived FROM labelled
  UNION ALL SELECT 'port_ordered', embarked, '', strpos('SCQ', embarked)::INT, survived FROM labelled
            WHERE embarked IN ('S', 'C', 'Q')
  UNION ALL SELECT 'age_company', company, '', NULL, age FROM labelled
  UNION ALL SELECT 'class_person_ordered', pclass::TEXT, person, pclass, survived FROM labelled
            WHERE pclass IN (1, 2, 3)
)
SELECT breakdown, x, hue, position, count(*) AS n, avg(measure) AS mean
FROM members WHERE x IS NOT NULL AND hue IS NOT NULL AND measure IS NOT NULL GROUP BY ALL
"""

PASSENGER_LABELS = f"""
WITH {labelled()}
SELECT row_id, person, relatives, company, coalesce(embarked, 'S') AS port_filled,
       CASE survived WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS survivor
FROM labelled
"""

_COLUMN_KINDS = {
    "row_id": "integer",
    "ship": "text",
    "survived": "integer",
    "pclass": "integer",
    "sex": "text",
    "age": "float",
    "sibsp": "integer",
    "parch": "integer",
    "fare": "float",
    "cabin": "text",
    "embarked": "text",
    "received_at": "timestamp",
}


def _column_profile_query(column_no: int, name: str, kind: str) -> str:
    present_expr = (
        f"CASE WHEN NOT isnan({name}) THEN 1 END" if kind == "float" else name
    )
    is_measure = kind in ("integer", "float") and name != "row_id"
    finite_expr = (
        f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END" if is_measure else "NULL"
    )
    return f"""
SELECT '{name}' AS column_name, {column_no} AS column_no, '{kind}' AS column_kind, count(*) AS n_rows,
       count({present_expr}) AS n_present, min({finite_expr})::DOUBLE AS smallest, max({finite_expr})::DOUBLE AS largest
FROM passengers
"""


PASSENGER_PROFILE = "UNION ALL".join(
    _column_profile_query(i, *column)
    for i, column in enumerate(_COLUMN_KINDS.items(), 1)
)

PASSENGER_PREVIEW = f"""
WITH {labelled()}
SELECT position, position < 5 AS in_head, row_id, survived, pclass, sex, age, person
FROM (SELECT *, (row_number() OVER (ORDER BY row_id) - 1)::INT AS position FROM labelled) WHERE position < 10
"""

AGE_FILL_BY_COHORT = f"""
WITH {labelled()},
cohorts AS (SELECT pclass, sex, median(age) AS usual FROM labelled GROUP BY ALL)
SELECT row_id, coalesce(age, usual, (SELECT median(age) FROM labelled)) AS age_filled,
       CASE WHEN age IS NOT NULL THEN 'own' WHEN usual IS NOT NULL THEN 'cohort' ELSE 'overall' END AS origin
FROM labelled LEFT JOIN cohorts USING (pclass, sex)
"""

SURVIVAL_BY_PORT = """
SELECT treatment, port, strpos('SCQ', port)::INT AS position, count(*) AS n, avg(survived) AS mean_survived
FROM (SELECT 'as_given' AS treatment, embarked AS port, survived FROM passengers
      UNION ALL SELECT 'filled', coalesce(embarked, 'S'), survived FROM passengers)
WHERE survived IS NOT NULL AND port IN ('S', 'C', 'Q') GROUP BY ALL
"""

PERSON_SURVIVAL_FACETS = f"""
WITH {labelled()},
persons AS (
  SELECT person, (row_number() OVER (ORDER BY min(row_id)))::INT AS position
  FROM labelled WHERE person IS NOT NULL GROUP BY person
)
SELECT pclass, person, position, ['Men', 'Women', 'Children'][position] AS caption, count(*) AS n,
       avg(survived) AS mean_survived
FROM labelled JOIN persons USING (person) WHERE pclass IS NOT NULL AND survived IS NOT NULL GROUP BY ALL
"""

COHORT_CUBE = f"""
WITH {labelled()}
SELECT concat_ws(',', CASE grouping(pclass) WHEN 0 THEN 'pclass' END, CASE grouping(person) WHEN 0 THEN 'person' END,
                 CASE grouping(embarked) WHEN 0 THEN 'embarked' END,
                 CASE grouping(company) WHEN 0 THEN 'company' END) AS dims,
       pclass, person, embarked, company, count(*) AS n, count(*) FILTER (survived IN (0, 1)) AS n_known,
       avg(survived) FILTER (survived IN (0, 1)) AS survival_rate, avg(age) AS mean_age
FROM labelled GROUP BY CUBE (pclass, person, embarked, company) HAVING count(*) > 0
"""

SHIP_SURVIVAL_VS_EXPECTED = f"""
WITH {labelled()}
SELECT ship, count(*) AS n, sum(survived)::BIGINT AS survivors, sum(rate) AS expected,
       sum(survived) / nullif(sum(rate), 0) AS ratio
FROM (SELECT *, avg(survived) OVER (PARTITION BY pclass, person) AS rate FROM labelled WHERE survived IN (0, 1))
WHERE ship IS NOT NULL GROUP BY ship
"""

_FACETS = """
SELECT 'sex' AS facet, sex AS cohort, age AS v FROM labelled UNION ALL SELECT 'person', person, age FROM labelled
"""

AGE_DENSITY_CURVES = f"""
WITH {labelled()}, {density_curve_ctes(_FACETS, "facet, cohort", SCOTT, "3 * h")}
SELECT facet, cohort, i, {shown("x")}, n, {shown("h", "bandwidth")}, {shown("density")}
FROM curves WHERE x BETWEEN 0 AND (SELECT max(age) FROM labelled)
"""

SURVIVAL_BY_AGE_CURVE = f"""
WITH {labelled()}, {density_curve_ctes("SELECT *, age AS v FROM labelled WHERE survived IN (0, 1)", "pclass, sex", SCOTT, "0")}
SELECT pclass, sex, i, {shown("max(x)", "x")}, {shown("sum(weight)", "total_weight")},
       {shown("CASE WHEN sum(weight) >= 0.5 THEN sum(weight * survived) / sum(weight) END", "survival_rate")}
FROM (SELECT *, exp(-pow((x - v) / h, 2) / 2) AS weight FROM sample JOIN grid USING (pclass, sex) WHERE h IS NOT NULL)
GROUP BY pclass, sex, i
"""

CSV_INFERRED_LOAD = f"""
WITH {csv_ctes("passenger_files", "list_id")}
SELECT list_id, column_no, column_name,
       CASE WHEN count(record_no) = 0 THEN 'text'
            WHEN count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?[0-9]+ *')) = count(*)
            THEN 'integer'
            WHEN bool_and(cell IS NULL OR number IS NOT NULL OR regexp_full_match(cell, '(?i)[+-]?inf(inity)?'))
            THEN 'float'
            WHEN bool_and(cell IS NULL OR lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'text' END AS column_type,
       count(record_no) AS n_records, count(cell) AS n_present,
       CASE WHEN column_type IN ('integer', 'float') THEN min(number) END AS smallest,
       CASE WHEN column_type IN ('integer', 'float') THEN max(number) END AS largest
FROM headers LEFT JOIN cells USING (list_id, column_no, column_name) GROUP BY list_id, column_no, column_name
"""
