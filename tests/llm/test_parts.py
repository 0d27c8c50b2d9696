import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.parts import (
    ROW_ADDRESS_COLUMNS,
    join_bucketed,
    materialize_bucketed,
)
from tallyhouse.session import materialize
from tests.llm.corpus import get_physical_plan
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("n_rows", "n_parts"), [(0, 1), (3, 5), (20_000, 2), (500, 20)]
)
def test_bucketed_join_matches_every_row_with_one_shuffle(spark, n_rows, n_parts):
    bucketed_df = materialize_bucketed(
        spark.range(n_rows, numPartitions=n_parts), "numbers"
    )
    values_df = bucketed_df.select(
        *ROW_ADDRESS_COLUMNS, F.when(F.col("id") % 7 > 0, -F.col("id")).alias("value")
    )
    joined_df = join_bucketed(
        bucketed_df, materialize(values_df.repartition(3, "value"), "values")
    )
    assert get_physical_plan(joined_df).count("Exchange") == 1
    assert sorted(collect_rows(joined_df.drop(*ROW_ADDRESS_COLUMNS))) == [
        (n, -n if n % 7 else None) for n in range(n_rows)
    ]


def test_writes_one_file_per_task_and_preserves_session_state(spark):
    def get_session_state() -> tuple:
        return spark.catalog.listTables(), spark.conf.get(
            "spark.sql.maxConcurrentOutputFileWriters"
        )

    initial_state = get_session_state()
    bucketed_df = materialize_bucketed(spark.range(100, numPartitions=5), "numbers")
    assert (
        len(bucketed_df.inputFiles()),
        bucketed_df.count(),
        get_session_state(),
    ) == (5, 100, initial_state)
