import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import journal as journal_module
from tallyhouse.sources.journal import Journal, publish
from tests.support import assert_same_rows, read_files_recursively


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_uncommitted_increment_is_not_visible_and_can_be_retried(spark, tmp_path):
    with Journal(spark, tmp_path).increment(["first"]) as increment:
        increment.append("rows", pairs(spark, ("a", 1)))
    with pytest.raises(InterruptedError), Journal(spark, tmp_path).increment(
        ["second"]
    ) as increment:
        increment.append("rows", pairs(spark, ("b", 2)))
        raise InterruptedError

    reopened_journal = Journal(spark, tmp_path)
    assert reopened_journal.done() == {"first"}
    assert_same_rows(reopened_journal.read("rows").collect(), [("a", 1)])
    with reopened_journal.increment(["second"]) as increment:
        increment.append("rows", pairs(spark, ("b", 2)))
    assert_same_rows(
        Journal(spark, tmp_path).read("rows").collect(), [("a", 1), ("b", 2)]
    )


def test_republish_replaces_rows_without_modifying_existing_files(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("stays")
    publish(pairs(spark, ("a", 1)), tmp_path, "rows")
    before = read_files_recursively(tmp_path)
    publish(pairs(spark, ("b", 2)), tmp_path, "rows")
    assert_same_rows(Journal(spark, tmp_path).read("rows").collect(), [("b", 2)])
    assert before.items() <= read_files_recursively(tmp_path).items()


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal_module, "COMPACT_AFTER", 2)
    expected = {}
    for changes in [
        {"a": 1, "b": 1, "c": 1},
        {"a": 2, "b": None},
        {"c": None, "d": 3},
        {"b": 4},
        {"a": 5, "x": None},
    ]:
        journal = Journal(spark, tmp_path)
        with journal.increment() as increment:
            changes_df = pairs(spark, *changes.items()).withColumn(
                "gone", F.isnull("value")
            )
            upserted_df = increment.upsert("rows", changes_df, ["key"], delete="gone")
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(upserted_df.collect()) == {
            key: value for key, value in changes.items() if value
        }
        assert_same_rows(journal.read("rows").collect(), expected.items())
        assert len(journal.folders("rows")) <= 2


def test_upsert_keeps_key_deleted_and_reinserted_in_same_increment(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    for changes in [[("a", 1), ("b", 1)], [("a", None), ("a", 2), ("b", None)]]:
        with journal.increment() as increment:
            changes_df = pairs(spark, *changes).withColumn("gone", F.isnull("value"))
            increment.upsert("rows", changes_df, ["key"], delete="gone")
    assert_same_rows(journal.read("rows").collect(), [("a", 2)])


def test_read_scans_only_requested_partition(spark, tmp_path):
    journal = Journal(spark, tmp_path)
    with journal.increment() as increment:
        increment.append("rows", pairs(spark, ("a", 1), ("b", 2)), part=F.col("key"))
    partition_df = journal.read("rows", part="a")
    assert_same_rows(partition_df.collect(), [("a", 1)])
    assert all("/part=a/" in path for path in partition_df.inputFiles())
    assert journal.read("rows", part="absent").isEmpty()


def test_read_raises_for_unknown_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Journal(spark, tmp_path).read("rows")
