import re
from collections import Counter
from datetime import date, datetime

import pandas as pd
from pyspark.sql import functions as F

from tallyhouse.functions.text import tokenize
from tallyhouse.operators.words import frequent_words
from tallyhouse.plans.words import sql
from tallyhouse.plans.words.listing import merge_monthly_loads, write_word_list
from tallyhouse.plans.words.sketches import (
    approx_frequent_words,
    approx_vocabulary_size,
)
from tallyhouse.sources.tables import BOOK_LINES
from tallyhouse.sources.text_files import scan_text
from tests.awkward import TEXTS
from tests.support import assert_matches_sql, read_files_recursively, session_settings


def reference_tokenize(text):
    return re.findall(r"\w+", text.lower())


def count_words_per_book(data_dir):
    lines = pd.read_parquet(BOOK_LINES.path(data_dir)).dropna()
    counts_by_book = {
        book_id: Counter(reference_tokenize("\n".join(group.line_text)))
        for book_id, group in lines.groupby("book_id")
    }
    return {book_id: counts for book_id, counts in counts_by_book.items() if counts}


def read_output_lines(output_dir):
    return "".join(
        path.read_text() for path in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_tokenize_matches_python_word_regex(spark):
    texts = [text for text in TEXTS if text is not None]
    tokens_df = spark.createDataFrame(texts, "string").select(
        "value", tokenize("value")
    )
    assert dict(tokens_df.collect()) == {
        text: reference_tokenize(text) for text in texts
    }


def test_writes_word_list_from_text_files(spark, tmp_path):
    (tmp_path / "books" / "more").mkdir(parents=True)
    (tmp_path / "books" / "one.txt").write_text(
        "The cat, the HAT!\r\ndon't stop_me 42\n\n"
    )
    (tmp_path / "books" / "more" / "two.txt").write_text(
        "Café caf 日本", encoding="utf-8"
    )
    write_word_list(scan_text(spark, str(tmp_path / "books")), str(tmp_path / "list"))
    singleton_words = ["42", "caf", "caf", "cat", "don", "hat", "stop_me", "t"]
    assert read_output_lines(tmp_path / "list") == [
        *(f"{word}:\t\t1" for word in singleton_words),
        "the:\t\t2",
    ]


def test_word_list_preserves_order_across_part_files(spark, sample_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        word_list_df = write_word_list(
            BOOK_LINES.read(spark, sample_dir), str(tmp_path / "list")
        )
    assert len(list((tmp_path / "list").glob("part-*"))) > 1
    assert read_output_lines(tmp_path / "list") == [
        row.line for row in word_list_df.orderBy("position").collect()
    ]


def test_monthly_merge_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    lines_df = BOOK_LINES.read(spark, awkward_dir)
    merge_monthly_loads(lines_df.where(F.month("loaded_at").isin(3, 6)), str(tmp_path))
    merged_df = merge_monthly_loads(lines_df, str(tmp_path), max_increments=2)
    assert_matches_sql(merged_df, sql.WORD_COUNTS_MONTHLY_MERGE, awkward_dir)
    snapshot = read_files_recursively(tmp_path)
    merge_monthly_loads(lines_df, str(tmp_path))
    assert read_files_recursively(tmp_path) == snapshot


def test_mid_month_merge_does_not_drop_lines(spark, tmp_path):
    load_dates = [datetime(2024, 1, 31), datetime(2024, 2, 10), datetime(2024, 2, 20)]
    lines_df = spark.createDataFrame(
        [(1, i, "word", day) for i, day in enumerate(load_dates)], BOOK_LINES.schema
    )
    mid_month_df = merge_monthly_loads(
        lines_df.where("line_no < 2"), str(tmp_path), complete_before=date(2024, 2, 15)
    )
    assert mid_month_df.first().n == 1
    assert (
        merge_monthly_loads(lines_df, str(tmp_path), complete_before=date(2024, 3, 1))
        .first()
        .n
        == 3
    )


def test_tokenize_is_unaffected_by_turkish_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        tokens = spark.range(1).select(tokenize(F.lit("IT IS café ΟΔΟΣ"))).first()[0]
    finally:
        locale_class.setDefault(original_locale)
    assert tokens == ["it", "is", "café", "οδος"]


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir):
    counts_by_book = count_words_per_book(data_dir)
    counts_by_book[None] = sum(counts_by_book.values(), Counter())
    estimates = approx_vocabulary_size(spark, data_dir).collect()
    assert Counter(row.book_id for row in estimates) == Counter(counts_by_book.keys())
    for book_id, n_words, vocabulary_size in estimates:
        assert n_words == counts_by_book[book_id].total()
        assert abs(vocabulary_size - len(counts_by_book[book_id])) <= max(
            3, 0.05 * len(counts_by_book[book_id])
        )


def assert_frequent_words(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.word: row.n_estimate for row in rows}
    assert len(estimates) == len(rows) and {row.n_total for row in rows} == {total}
    assert {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert (
            exact_counts[word] >= 0.0005 * total
            and abs(estimate - exact_counts[word]) <= 0.0002 * total
        )


def test_approx_frequent_words_is_within_tolerance(spark, data_dir):
    exact_counts = sum(count_words_per_book(data_dir).values(), Counter())
    assert_frequent_words(
        approx_frequent_words(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(1_000_000, numPartitions=4)
    text_df = ids_df.selectExpr(
        "CASE WHEN id % 1000 < 50 THEN 'common' || id % 1000 ELSE 'rare' || id END AS text"
    )
    exact_counts = Counter(
        f"common{i % 1000}" if i % 1000 < 50 else f"rare{i}" for i in range(1_000_000)
    )
    assert_frequent_words(frequent_words(text_df, "text").collect(), exact_counts)
