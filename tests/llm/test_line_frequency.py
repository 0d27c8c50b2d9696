import random

from tallyhouse.llm import sql
from tallyhouse.llm.inputs import DOCUMENTS
from tallyhouse.llm.line_frequency import LineLimits, remove_frequent_lines
from tallyhouse.llm.queries import quality_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    generate_text,
    records,
)

LIMITS = LineLimits(
    host_share=0.25, least_docs=2, most_docs=5, kept_chars=20, kept_share=0.3
)


def run_line_cleaning(spark, rows) -> list[dict]:
    cleaned_df = remove_frequent_lines(
        documents(spark, [(i, text, None, host) for i, text, host in rows]),
        limits=LIMITS,
    )
    assert_no_python_udfs(cleaned_df)
    return records(cleaned_df.sort("doc_id"))


def test_removes_line_only_from_hosts_where_it_is_frequent(spark, either_route):
    footers = [
        "Page 1 of 12 | Example",
        "page 27 of 300: EXAMPLE ",
        "Page\t3 of 4 - example!",
    ]
    rows = [
        (i, f"{generate_text(i, 9)}\n\n---\n{footer}\n{generate_text(-i - 1, 9)}", "a")
        for i, footer in enumerate(footers)
    ]
    rows += [
        (3, f"{footers[0]}\nshort\n{footers[1]}", "a"),
        (4, f"{generate_text(4, 9)}\n{footers[0]}", "b"),
    ]
    actual = run_line_cleaning(spark, rows)
    assert [row["clean_text"] for row in actual] == [
        *(
            f"{generate_text(i, 9)}\n\n---\n{generate_text(-i - 1, 9)}"
            for i in range(3)
        ),
        "short",
        rows[4][1],
    ]
    assert [(row["n_removed_lines"], row["depleted"]) for row in actual] == [
        *[(1, False)] * 3,
        (2, True),
        (0, False),
    ]


def test_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    cases = {
        "at floor": (4, 2),
        "over floor": (4, 3),
        "at share": (16, 4),
        "over share": (16, 5),
        "ceiling": (40, 6),
    }
    rows = [
        (
            len(host) * 1000 + n_docs * 100 + i,
            f"{generate_text((host, i), 9)}\n{'menu' * (i < doc_frequency)}",
            host,
        )
        for host, (n_docs, doc_frequency) in cases.items()
        for i in range(n_docs)
    ]
    hosts = {
        row["source"]
        for row in run_line_cleaning(spark, rows)
        if row["n_removed_lines"]
    }
    assert hosts == {"over floor", "over share", "ceiling"}


def test_removes_shared_line_once_per_document_on_skewed_host(spark, crowded):
    actual = run_line_cleaning(
        spark, [(i, f"menu\n{generate_text(i, 9)}", "a") for i in range(90)]
    )
    assert [(row["clean_text"], row["removed_chars"]) for row in actual] == [
        (generate_text(i, 9), 4) for i in range(90)
    ]


def test_line_frequency_counts_distinct_documents(spark):
    rows = [
        *[(1, "menu\n" * 50, "a")] * 5,
        (2, "menu", "a"),
        *((i, "banner", None) for i in (None, 3, 4)),
    ]
    actual = run_line_cleaning(spark, rows)
    assert [row["doc_id"] for row in actual if row["depleted"]] == [None, 3, 4]
    assert len(actual) == len(rows) and all(
        row["host"] == row["places"] == "extra" for row in actual
    )


def test_handles_edge_case_texts_and_empty_table(spark):
    actual = run_line_cleaning(
        spark, [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )
    assert [(row["clean_text"], row["depleted"]) for row in actual] == [
        (text, False) for text in EDGE_CASE_TEXTS
    ]
    assert run_line_cleaning(spark, []) == []


def test_report_matches_reference_sql_on_edge_case_and_repetitive_texts(
    spark, tmp_path
):
    rng = random.Random(0)
    fragments = ("a ", "b ", "c", "é ", "#<", "\n", "\n", "\r\n", "\x0b")
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\n" * 30_000,
        generate_text(0, 60_000),
    ]
    docs_df = documents(
        spark,
        [(i, text, None, ("a", "b", None)[i % 3]) for i, text in enumerate(texts)],
    )
    docs_df.write.parquet(DOCUMENTS.path(str(tmp_path)))
    assert_matches_sql(
        quality_report(spark, str(tmp_path)), sql.QUALITY_REPORT, str(tmp_path)
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        quality_report(spark, sample_dir), sql.QUALITY_REPORT, sample_dir
    )
