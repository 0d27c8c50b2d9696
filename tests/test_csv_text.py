"""Tests for CSV parsing. The malformed files are synthetic."""

import io
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import MISSING_TOKENS, as_int, as_number, cell_kind
from tallyhouse.functions.json_text import cell_to_json
from tallyhouse.sources.csv_files import (
    cut_between_records,
    explode_cells,
    scan_csv,
    with_records,
    truncate_to_first_record,
)
from tests.awkward import CSV_TEXTS
from tests.support import assert_same_rows, collect_rows


def files_of(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "file_id long, csv_text string"
    )


@st.composite
def csv_files(draw):
    """Generate (CSV text, column count, records), varying the quoting, line endings, blank lines and BOM."""
    field = st.text(alphabet=' \t,"\n\r\\aé1', max_size=5) | st.sampled_from(
        MISSING_TOKENS
    )
    n_columns = draw(st.integers(1, 4))
    records = draw(
        st.lists(st.lists(field, min_size=1, max_size=5), min_size=1, max_size=5)
    )

    def format_field(value, is_only_field):
        must_quote = any(char in value for char in ',"\r\n') or (
            is_only_field and not value.strip()
        )
        return (
            '"' + value.replace('"', '""') + '"'
            if must_quote or draw(st.booleans())
            else value
        )

    line_breaks = st.sampled_from(["\n", "\r\n", "\n\n", "\r\n \t\r\n"])
    text = draw(st.sampled_from(["", "\ufeff", "\n", "\ufeff \r\n"])) + ",".join(
        f"c{k}" for k in range(n_columns)
    )
    for record in records:
        text += draw(line_breaks) + ",".join(
            format_field(value, len(record) == 1) for value in record
        )
    return text + draw(line_breaks | st.just("")), n_columns, records


def build_expected_cells(files):
    return [
        (
            file_id,
            record_no,
            k + 1,
            f"c{k}",
            None if k >= len(record) or record[k] in MISSING_TOKENS else record[k],
        )
        for file_id, (_, n_columns, records) in enumerate(files)
        for record_no, record in enumerate(records, 1)
        for k in range(n_columns)
    ]


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(csv_files(), min_size=20, max_size=20))
def test_csv_files_round_trip(spark, files):
    cells_df = explode_cells(files_of(spark, [text for text, _, _ in files]), "file_id")
    assert_same_rows(collect_rows(cells_df), build_expected_cells(files))


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(csv_files(), min_size=20, max_size=20), st.integers(1, 40))
def test_chunking_preserves_records_and_record_numbers(spark, files, chunk_size):
    chunks = [
        (file_id, *chunk)
        for file_id, (text, _, _) in enumerate(files)
        for chunk in cut_between_records(io.BytesIO(text.encode()), chunk_size)
    ]
    chunks_df = spark.createDataFrame(
        chunks, "file_id long, earlier long, csv_text string"
    )
    cells_df = explode_cells(chunks_df, "file_id", "earlier").filter("record_no > 0")
    renumbered_df = cells_df.withColumn(
        "record_no", F.expr("record_no + earlier")
    ).drop("earlier")
    assert_same_rows(collect_rows(renumbered_df), build_expected_cells(files))


def test_renames_empty_and_duplicate_column_names(spark):
    (parsed,) = with_records(files_of(spark, ['a,,"",a,NA,a, a,'])).collect()
    assert parsed.columns == [
        "a",
        "Unnamed: 1",
        "Unnamed: 2",
        "a.1",
        "NA",
        "a.2",
        " a",
        "Unnamed: 7",
    ]
    assert (parsed.n_columns, parsed.n_records) == (8, 0)


def test_malformed_quoting_does_not_affect_other_files(spark):
    texts = [
        'k,v\n12" pipe,3\nnext,4',
        'k,v\n"never closed,1\nx,2',
        '"',
        'k\r"a"b\r',
        '"' * 100_001,
        "k,v\nx,1",
    ]
    cells = collect_rows(
        explode_cells(files_of(spark, texts), "file_id").orderBy(
            "record_no", "column_no"
        )
    )
    assert {row[0] for row in cells} == set(range(len(texts)))
    assert [row[-1] for row in cells if row[0] == 0] == ['12" pipe', "3", "next", "4"]
    assert [row[-1] for row in cells if row[0] == 5] == ["x", "1"]


def test_truncation_preserves_header_and_first_record(spark):
    def collect_parsed(files_df, records_col):
        return collect_rows(
            with_records(files_df).select("file_id", "columns", records_col)
        )

    files_df = files_of(spark, CSV_TEXTS)
    assert_same_rows(
        collect_parsed(truncate_to_first_record(files_df), "records"),
        collect_parsed(files_df, F.slice("records", 1, 1)),
    )


# (cell text, inferred kind, 32-bit integer value, JSON value)
TYPED_CELLS = [
    (None, "missing", None, None),
    (" 7 ", "integer", 7, 7),
    ("+007", "integer", 7, 7),
    ("-00", "integer", 0, 0),
    ("2147483648", "integer", None, 2147483648),
    (
        "-123456789012345678901234567890",
        "integer",
        None,
        -123456789012345678901234567890,
    ),
    ("7.0e+01", "decimal", 70, 70.0),
    (".5", "decimal", None, 0.5),
    ("5.", "decimal", 5, 5.0),
    ("1e-999", "decimal", 0, 0.0),
    *(
        (text, "text", None, text)
        for text in [
            "",
            "1e999",
            "9" * 400,
            "7d",
            "7f",
            "0x1p3",
            "inf",
            "1,204",
            "\t7",
            "7\n",
            "٧",
            ".",
            '["]\\',
        ]
    ),
]


def test_infers_type_per_cell(spark):
    cells_df = spark.createDataFrame([case[:1] for case in TYPED_CELLS], "cell string")
    typed_df = cells_df.select(
        "cell",
        cell_kind("cell"),
        as_int(as_number("cell")),
        cell_to_json(F.col("cell")),
    )
    assert_same_rows(
        [(*row[:3], json.loads(row[3])) for row in typed_df.collect()], TYPED_CELLS
    )


def test_scan_infers_types_despite_missing_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,age.years,name\n1,NA,"Lee, ""Al"""\n2,0.5,null\n'
    )
    (tmp_path / "b.csv").write_text("id,age.years,name\n3,7,7d\n")
    df = scan_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("age.years", "double"), ("name", "string")]
    assert_same_rows(
        df.collect(), [(1, None, 'Lee, "Al"'), (2, 0.5, None), (3, 7.0, "7d")]
    )


def test_scan_reads_quoted_line_breaks_infinities_and_booleans(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'name,age,aboard\n"Ann\nLee",30,TRUE\nBo,-Inf,false\nCy,+infinity,NA\n'
    )
    expected = [
        ("Ann\nLee", 30.0, True),
        ("Bo", float("-inf"), False),
        ("Cy", float("inf"), None),
    ]
    assert_same_rows(scan_csv(spark, str(tmp_path)).collect(), expected)
    explicit_schema_df = scan_csv(spark, str(tmp_path), "aboard string, age int")
    assert_same_rows(
        explicit_schema_df.collect(), [("TRUE", 30), ("false", None), (None, None)]
    )


def test_scan_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path))
