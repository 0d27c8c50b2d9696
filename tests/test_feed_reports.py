"""Test the JSON reports against a worked example and a per-file reference implementation in plain Python."""

import csv
import io
import json
import math
import re
from collections import Counter

import pytest

from tallyhouse.functions.csv_text import MISSING_TOKENS
from tallyhouse.plans.feeds.drop_folder import read_drop_folder
from tallyhouse.plans.feeds.reports import (
    QUERY_RUN_TIME,
    feed_report_documents,
    publish_documents,
    publish_reports,
)
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import FEED_FILES
from tests.awkward import FIRST_RUN, VALUES_BY_SCENARIO, build_feed_file_name
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    run_sql,
    session_settings,
)

NAME = re.compile(
    r"([^-]*)-analytics-([^-]*)-([^-]*)-mom-([^-]*)-([0-9]{8})-([0-9]{8})\.csv"
)


def typed(cell):
    if cell in MISSING_TOKENS:
        return None
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
    ) or math.isinf(float(cell)):
        return cell
    return float(cell) if re.search("[.eE]", cell) else int(cell)


def reference_entries(text, file_format):
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="").readlines()
    reader = csv.reader(lines)
    rows = [row for row in reader if lines[reader.line_num - 1].strip(" \t\r\n")]
    if not rows:
        return {}
    header = [name or f"Unnamed: {i}" for i, name in enumerate(rows[0])]
    columns = [
        f"{name}.{header[:i].count(name)}" if name in header[:i] else name
        for i, name in enumerate(header)
    ]
    records = [(row + [""] * len(columns))[: len(columns)] for row in rows[1:]]
    if not records:
        return dict.fromkeys(columns, "")
    if file_format == "counts":
        return dict(zip(columns, map(typed, records[0])))
    if file_format != "key_value" or len(columns) != 2:
        return {}
    pairs = [(key, typed(cell)) for key, cell in records if key not in MISSING_TOKENS]
    pairs = sorted(
        (p for p in pairs if isinstance(p[1], int | float) and p[1] > 0),
        key=lambda p: -float(p[1]),
    )
    is_heavy = len(pairs) > 1000 and pairs[1000][1] > 100
    return dict(
        [pair for pair in pairs if pair[1] >= 150] if is_heavy else pairs[:1000]
    )


def reference_documents(data_dir):
    _, uploads = run_sql(
        "SELECT file_name, csv_text FROM feed_files ORDER BY file_name, arrived_at, file_id",
        data_dir,
    )
    start_dates, data = {}, {}
    for name, text in dict(uploads).items():
        if (
            (match := NAME.fullmatch(name))
            and re.search("counts|key_value", name)
            and match[1] != "default"
        ):
            advertiser, audience, report, file_format, start, end = match.groups()
            start_dates[advertiser, end] = start
            data.setdefault((advertiser, end), {}).setdefault(audience, {})[report] = (
                reference_entries(text, file_format)
            )
    return {
        f"{advertiser}-analytics-mom-{start}-{end}_1738396800.json": json.dumps(
            dict(
                advertiser=advertiser,
                period="mom",
                start_date=start,
                end_date=end,
                data=data[advertiser, end],
            )
        )
        for (advertiser, end), start in start_dates.items()
    }


def normalize_json(document):
    """Normalize JSON formatting, preserving key order and numeric types."""
    return json.dumps(json.loads(document))


def assert_documents_match_reference(output_dir, data_dir):
    """Assert that the written documents match the reference, with only path traversal escaped in file names."""
    written = {
        name: normalize_json(content.decode())
        for name, content in read_files_recursively(output_dir / "20250131").items()
    }
    assert written == {
        name.replace("../", "%2E./"): text
        for name, text in reference_documents(data_dir).items()
    }


def test_documents_and_counts_match_reference(spark, data_dir):
    documents = feed_report_documents(spark, data_dir).collect()
    assert {
        row.report_name: normalize_json(row.document) for row in documents
    } == reference_documents(data_dir)
    for row in documents:
        data = json.loads(row.document)["data"]
        feeds = [entries for audience in data.values() for entries in audience.values()]
        assert (row.n_audiences, row.n_feeds, row.n_entries) == (
            len(data),
            len(feeds),
            sum(map(len, feeds)),
        )


@pytest.mark.parametrize("publish", [publish_reports, publish_documents])
def test_publish_is_idempotent(spark, awkward_dir, tmp_path, publish):
    for _ in range(2):
        publish(FEED_FILES.read(spark, awkward_dir), str(tmp_path), QUERY_RUN_TIME)
    assert_documents_match_reference(tmp_path, awkward_dir)


@pytest.mark.parametrize("publish", [publish_reports, publish_documents])
def test_multi_partition_report_writes_single_file_with_unescaped_name(
    spark, tmp_path, publish
):
    advertiser = "100%cotton: a\\b"
    file_ids = range(1000, 1500)
    uploads = [
        (
            n,
            build_feed_file_name(n, advertiser=advertiser, audience=n // 100),
            FIRST_RUN,
            f"k,v\nx,{n}",
        )
        for n in file_ids
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        publish(
            spark.createDataFrame(uploads, FEED_FILES.schema).repartition(8),
            str(tmp_path),
            FIRST_RUN,
        )
    ((name, content),) = read_files_recursively(tmp_path / "20240131").items()
    assert name == f"{advertiser}-analytics-mom-20240101-20240131_1706774400.json"
    feeds = [
        feed
        for audience in json.loads(content)["data"].values()
        for feed in audience.items()
    ]
    assert feeds == [(str(n), {"x": n}) for n in file_ids]


def test_drop_folder_end_to_end_with_every_file_status(spark, tmp_path):
    contents = {
        build_feed_file_name("accounts", "other"): "a,b\n1,2\n",
        build_feed_file_name("blank", "counts"): "",
        build_feed_file_name("dup", "counts"): "n\n1\n",
        build_feed_file_name("dup"): "k,v\nx,0\n",
        build_feed_file_name("heads"): "page,views\n",
        build_feed_file_name(
            "pages"
        ): "page,views\nhome,50\ncart,70\nhome,20\n,99\nNA,98\nhelp,0\nfaq,30\n",
        build_feed_file_name(
            "totals", "counts"
        ): "visits,rate,gap\n10,0.5,\n99,0.9,1\n",
        build_feed_file_name("wide", start="20240115"): "a,b,c\nx,1,2\n",
        build_feed_file_name("pages", advertiser="default"): "k,v\nx,1\n",
        build_feed_file_name("pages") + ".bak": "k,v\nx,1\n",
        "notes.txt": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / name).write_text(text)

    publish_reports(
        read_drop_folder(spark, str(tmp_path / "in")), str(tmp_path / "out"), FIRST_RUN
    )

    assert read_files_recursively(tmp_path / "out" / "20240131") == {
        "acme-analytics-mom-20240115-20240131_1706774400.json": (
            b'{"advertiser":"acme","period":"mom","start_date":"20240115","end_date":"20240131","data":{"all":{'
            b'"accounts":{},"blank":{},"dup":{},"heads":{"page":"","views":""},"pages":{"cart":70,"home":20,"faq":30},'
            b'"totals":{"visits":10,"rate":0.5,"gap":null},"wide":{}}}}'
        )
    }
    rejected = Journal(spark, tmp_path / "out" / "tables").read("rejected").collect()
    assert Counter(row.reason for row in rejected) == Counter(
        ["unknown_format", "empty", "bad_width", "excluded", "malformed", "no_match"]
    )


@pytest.mark.parametrize(
    ("min_value", "emptied", "uncapped"), [(150, 0, 1002), (50, 1001, 1004)]
)
def test_entry_counts_at_threshold_boundaries(
    spark, tmp_path, min_value, emptied, uncapped
):
    uploads = [
        (
            file_id,
            build_feed_file_name(report),
            FIRST_RUN,
            "k,v\n" + "".join(f"k{i},{value}\n" for i, value in enumerate(values)),
        )
        for file_id, (report, values) in enumerate(VALUES_BY_SCENARIO.items())
    ]
    files = spark.createDataFrame(uploads, FEED_FILES.schema)
    entry_counts = (
        publish_reports(files, str(tmp_path), FIRST_RUN, min_value=min_value)
        .groupBy("report")
        .max("position")
    )
    expected = dict(
        under_cap=999,
        not_heavy=1000,
        capped=1000,
        just_light=1000,
        emptied=emptied,
        uncapped=uncapped,
    )
    assert_same_rows(entry_counts.collect(), expected.items())


def test_writes_nothing_without_eligible_files(spark, tmp_path):
    files = spark.createDataFrame(
        [(1, "notes.txt", FIRST_RUN, "k,v\nx,1")], FEED_FILES.schema
    )
    assert publish_reports(files, str(tmp_path / "out"), FIRST_RUN).isEmpty()
    assert not (tmp_path / "out").exists()
