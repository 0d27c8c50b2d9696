import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.plans.feeds.drop_folder import build_folder_inventory
from tallyhouse.sources import folders
from tallyhouse.sources.csv_files import read_csv_folder
from tallyhouse.sources.folders import escape_name, unescape_name, write_files
from tests.support import assert_same_rows, read_files_recursively

# The invalid UTF-8 bytes are synthetic test data.
CONTENTS = {
    "_READY": b"",
    ".hidden": b"x",
    "A.csv": b"\xef\xbb\xbfk\r\n",
    "a.csv": b"bad \xff byte",
    "50%25 é.gz": b"not compressed",
    "backup:old": b"looks like an address",
    "_deep/er/a.csv": b"nested",
}


def write_sample_files(root):
    for name, content in CONTENTS.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "empty folder").mkdir()
    return str(root)


@settings(database=None)
@given(
    st.text(alphabet="./%2E~\x00a é🌿", max_size=12)
    | st.text(alphabet="./%🌿", min_size=60, max_size=300)
)
def test_escaped_names_are_path_safe_and_round_trip(name):
    segments = escape_name(name).split("/")
    assert all(
        segment not in ("", ".", "..") and len(segment.encode()) <= 255
        for segment in segments
    )
    assert unescape_name("/".join(["subfolder", *segments])) == name


def test_inventory_includes_all_files(spark, tmp_path):
    inventory = build_folder_inventory(
        spark, write_sample_files(tmp_path / "drop é")
    ).select("path", "size_bytes", "checksum")
    expected = [
        (name, len(content), hashlib.md5(content).hexdigest())
        for name, content in CONTENTS.items()
    ]
    assert_same_rows(inventory.collect(), expected)


def test_flat_folder_is_listed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_BATCH_FILES", 4)
    for i in range(10):
        (tmp_path / f"{i}.csv").touch()
    assert list(map(len, folders.Folder(spark, str(tmp_path)).children(""))) == [
        4,
        4,
        2,
    ]
    assert folders.list_files(spark, str(tmp_path)).distinct().count() == 10


def test_inventory_accepts_single_file_path(spark, tmp_path):
    inventory = build_folder_inventory(
        spark, f"{write_sample_files(tmp_path)}/_deep/er/a.csv"
    ).select("file_name", "checksum")
    assert_same_rows(
        inventory.collect(), [("a.csv", hashlib.md5(b"nested").hexdigest())]
    )


def test_only_files_matching_filter_are_opened(spark, tmp_path):
    files = read_csv_folder(
        spark, write_sample_files(tmp_path), wanted=F.col("file_name").endswith(".csv")
    )
    expected_read = [
        ("A.csv", "\ufeffk\r\n"),
        ("a.csv", "nested"),
        ("a.csv", "bad \ufffd byte"),
    ]
    expected_skipped = [
        (name, None) for name in (".hidden", "50%25 é.gz", "_READY", "backup:old")
    ]
    assert_same_rows(
        files.select("file_name", "csv_text").collect(),
        expected_read + expected_skipped,
    )


def test_file_ids_are_stable_when_files_are_added(spark, tmp_path):
    def read_file_ids():
        return {
            row.file_id
            for row in read_csv_folder(
                spark, str(tmp_path), wanted=F.lit(False)
            ).collect()
        }

    write_sample_files(tmp_path)
    before = read_file_ids()
    (tmp_path / "0 first in order").write_text("")
    after = read_file_ids()
    assert len(before) == len(CONTENTS) and len(after - before) == 1 and before < after


def test_write_files_concatenates_chunks_and_prevents_path_traversal(spark, tmp_path):
    chunks = spark.createDataFrame(
        [
            (1, "a/b", "whole.txt", "one "),
            (1, "a/b", "whole.txt", "é"),
            (2, "../..", "../out", None),
        ],
        "file_key int, folder string, name string, text string",
    ).coalesce(1)
    for _ in range(2):
        assert write_files(chunks, str(tmp_path / "root")) == 2
    assert read_files_recursively(tmp_path) == {
        "root/a/b/whole.txt": "one é".encode(),
        "root/%2E./%2E./..%2Fout": b"",
    }
