import gzip
import hashlib
import os
import zlib

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm.warc import (
    read_archive,
    read_manifest,
    resolve_revisits,
    write_archive,
)
from tests.builders import rows
from tests.llm.corpus import PAGE_SCHEMA, generate_text, table

LARGE, SMALL = "é" * 500, "é" * 499 + "e"
RECORDS = [
    *(
        (page_id, f"https://example.com/{page_id}", generate_text(page_id, 90))
        for page_id in range(40)
    ),
    *(
        (page_id, "https://example.com/large", LARGE)
        for page_id in (-5, 50, 50, 70, None)
    ),
    *((page_id, "https://example.com/small", SMALL) for page_id in (51, 52)),
    (53, None, None),
    # Synthetic page whose URL and payload mimic WARC syntax.
    (54, "https://example.com/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (55, "https://example.com/long", generate_text("long", 100_000)),
]
OPTIONS = {"file_bytes": 4000, "min_shards": 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    write_archive(table(spark, PAGE_SCHEMA, RECORDS), str(folder), **OPTIONS)
    return folder


def files(folder):
    return {path.name: path.read_bytes() for path in folder.glob("*.warc.gz")}


def test_pages_round_trip_and_large_duplicates_become_revisits_of_last_page(
    spark, folder
):
    actual_df = resolve_revisits(read_archive(spark, str(folder))).drop("file")

    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_ref = ("revisit", 70) if page_id in (-5, 50) else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert sorted(rows(actual_df), key=repr) == sorted(
        (make_expected_row(*record) for record in RECORDS), key=repr
    )


def test_handles_nulls_and_warc_syntax_in_urls_and_payloads(spark, folder):
    actual_df = read_archive(spark, str(folder)).filter("page_id IN (53, 54)")
    assert rows(actual_df, "url", "payload") == [
        ("about:blank", b""),
        ("https://example.com/a%20b%0D%0AWARC-Type:%20x", b"\r\n\r\nWARC/1.1\r\n\r\n"),
    ]


def test_files_are_sorted_rolled_by_size_and_hold_one_gzip_member_per_record(
    spark, folder
):
    manifest = sorted(read_manifest(spark, str(folder)).collect())
    contents = files(folder)

    assert [entry.file for entry in manifest] == sorted(contents)
    assert len(manifest) > len({entry.shard for entry in manifest}) == 3
    ids = [
        page_id
        for entry in manifest
        for page_id in (entry.first_page_id, entry.last_page_id)
    ]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    for entry in manifest:
        remaining, member_count = contents[entry.file], 0
        assert (len(remaining), hashlib.sha256(remaining).hexdigest()) == (
            entry.bytes,
            entry.sha256,
        )
        assert entry.bytes <= 4000 or entry.records == 1
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert decompressor.decompress(remaining).startswith(
                b"WARC/1.1\r\nWARC-Type: "
            )
            remaining = decompressor.unused_data
            member_count = member_count + 1
        assert member_count == entry.records + 1


def test_rerun_after_crash_writes_identical_files(spark, folder, tmp_path):
    name, content = min(files(folder).items())
    (tmp_path / name).write_bytes(content)
    # Simulate a partial temp file left by a task that failed mid-write.
    (tmp_path / "_pages-00001-00000-0.tmp").write_bytes(content[:50])
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))

    write_archive(
        table(spark, PAGE_SCHEMA, RECORDS[::-1]).repartition(5),
        str(tmp_path),
        **OPTIONS,
    )

    assert files(tmp_path) == files(folder)
    with pytest.raises(FileExistsError):
        write_archive(table(spark, PAGE_SCHEMA, RECORDS), str(tmp_path))


def test_read_raises_on_corrupt_record(spark, tmp_path):
    write_archive(
        table(spark, PAGE_SCHEMA, [(1, "https://example.com/", "sound")]), str(tmp_path)
    )
    ((name, content),) = files(tmp_path).items()
    # Deliberately corrupt the payload.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"sou", b"SOU"))
    )

    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "spelt", [os.path.relpath, "file:{}".format], ids=["relative", "scheme"]
)
def test_tasks_write_to_path_resolved_by_spark(spark, tmp_path, spelt):
    folder = tmp_path / "crawl #1 é"
    pages_df = table(spark, PAGE_SCHEMA, [(1, "https://example.com/", "page")])

    write_archive(pages_df, spelt(folder))

    assert len(files(folder)) == 1
    assert rows(read_archive(spark, spelt(folder)), "payload") == [b"page"]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path)).isEmpty()
    assert resolve_revisits(read_archive(spark, str(tmp_path))).isEmpty()
