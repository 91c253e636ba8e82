"""Write pages to deterministic, sharded WARC archives and read them back.

Pages are range-partitioned and sorted by id. Each task writes one shard, rolling over to a new file
whenever the compressed size would exceed a limit. Each file is written to a temporary path and then
renamed to include its checksum, which makes retried and speculative tasks idempotent.
The manifest is written last, and only the files it lists belong to the archive.

Executors open the folder with ``pyarrow.fs``: it may be on a shared mount, HDFS or an object store.
"""

import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from math import ceil
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.files import Location
from tallyhouse.llm.arrays import iter_batch_rows, rows_to_batches
from tallyhouse.llm.frames import stored, sanitize_text
from tallyhouse.llm.ranges import Ranges
from tallyhouse.llm.warc_format import (
    REVISIT_PROFILE,
    digest,
    to_hex_digest,
    build_http_header,
    member,
    record_id,
    records,
    encode_target_uri,
)
from tallyhouse.operators.rows import enable_skew_join, union_by_name

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    date: str = "1970-01-01T00:00:00Z",
    revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    shard_bytes: int = 4 << 30,
    min_shards: int = 16,
) -> DataFrame:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) and return the manifest.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the others as revisits. All records are stamped with ``date``. Each
    shard holds about ``shard_bytes`` of payload, or less if needed to reach ``min_shards``. Only a
    single-page file can exceed ``file_bytes``. Raises ``FileExistsError`` if the folder already has
    a committed manifest.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. A row with a null id
    is always a response. Duplicate rows produce identical records. Pages are never truncated, extra
    columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    manifest_dir = Location(spark, folder) / "manifest"
    if (manifest_dir / "_SUCCESS").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    payload_size = length("payload").alias("bytes")
    content_hash = unhex(sha2("payload", 256))
    page_index = stored(
        pages.select("page_id", "url", payload_size, content_hash.alias("content"))
    )
    total_bytes = page_index.agg(F.sum("bytes")).first()[0] or 0
    shard_ranges = Ranges.of(
        page_index, "page_id", max(min_shards, ceil(total_bytes / shard_bytes))
    )

    # Sort each revisit marker row just before its page, so payloads are shuffled only once.
    sorted_df = (
        union_by_name(
            [
                pages,
                _find_revisit_targets(page_index.where(col("bytes") >= revisit_bytes)),
            ]
        )
        .select(
            shard_ranges.number("page_id").alias("shard"),
            "page_id",
            "original",
            "url",
            "payload",
        )
        .repartitionById(len(shard_ranges), "shard")
        .sortWithinPartitions("page_id", desc_nulls_last("original"), "url", "payload")
    )
    write_partition = partial(
        _write_shards,
        uri=_resolve_arrow_uri(spark, folder),
        date=date,
        file_bytes=file_bytes,
    )
    manifest_df = stored(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    manifest_df.write.mode("append").json(manifest_dir.uri)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest, raising ``FileNotFoundError`` if it was never committed."""
    manifest_dir = Location(spark, folder) / "manifest"
    if not (manifest_dir / "_SUCCESS").exists():
        raise FileNotFoundError(f"{folder} holds no finished archive")
    # Deduplicate: a run that failed mid-commit may have left entries that the retry wrote again.
    return (
        spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA))
        .json(manifest_dir.uri)
        .distinct()
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records, streaming each file in one task.

    Returns ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (hex
    SHA-1), and a response's ``payload`` or a revisit's ``refers_to_record``. The job fails on a
    digest mismatch, or if a file's record count differs from the manifest.
    """
    manifest_df = stored(read_manifest(spark, folder).select("file", "records"))
    uri = _resolve_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _read_file(uri, file_name, expected_count)
            for file_name, expected_count in iter_batch_rows(batches)
        )
        return rows_to_batches(chain.from_iterable(rows), _RECORD_SCHEMA, 128)

    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(archive_df: DataFrame) -> DataFrame:
    """Resolve the revisits in ``read_archive`` output and return payload metadata per record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the
    page that a revisit refers to) and ``file``. A revisit takes the payload size of its response.
    """
    payload_size = length("payload").cast("long")
    metadata = stored(
        archive_df.withColumn("payload_bytes", payload_size).drop("payload", "url")
    )
    responses = metadata.where("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_digest",
        "payload_bytes",
    )
    revisits = metadata.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(
        responses.distinct(), ["refers_to_record", "payload_digest"], "left"
    )
    return union_by_name([metadata.where("record_type = 'response'"), resolved]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI so that Arrow and Spark resolve the same folder.

    Arrow treats a path without a scheme as executor-local, regardless of the cluster's file system.
    """
    return re.sub(r"\As3[an]:", "s3:", Location(spark, folder).absolute_uri())


def _find_revisit_targets(page_index: DataFrame) -> DataFrame:
    """Map each duplicate page to the id (``original``) and ``url`` of the page it revisits."""
    content_groups = page_index.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("response"),
        F.count("page_id").alias("pages"),
    )
    duplicates = page_index.join(
        enable_skew_join(content_groups.where("pages > 1")), "content"
    )
    return duplicates.where("page_id < response.page_id").selectExpr(
        "page_id", "response.page_id AS original", "response.url AS url"
    )


def _members(rows: Iterable[tuple], date: str) -> Iterator[tuple[int | None, bytes]]:
    """Yield (page id, compressed record) pairs from a shard's sorted pages and revisit markers."""
    revisit_marker = None
    for _, page_id, original_id, url, payload in rows:
        if original_id is not None:
            revisit_marker = page_id, original_id, url
            continue
        payload_digest = digest(payload)
        http_header = build_http_header(len(payload))
        is_revisit = revisit_marker is not None and revisit_marker[0] == page_id
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": record_id(page_id, url, payload_digest),
            "WARC-Date": date,
            "WARC-Target-URI": encode_target_uri(url),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": payload_digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            headers["WARC-Profile"] = REVISIT_PROFILE
            headers["WARC-Refers-To"] = record_id(
                revisit_marker[1], revisit_marker[2], payload_digest
            )
            headers["WARC-Refers-To-Target-URI"] = encode_target_uri(revisit_marker[2])
            headers["WARC-Refers-To-Date"] = date
        yield page_id, member(
            headers, http_header if is_revisit else http_header + payload
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def write_files(shard: int, members: Iterator[tuple]) -> Iterator[tuple]:
        fs.create_dir(root)
        next_member = next(members, None)
        for file_index in count():
            if next_member is None:
                return
            stem = f"pages-{shard:05d}-{file_index:05d}"
            temp_path = f"{root}/_{stem}-{uuid4().hex}.tmp"
            warcinfo = _build_warcinfo_record(stem, date)
            checksum = hashlib.sha256(warcinfo)
            size = len(warcinfo)
            page_count = 0
            first_page_id = next_member[0]
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as out:
                out.write(warcinfo)
                while next_member and (
                    not page_count or size + len(next_member[1]) <= file_bytes
                ):
                    last_page_id, compressed = next_member
                    out.write(compressed)
                    checksum.update(compressed)
                    size, page_count, next_member = (
                        size + len(compressed),
                        page_count + 1,
                        next(members, None),
                    )
            file_name = f"{stem}-{checksum.hexdigest()[:16]}.warc.gz"
            fs.move(temp_path, f"{root}/{file_name}")
            yield file_name, shard, page_count, size, checksum.hexdigest(), first_page_id, last_page_id

    shards = groupby(iter_batch_rows(batches), itemgetter(0))
    manifest_entries = (
        write_files(shard, _members(rows, date)) for shard, rows in shards
    )
    return rows_to_batches(
        chain.from_iterable(manifest_entries), _MANIFEST_SCHEMA, 1000
    )


def _build_warcinfo_record(stem: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(stem, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return member(headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n")


def _read_file(uri: str, file_name: str, expected_count: int) -> Iterator[tuple]:
    fs, root = FileSystem.from_uri(uri)
    record_count = 0
    with fs.open_input_stream(f"{root}/{file_name}", compression="gzip") as stream:
        for headers, block in records(io.BufferedReader(stream, 1 << 20)):
            record_type = headers["WARC-Type"]
            if record_type not in ("response", "revisit"):
                continue
            payload_digest, page_id = headers["WARC-Payload-Digest"], headers.get(
                "WARC-Page-ID"
            )
            payload = (
                block.partition(b"\r\n\r\n")[2] if record_type == "response" else None
            )
            if payload is not None and digest(payload) != payload_digest:
                raise ValueError(
                    f"the payload of {headers['WARC-Record-ID']} is damaged"
                )
            record_count += 1
            yield (
                file_name,
                headers["WARC-Record-ID"],
                record_type,
                page_id and int(page_id),
                headers["WARC-Target-URI"],
                to_hex_digest(payload_digest),
                headers.get("WARC-Refers-To"),
                payload,
            )
    if record_count != expected_count:
        raise ValueError(
            f"{file_name} holds {record_count} records, but the manifest says {expected_count}"
        )
