"""Extract the main text of web pages using wrapper induction.

Each host's most common tree shape is its exemplar. Every page of the host is aligned with it by
simple tree matching, which maps each text block to an exemplar node (a slot). Text that is constant
in its slot across the host's pages is treated as template, and text that varies as content.

Menus, ads and comments also vary, so a varying slot is still excluded if its markup identifies it
as boilerplate, or if the page has a marked article and the slot is outside it.
"""

import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import iter_batch_rows, rows_to_batches
from tallyhouse.llm.dom import TextBlock, NodePath, align_trees, parse
from tallyhouse.llm.frames import stored, sanitize_text
from tallyhouse.llm.urls import extract_host
from tallyhouse.operators.rows import enable_skew_join

_BLOCK_TYPE = pa.struct(
    {"place": pa.list_(pa.int32()), "text": pa.int64(), "in_article": pa.bool_()}
)
_OUTLINE_SCHEMA = pa.schema(
    {"host": pa.string(), "shape": pa.string(), "blocks": pa.list_(_BLOCK_TYPE)}
)
_SLOT_HASH_SCHEMA = pa.schema(
    {"host": pa.string(), "filling": pa.int64(), "in_article": pa.bool_()}
)
_EXTRACTED_TEXT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "template_blocks": pa.int32(),
    }
)


def induce_wrappers(
    pages_df: DataFrame,
    *,
    share: float = 0.8,
    min_pages: int = 3,
    min_article_pages: int = 10,
) -> DataFrame:
    """Learn each ``host``'s ``exemplar`` and ``template`` from all pages (``url``, ``html``).

    Text is part of the template if it appears in the same slot on at least a fraction ``share`` of
    the host's pages, and on at least ``min_pages`` pages. Inside a marked article the minimum is
    ``min_article_pages``, since a few articles can easily share a sentence. Pages are deduplicated
    by content. Hosts with no template text and pages with no host get no wrapper.

    Only counts are aggregated by host, and a template cannot be much longer than an average page.
    """
    host_pages_df = pages_df.select(
        extract_host("url").alias("host"), sanitize_text("html")
    ).where("host != ''")
    outlines_df = stored(
        host_pages_df.mapInArrow(
            _extract_outlines, from_arrow_schema(_OUTLINE_SCHEMA)
        ).distinct()
    )
    shape_counts_df = outlines_df.groupBy("host", "shape").count()
    hosts_df = stored(
        shape_counts_df.groupBy("host").agg(
            F.max(struct("count", "shape"))["shape"].alias("exemplar"),
            F.sum("count").alias("pages"),
        )
    )
    with_exemplar_df = outlines_df.join(hosts_df, "host").select(
        "host", "shape", "exemplar", "blocks"
    )
    slot_hashes_df = with_exemplar_df.mapInArrow(
        _compute_slot_hashes, from_arrow_schema(_SLOT_HASH_SCHEMA)
    )
    min_count = when(col("in_article"), min_article_pages).otherwise(min_pages)
    frequent_df = (
        slot_hashes_df.groupBy(*slot_hashes_df.columns)
        .count()
        .where(col("count") >= min_count)
    )
    template_hashes_df = frequent_df.join(hosts_df, "host").where(
        col("count") >= share * col("pages")
    )
    templates_df = template_hashes_df.groupBy("host").agg(
        collect_set("filling").alias("template")
    )
    return stored(
        hosts_df.select("host", "exemplar").join(enable_skew_join(templates_df), "host")
    )


def extract_main_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Extract the article text from each page (``page_id``, ``url``, ``html``).

    By default, wrappers are induced from ``pages_df``. Character references are decoded, whitespace
    within each block is collapsed, and blocks are joined with blank lines in document order.
    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and the count of ``template_blocks``.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. Pages
    without a wrapper have no template text removed. Pages are never truncated, duplicate rows get
    identical results, extra columns are ignored, and empty input produces an empty result.
    """
    wrappers_df = induce_wrappers(pages_df) if wrappers_df is None else wrappers_df
    host_pages_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html"),
        extract_host("url").alias("host"),
    )
    with_wrapper_df = host_pages_df.join(wrappers_df, "host", "left")
    input_df = with_wrapper_df.select(
        "page_id", make_valid_utf8("url"), "html", "exemplar", "template"
    )
    texts_df = input_df.mapInArrow(_texts, from_arrow_schema(_EXTRACTED_TEXT_SCHEMA))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "template_blocks")


def _extract_candidate_blocks(html: str) -> tuple[str, list[TextBlock]]:
    """Return a page's shape as JSON and its non-boilerplate blocks (article blocks only, if any)."""
    shape, blocks = parse(html)
    blocks = [block for block in blocks if not block.furniture]
    article_blocks = [block for block in blocks if block.in_article]
    return json.dumps(shape, separators=(",", ":")), article_blocks or blocks


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _make_aligner() -> Callable[[str, str], dict[NodePath, NodePath]]:
    """Create an aligner for JSON shapes, cached because most of a host's pages share a few shapes."""
    return lru_cache(256)(
        lambda shape, exemplar: align_trees(json.loads(shape), json.loads(exemplar))
    )


def _hash_slot_text(
    slots: dict[NodePath, NodePath], path: NodePath, text_hash: int
) -> int:
    """Combine a text hash with its slot. Unmatched nodes use the nearest matched ancestor's slot."""
    while path not in slots:
        path = path[:-1]
    return _hash_text(str(slots[path]), text_hash)


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_outline(host: str, html: str) -> tuple:
        shape, blocks = _extract_candidate_blocks(html)
        return (
            host,
            shape,
            [
                (block.place, _hash_text(block.text), block.in_article)
                for block in blocks
            ],
        )

    return rows_to_batches(
        (build_outline(*row) for row in iter_batch_rows(batches)), _OUTLINE_SCHEMA, 1000
    )


def _compute_slot_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        align = _make_aligner()
        for host, shape, exemplar, blocks in iter_batch_rows(batches):
            slots = align(shape, exemplar)
            yield from {
                (
                    host,
                    _hash_slot_text(slots, tuple(block["place"]), block["text"]),
                    block["in_article"],
                )
                for block in blocks
            }

    return rows_to_batches(generate_rows(), _SLOT_HASH_SCHEMA, 10_000)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        align = _make_aligner()
        for page_id, url, html, exemplar, template in iter_batch_rows(batches):
            shape, blocks = _extract_candidate_blocks(html)
            content_blocks = blocks
            if template:
                slots, template_hashes = align(shape, exemplar), set(template)
                content_blocks = [
                    block
                    for block in blocks
                    if _hash_slot_text(slots, block.place, _hash_text(block.text))
                    not in template_hashes
                ]
            text = "\n\n".join(block.text for block in content_blocks)
            yield page_id, url, text, len(blocks) - len(content_blocks)

    return rows_to_batches(generate_rows(), _EXTRACTED_TEXT_SCHEMA, 256)
