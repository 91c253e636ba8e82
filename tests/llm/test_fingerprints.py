from base64 import b64decode

import pyarrow as pa
import pytest

from tallyhouse.llm.fingerprints import (
    compare_revisions,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.builders import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, table

TRIPLE_SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("revised", pa.string()), ("other", pa.string())]
)


def make_paragraphs(start, end):
    return "\n".join(f"paragraph {i}" for i in range(start, end))


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    groups = [
        ["a\nb", "b\n\na\n"],
        ["a\na\nb", "a\nb\na"],
        ["ab"],
        ["a\nB"],
        [None, "", "\n"],
    ]
    groups += [["c\r\nd", "d\r\n\r\nc", "c\nd"]]
    texts = [text for group in groups for text in group]

    fingerprints = dict(rows(documents(spark, texts), "text", fingerprint("text")))

    assert all(len({fingerprints[text] for text in group}) == 1 for group in groups)
    assert len(set(fingerprints.values())) == len(groups)
    assert b64decode(fingerprints[None]) == bytes(1024)


def test_incremental_update_matches_recomputed_fingerprint(spark):
    schema = pa.schema(
        {name: pa.string() for name in ("old", "deleted", "inserted", "new")}
    )
    cases = [
        ("a\nb\nb", "b", "c\nd", "d\nc\nb\na"),
        ("a", "a", None, ""),
        (None, None, "é", "é"),
        (
            make_paragraphs(0, 9000),
            make_paragraphs(0, 10),
            "end",
            make_paragraphs(10, 9000) + "\nend",
        ),
    ]
    is_match = update_fingerprint(
        fingerprint("old"), "deleted", "inserted"
    ) == fingerprint("new")
    assert rows(table(spark, schema, cases), is_match) == [True] * len(cases)


def test_similarity_approximates_paragraph_jaccard_at_any_length(spark):
    cases = [
        (
            size,
            make_paragraphs(0, 2 * size),
            make_paragraphs(size, 3 * size),
            make_paragraphs(-size, 0),
        )
        for size in (2, 30, 5000)
    ]
    input_df = table(spark, TRIPLE_SCHEMA, cases).withColumn(
        "direct", fingerprint("revised")
    )

    result = compare_revisions(input_df).withColumn(
        "again", estimate_similarity("fingerprint", "direct")
    )

    for row in result.collect():
        assert row.revised_fingerprint == row.direct and row.score == "extra"
        assert row.revised_likeness == row.again == pytest.approx(1 / 3, abs=0.15)
        assert row.other_likeness < 0.15


def test_null_and_identical_texts_have_similarity_one(spark):
    cases = [(1, None, "", "a"), (2, "a", "a", None), (2, "a", "a", None)]
    result = compare_revisions(table(spark, TRIPLE_SCHEMA, cases))
    assert rows(result, "revised_likeness", "other_likeness") == [(1, 0)] * 3
    assert compare_revisions(table(spark, TRIPLE_SCHEMA, [])).isEmpty()
