import os
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import pieces
from tallyhouse.llm.lattice import SCORE_SCALE, Vocabulary
from tests.builders import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_text, table

SHORT_TEXTS = [
    "a",
    "the the",
    "unread ab",
    "  x   y ",
    "né 😀a\n",
    "ab ab ab",
    "▁_",
    "\U000e0001",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return SentencePieceProcessor(model_file=str(path))


def enumerate_segmentations(text, vocabulary, processor):
    """Return (score, token IDs) for every segmentation of the text, with byte fallback."""
    if not text:
        return [(0, ())]
    segmentations = []
    for end in range(1, len(text) + 1):
        piece_id = (
            0
            if "▁" in text[:end]
            else processor.piece_to_id(text[:end].replace(" ", "▁"))
        )
        if piece_id:
            score, ids = vocabulary.scores[piece_id], [piece_id]
        elif end == 1:
            score, ids = (
                vocabulary.scores[-2],
                vocabulary.byte_ids[list(text[0].encode())],
            )
        else:
            continue
        tails = enumerate_segmentations(text[end:], vocabulary, processor)
        segmentations += [
            (score + tail_score, (*ids, *tail_ids)) for tail_score, tail_ids in tails
        ]
    return segmentations


@pytest.mark.parametrize("n_best", [1, 2, 12])
def test_n_best_segmentations_match_brute_force(spark, vocabulary, library, n_best):
    encoded_df = pieces.encode(documents(spark, SHORT_TEXTS), vocabulary, n_best=n_best)
    segmentation_cols = (pieces.get_segmentation(rank) for rank in range(1, n_best + 1))

    for doc_id, score, alt_scores, *paths in rows(
        encoded_df, "doc_id", "score", "alternatives.score", *segmentation_cols
    ):
        segmentations = enumerate_segmentations(
            " " + SHORT_TEXTS[doc_id], vocabulary, library
        )
        scores_by_path = {ids: total / SCORE_SCALE for total, ids in segmentations}
        paths = [tuple(path) for path in paths if path is not None]
        assert len(set(paths)) == len(paths)
        assert [score, *alt_scores] == [scores_by_path[path] for path in paths]
        assert [score, *alt_scores] == sorted(scores_by_path.values(), reverse=True)[
            :n_best
        ]


def test_encode_decode_round_trip(spark, vocabulary):
    texts = [
        *SHORT_TEXTS,
        "",
        " ",
        "\0\r\n\t",
        generate_text(1, 60_000, "de"),
        "ab" * 4000,
        None,
        "same",
    ]
    records = [(None, "same"), *enumerate(texts), (99, "same"), (99, "same")]

    encoded_df = pieces.encode(
        table(spark, DOCUMENT_SCHEMA, records), vocabulary, verify=True
    )

    assert all(rows(encoded_df, "round_trip"))
    expected = [(doc_id, text or "") for doc_id, text in records]
    assert rows(pieces.decode(encoded_df, vocabulary), "doc_id", "text") == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_no_token_ids(spark, vocabulary, texts):
    decoded_df = pieces.decode(
        pieces.encode(documents(spark, texts), vocabulary), vocabulary
    )
    actual = rows(decoded_df, "doc_id", "ids", "score", "alternatives", "text")
    assert actual == [(doc_id, [], 0, [], "") for doc_id in range(len(texts))]


def test_token_ids_are_compatible_with_sentencepiece(spark, vocabulary, library):
    texts = ["The quick brown fox.", generate_text(1, 50, "fr"), "x = 1;\r\n\t😀"]
    encoded_rows = rows(
        pieces.encode(documents(spark, texts), vocabulary), "doc_id", "ids"
    )
    assert library.decode([ids for _, ids in encoded_rows]) == texts

    reference_ids = library.encode(texts, add_bos=True, add_eos=True)
    invalid_ids = [None, [None], [-1, 10**6], [library.piece_to_id("<0xFF>")]]
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "text": pa.string()}
    )
    input_df = table(
        spark, schema, enumerate(reference_ids + invalid_ids), clashing=False
    )
    assert [
        text for _, text in rows(pieces.decode(input_df, vocabulary), "doc_id", "text")
    ] == [
        *texts,
        *("", "\ufffd", "\ufffd\ufffd", "\ufffd"),
    ]
