"""SentencePiece encoding and decoding, with n-best segmentation of whole documents.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices
and each task only runs Viterbi on distinct words. The n best paths can differ from the best path
only in the n - 1 words with the smallest gap between their best and second-best scores. A backward
A* search runs over the lattice of those words, using the forward scores as an exact heuristic.

Paths are ranked by the sum of their pieces' log-probabilities. With a BPE model, the best path is
therefore a valid encoding but may differ from the result of applying the model's merges in order.
"""

from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, get, reverse, size
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.llm.arrays import (
    RaggedArray,
    to_binary_array,
    lengths_to_offsets,
    to_byte_sequences,
    runs,
    split_batch,
)
from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.lattice import SCORE_SCALE, Lattices, Vocabulary

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = pa.schema(
    {
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
    }
)
_ROUND_TRIP_FIELD = pa.field("round_trip", pa.bool_())

# Chunk sizes within a task: text to encode, distinct words to run Viterbi on, and ids to decode.
_CHUNK_BYTES = 2 << 20
_LATTICE_BYTES = 512 << 10
_IDS_PER_CHUNK = 1 << 20


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    n_best: int = 4,
    verify: bool = False,
) -> DataFrame:
    """Encode the full ``text`` of each row as token ids.

    Replaces ``text`` with the ``ids`` and ``score`` of the best segmentation and up to
    ``n_best`` - 1 ``alternatives``, best first. Each alternative has a ``score`` and a list of
    ``edits`` to ``ids``, which ``get_segmentation`` applies. Ties are broken deterministically.
    With ``verify``, the same task decodes the ids and ``round_trip`` records whether the result
    matches the input.

    The standard leading space is added, with no other normalisation. Out-of-vocabulary characters
    use byte fallback, so encoding is lossless. Null and empty texts have no ids and score 0.
    Duplicate rows get identical encodings. Other columns pass through unless their names collide
    with an output column.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = _build_surface_table(vocabulary)
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, _CHUNK_BYTES)
        ):
            result = _encode_chunk(chunk, vocabulary, n_best - 1)
            if verify:
                round_trip_ok = pc.equal(
                    _decode_ids(result["ids"], surfaces), chunk["text"]
                )
                result = result.append_column(_ROUND_TRIP_FIELD, round_trip_ok)
            yield result
        # The worker is reused across tasks, so Arrow would otherwise hold its buffers indefinitely.
        pa.default_memory_pool().release_unused()

    added_schema = (
        _ENCODED_SCHEMA.append(_ROUND_TRIP_FIELD) if verify else _ENCODED_SCHEMA
    )
    texts = documents.drop(*added_schema.names).withColumn(
        "text", sanitize_text("text")
    )
    schema = StructType([*texts.drop("text").schema, *from_arrow_schema(added_schema)])
    return texts.mapInArrow(encode_batches, schema)


def get_segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at 1-based ``rank``, or null if absent."""
    if rank == 1:
        return col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        edit_end = edit["start"] + edit["length"]
        suffix = F.slice(ids, edit_end + 1, size(ids) - edit_end)
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), col("ids"), apply_edit
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Control ids and null lists decode to an empty string. Null ids, out-of-vocabulary ids and
    invalid UTF-8 bytes become U+FFFD.
    """
    df = df.drop("text")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces = _build_surface_table(vocabulary)
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, end in runs(lengths_to_offsets(lengths)[:-1] // _IDS_PER_CHUNK):
                chunk = batch.slice(start, end - start)
                yield chunk.append_column("text", _decode_ids(chunk["ids"], surfaces))

    return df.mapInArrow(
        decode_batches, StructType([*df.schema, StructField("text", StringType())])
    )


def _build_surface_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup table, with a final U+FFFD entry for unknown ids."""
    return pa.array([*vocabulary.surfaces, "\ufffd".encode()], pa.large_binary())


def _decode_ids(id_lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    unknown_id = len(surfaces) - 1
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    pieces = to_byte_sequences(
        surfaces.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    texts = to_binary_array(
        RaggedArray(pieces.values, pieces.offsets[lengths_to_offsets(lengths)])
    ).to_pylist()
    return pa.array(
        [text.removeprefix(b" ").decode(errors="replace") for text in texts]
    )


class _Word(NamedTuple):
    """A word on a text's best path, with its ids, their ``start`` offset in the path and score."""

    text: str
    ids: list[int]
    start: int
    score: int


def _encode_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, n_alternatives: int
) -> pa.RecordBatch:
    words, text_offsets = _split_words(chunk["text"])
    best_ids, scores, margins = _segment_words(words, vocabulary)
    ids = RaggedArray(best_ids.values.to_numpy(), best_ids.offsets.to_numpy())
    text_scores = np.diff(lengths_to_offsets(scores)[text_offsets])

    def select_lowest_margin_words(first: int, end: int) -> Iterator[_Word]:
        for i in sorted(
            first + np.argsort(margins[first:end], kind="stable")[:n_alternatives]
        ):
            start = int(ids.offsets[i] - ids.offsets[first])
            yield _Word(words[i].as_py(), ids.one(i).tolist(), start, int(scores[i]))

    candidates_by_text = [
        list(select_lowest_margin_words(*span)) for span in pairwise(text_offsets)
    ]
    candidate_texts = (
        "".join(word.text for word in candidates) for candidates in candidates_by_text
    )
    lattices = Lattices(vocabulary, pa.array(candidate_texts, pa.string()))
    alternatives = [
        list(
            islice(
                _build_alternatives(lattices.paths(i), candidates, int(text_scores[i])),
                n_alternatives,
            )
        )
        for i, candidates in enumerate(candidates_by_text)
    ]
    return pa.record_batch(
        {
            **{name: chunk[name] for name in chunk.column_names if name != "text"},
            "ids": pa.ListArray.from_arrays(ids.offsets[text_offsets], ids.values),
            "score": text_scores / SCORE_SCALE,
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
        }
    )


def _build_alternatives(
    paths: Iterator[tuple], words: list[_Word], text_score: int
) -> Iterator[tuple]:
    """Convert paths through the selected ``words`` to full-text scores and best-path edits."""
    other_words_score = text_score - sum(word.score for word in words)
    word_ends = list(accumulate(len(word.text) for word in words))
    for score, path in paths:
        ids_by_word = [[] for _ in words]
        for position, piece_id in path:
            ids_by_word[bisect(word_ends, position)].append(piece_id)
        changed = (
            (word, ids) for word, ids in zip(words, ids_by_word) if ids != word.ids
        )
        if edits := [(word.start, len(word.ids), ids) for word, ids in changed]:
            yield (other_words_score + score) / SCORE_SCALE, edits


def _segment_words(words: pa.Array, vocabulary: Vocabulary) -> tuple:
    """Return each word's best ids, their score, and the margin over the second-best path."""
    dict_encoded = words.dictionary_encode()
    ids = [pa.array([], pa.list_(pa.int32()))]
    scores = [np.zeros((2, 0), np.int64)]
    for chunk in split_batch(
        pa.record_batch({"text": dict_encoded.dictionary}), _LATTICE_BYTES
    ):
        lattices = Lattices(vocabulary, chunk["text"])
        best_ids = lattices.best_ids()
        ids.append(
            pa.ListArray.from_arrays(best_ids.offsets.astype(np.int32), best_ids.values)
        )
        scores.append(np.stack(lattices.scores()))
    indices, (best, second_best) = dict_encoded.indices.to_numpy(), np.hstack(scores)
    return (
        pa.concat_arrays(ids).take(indices),
        best[indices],
        (best - second_best)[indices],
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words, including leading spaces, and the offset of each text's first word."""
    byte_values, offsets = text_bytes = to_byte_sequences(texts)
    is_non_empty = text_bytes.lengths > 0
    byte_values = np.insert(byte_values, offsets[:-1][is_non_empty], 0x20)
    offsets = offsets + lengths_to_offsets(is_non_empty)
    is_space = byte_values == 0x20
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(RaggedArray(byte_values, word_offsets)).view(
        pa.large_string()
    )
    return words, np.searchsorted(word_offsets, offsets)
