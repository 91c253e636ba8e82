"""Subword segmentation lattices, with a forward Viterbi pass and backward A* n-best search."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import RaggedArray, to_code_points, lengths_to_offsets

# Scores are log-probabilities stored as fixed-point integers, so that sums and ties are exact.
SCORE_SCALE = 1_000_000
NO_PATH_SCORE = -(1 << 61)

# SentencePiece's space marker, and how far an unknown character scores below the lowest piece.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10 * SCORE_SCALE

# Sentinel ids for a character that needs byte fallback, and for no matching piece.
_IN_BYTES, _NO_PIECE = -2, -1

# Separator inserted before each text. It is not a valid code point, so no piece can span it.
_BOUNDARY = 0x110000
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model.

    Entry i of ``trie`` packs a node's parent (-1 for the root) with a code point, and ``spelt[i]``
    is the id of the piece ending at that node, if any. ``scores`` and ``surfaces`` hold each id's
    score and bytes, and ``byte_ids`` maps each byte value to its byte fallback id.
    """

    trie: pd.Index
    spelt: np.ndarray
    scores: np.ndarray
    surfaces: tuple[bytes, ...]
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file with byte fallback, defaulting to the one in ``$TOKENIZER_DIR``."""
        path = path or str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text"
            )
        if any(" " in piece.lstrip(" ") for piece in pieces.values()):
            raise ValueError(f"{path} has pieces that span words")

        nodes, terminal_nodes = {}, []
        for piece in pieces.values():
            node = -1
            for character in piece:
                node = nodes.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(nodes)
                )
            terminal_nodes.append(node)
        node_piece_ids = np.full(len(nodes), _NO_PIECE, np.int32)
        node_piece_ids[terminal_nodes] = list(pieces)

        log_probs = _to_log_probabilities(
            np.array([model.get_score(piece_id) for piece_id in pieces])
        )
        scores = np.full(len(ids) + 2, NO_PATH_SCORE)
        scores[list(pieces)], scores[_IN_BYTES] = (
            log_probs,
            log_probs.min() - _UNKNOWN_PENALTY,
        )

        bytes_by_id = {piece_id: piece.encode() for piece_id, piece in pieces.items()}
        bytes_by_id |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        bytes_by_id[model.unk_id()] = "\ufffd".encode()
        surfaces = tuple(bytes_by_id.get(piece_id, b"") for piece_id in ids)
        return cls(
            pd.Index(list(nodes)), node_piece_ids, scores, surfaces, np.array(byte_ids)
        )


class Lattices:
    """Concatenated lattices for a batch of texts, scored in one vectorized Viterbi pass."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        code_points = to_code_points(texts)
        self._vocabulary = vocabulary
        self._lengths = code_points.lengths
        self._points = np.insert(code_points.values, code_points.offsets, _BOUNDARY)
        self._starts = code_points.offsets[:-1] + np.arange(len(texts))
        self._ends = self._starts + self._lengths
        self._pieces = self._match()
        self._best, self._second, self._stride = self._forward()

    def scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best and second-best path scores for each text.

        The second score is approximately ``NO_PATH_SCORE`` if the text has only one path.
        """
        return self._best[self._ends], self._second[self._ends]

    def best_ids(self) -> RaggedArray:
        """Backtrack along each text's best path and return its piece ids."""
        on_path = np.zeros(len(self._points), bool)
        positions = self._ends
        while len(positions := positions[self._stride[positions] > 0]):
            on_path[positions] = True
            positions = positions - self._stride[positions]
        positions = np.flatnonzero(on_path)
        ids = self._pieces[self._stride[positions] - 1, positions]

        unknown = self._points[positions[ids == _IN_BYTES]]
        widths = np.ones(len(ids), np.int64)
        widths[ids == _IN_BYTES] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(ids, widths)
        fallback_bytes = np.frombuffer(
            unknown.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == _IN_BYTES] = self._vocabulary.byte_ids[fallback_bytes]
        bounds = np.append(np.searchsorted(positions, self._starts), len(positions))
        return RaggedArray(ids, lengths_to_offsets(widths)[bounds])

    def paths(self, text_index: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield all paths for one text, best first, as ``(score, [(start, piece_id), ...])``.

        Runs A* search backward from the end of the text. The forward Viterbi score is an exact
        heuristic for the remaining prefix, so every expanded node lies on the next-best path.
        """
        span = slice(self._starts[text_index], self._ends[text_index] + 1)
        piece_ids = self._pieces[:, span].T
        best = self._best[span].tolist()
        piece_ids, scores = (
            piece_ids.tolist(),
            self._vocabulary.scores[piece_ids].tolist(),
        )
        counter = count()
        # Break ties by earliest position, so that equal-scoring paths are explored depth-first.
        frontier = [(-best[-1], len(best) - 1, next(counter), 0, None)]
        while frontier:
            _, position, _, suffix_score, path = heappop(frontier)
            for start, piece_id, score in zip(
                range(position - 1, -1, -1), piece_ids[position], scores[position]
            ):
                if piece_id != _NO_PIECE:
                    score = suffix_score + score
                    new_path = (start, piece_id, path)
                    heappush(
                        frontier,
                        (-best[start] - score, start, next(counter), score, new_path),
                    )
            if position == 0:
                yield suffix_score, list(self._unwound(path, span.start + 1))

    def _unwound(
        self, path: tuple | None, text_offset: int
    ) -> Iterator[tuple[int, int]]:
        while path:
            start, piece_id, path = path
            if piece_id == _IN_BYTES:
                for value in chr(self._points[text_offset + start]).encode():
                    yield start, int(self._vocabulary.byte_ids[value])
            else:
                yield start, piece_id

    def _match(self) -> np.ndarray:
        """Walk the trie from every position. Row n holds pieces of length n + 1 by end position."""
        rows, positions = [], np.arange(len(self._points))
        nodes = np.full(len(positions), -1)
        while len(positions):
            trie_keys = nodes << _CODE_POINT_BITS | self._points[positions]
            nodes = self._vocabulary.trie.get_indexer(trie_keys)
            matched = np.flatnonzero(nodes >= 0)
            nodes = nodes[matched]
            positions = positions[matched]
            rows.append(np.full(len(self._points), _NO_PIECE, np.int32))
            rows[-1][positions] = self._vocabulary.spelt[nodes]
            positions += 1
        rows[0][rows[0] == _NO_PIECE] = _IN_BYTES
        return np.stack(rows[:-1] or rows)

    def _forward(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's top two Viterbi scores and its best path's last piece length."""
        size = len(self._points)
        best = np.zeros(size, int)
        second_best = np.full(size, NO_PATH_SCORE)
        lengths = np.zeros(size, int)
        lookback = np.arange(1, len(self._pieces) + 1)[:, None]
        positions, ends = self._starts, self._ends
        while (unfinished := positions < ends).any():
            positions = positions[unfinished] + 1
            ends = ends[unfinished]
            path_scores = self._vocabulary.scores.take(
                self._pieces.take(positions, axis=1)
            )
            path_scores += best.take(positions - lookback, mode="clip")
            best_index = path_scores.argmax(axis=0), np.arange(len(positions))
            prev_positions = positions - best_index[0] - 1
            best[positions], lengths[positions] = (
                path_scores[best_index],
                best_index[0] + 1,
            )
            path_scores[best_index] += (
                second_best[prev_positions] - best[prev_positions]
            )
            second_best[positions] = path_scores.max(axis=0)
        return best, second_best, lengths


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert model scores to fixed-point log-probabilities.

    Unigram scores are already log-probabilities. BPE scores are ranks, so Zipf's law is applied.
    """
    if np.array_equal(scores, scores.round()):
        weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
        scores = np.log(weights / weights.sum())
    return (scores * SCORE_SCALE).round().astype(np.int64)
