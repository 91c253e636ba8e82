"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Reported and confirmed toxic texts are the positives; the rest of the corpus is unlabelled and
cannot be assumed clean. Given the class prior, the negative-class risk can still be estimated as
the risk on unlabelled text minus the contribution of the positives. A flexible model can overfit
and drive that estimate below zero, so it is clamped at zero.

The model is linear over binary features for words and their 4- to 7-letter prefixes, which capture
the inflections and compounds of a stem. A term that recurs throughout a text adds a second
feature, which distinguishes a stem used as an insult from a harmless word with the same prefix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from tallyhouse.llm.arrays import (
    RaggedArray,
    SpanHasher,
    to_letter_code_points,
    lengths_to_offsets,
    mark_run_starts,
    split_batch,
    find_word_spans,
)
from tallyhouse.llm.frames import stored, sanitize_text, sample_training_documents

STEM_LENGTHS = (4, 5, 6, 7)

# A term is a 40-bit hash whose lowest bit flags recurrence. Bits above it hold the text index.
_TERM_BITS = 40

# A recurring term appears at least twice, and at least once per this many terms (about 300 words).
_RECURRENCE_INTERVAL = 800

# Hash bits used to filter out most out-of-vocabulary terms before the binary search.
_PREFILTER_MASK = 0x3FFFE

# Minimum log-likelihood ratio in favour of the positive examples for a term to be selected.
_MIN_EVIDENCE = 5.0


class TermFinder:
    """Matches texts against a sorted vocabulary of ``terms``."""

    def __init__(self, terms: np.ndarray) -> None:
        self._terms, self._hasher = terms, SpanHasher()
        self._possible = np.zeros(_PREFILTER_MASK + 1, bool)
        self._possible[terms & _PREFILTER_MASK] = True

    def find(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct vocabulary indices of the terms in each text."""
        candidates = _extract_distinct_terms(texts, self._hasher, self._possible)
        indices = np.minimum(
            np.searchsorted(self._terms, candidates.values), len(self._terms) - 1
        )
        in_vocabulary = self._terms[indices] == candidates.values
        return RaggedArray(
            indices[in_vocabulary],
            lengths_to_offsets(in_vocabulary)[candidates.offsets],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over sorted ``terms``. ``bias`` is the log-odds of a text with no known term."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability (0 to 1) that it is toxic.

        The score depends only on the full ``text``, and term weights are not scaled by its length.
        Null and empty texts are scored as having no known terms. Duplicate rows get the same score.
        """

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = TermFinder(self.terms)
            for batch in batches:
                feature_chunks = (
                    finder.find(chunk["text"]) for chunk in split_batch(batch)
                )
                logits = (
                    np.concatenate(
                        [_sums(chunk, self.weights) for chunk in feature_chunks]
                    )
                    + self.bias
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": _sigmoid(logits)}
                )

        texts = documents.select("doc_id", sanitize_text("text"))
        return texts.mapInArrow(
            predict, f"doc_id {dict(texts.dtypes)['doc_id']}, score double"
        )


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_confirmed: int = 5000,
    max_unlabelled: int = 20_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Fit a model on ``confirmed`` toxic and ``unlabelled`` documents (``doc_id``, ``text``).

    ``unlabelled`` must be representative of the corpus, including its toxic documents, and
    ``prior`` is the fraction that is toxic. Training samples at most ``max_confirmed`` and
    ``max_unlabelled`` full texts. Spark counts their terms and selects at most ``max_terms``; only
    occurrences of those terms are collected. If either input is empty, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, not {prior}")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    prior_only_model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _logit(prior))

    def sample_examples(df: DataFrame, max_rows: int, is_confirmed: bool) -> DataFrame:
        sample = sample_training_documents(df, max_rows / max(df.count(), 1), max_rows)
        return sample.select(
            lit(is_confirmed).alias("confirmed"), sanitize_text("text")
        )

    examples = stored(
        sample_examples(confirmed, max_confirmed, True).union(
            sample_examples(unlabelled, max_unlabelled, False)
        )
    )
    label_counts = dict(examples.groupBy("confirmed").count().collect())
    if len(label_counts) < 2:
        return prior_only_model
    terms = _select_discriminative_terms(
        examples, label_counts[True], label_counts[False], prior, max_terms
    )
    if not len(terms):
        return prior_only_model

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(terms)
        for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
            packed = [
                indices.astype(np.int32).tobytes()
                for indices in finder.find(chunk["text"]).each()
            ]
            yield pa.record_batch({"confirmed": chunk["confirmed"], "terms": packed})

    feature_rows = examples.mapInArrow(
        extract_features, "confirmed boolean, terms binary"
    ).collect()
    # Sort so that the model does not depend on how the examples were partitioned.
    labels, packed = zip(
        *sorted((row.confirmed, bytes(row.terms)) for row in feature_rows)
    )
    lengths = np.array([len(buffer) // 4 for buffer in packed])
    features = RaggedArray(
        np.frombuffer(b"".join(packed), np.int32), lengths_to_offsets(lengths)
    )
    return ToxicityModel(
        terms, *minimise_pu_risk(features, np.array(labels), prior, len(terms))
    )


def minimise_pu_risk(
    features: RaggedArray,
    is_confirmed: np.ndarray,
    prior: float,
    n_features: int,
    n_steps: int = 500,
    learning_rate: float = 0.2,
    l1_strength: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias by minimising the non-negative PU risk with Adam.

    ``features`` holds the term indices of each example. The loss is the squared error of the
    predicted probability. It keeps scores calibrated and, unlike logistic loss, is bounded, so no
    single example can cancel out the risk of the others. The L1 penalty per unit of weight equals
    the loss of ``l1_strength`` misclassified unlabelled examples. Weights are constrained to be
    non-negative, so no term can lower a toxicity score.
    """
    pos_weights = prior * is_confirmed / is_confirmed.sum()
    neg_weights = ~is_confirmed / (~is_confirmed).sum() - pos_weights
    l1_penalty = l1_strength / (~is_confirmed).sum()
    row_indices = features.owners()
    # Clamp the risk separately for texts with and without terms, so neither offsets the other.
    strata = np.minimum(features.lengths, 1)
    parameters = np.append(np.zeros(n_features), _logit(prior))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for step in range(1, n_steps + 1):
        probs = _sigmoid(_sums(features, parameters) + parameters[-1])
        # Include the negative-class risk only in strata where its estimate is at least zero.
        risk_mask = (np.bincount(strata, neg_weights * probs**2) >= 0)[strata]
        errors = pos_weights * (probs - 1) + risk_mask * neg_weights * probs
        logit_grads = 2 * errors * probs * (1 - probs)
        term_grads = (
            np.bincount(features.values, logit_grads[row_indices], n_features)
            + l1_penalty
        )
        gradient = np.append(term_grads, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        grad_rms = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        parameters -= (
            learning_rate
            * (1 - step / n_steps)
            * first_moment
            / (1 - 0.9**step)
            / grad_rms
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _select_discriminative_terms(
    examples: DataFrame,
    n_confirmed: int,
    n_unlabelled: int,
    prior: float,
    max_terms: int,
) -> np.ndarray:
    """Select the terms that are significantly overrepresented in confirmed examples."""
    term_counts = (
        examples.mapInArrow(_count_terms, "term long, hits long, others long")
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("others").alias("others"))
    )
    confirmed_hits = col("hits")
    unlabelled_hits = col("others")

    def compute_partial_llr(observed: Column, sample_size: int) -> Column:
        expected = (
            (confirmed_hits + unlabelled_hits)
            * sample_size
            / (n_confirmed + n_unlabelled)
        )
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    # Require P(toxic | term), by Bayes' rule, to be at least a third of the way from prior to 1.
    is_predictive = (
        prior * confirmed_hits / n_confirmed
        >= (prior + (1 - prior) / 3) * unlabelled_hits / n_unlabelled
    )
    llr = compute_partial_llr(confirmed_hits, n_confirmed) + compute_partial_llr(
        unlabelled_hits, n_unlabelled
    )
    candidates = term_counts.filter(is_predictive & (llr >= _MIN_EVIDENCE))
    top_terms = candidates.orderBy(llr.desc(), "term").select("term").take(max_terms)
    return np.sort(np.array([row.term for row in top_terms], np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher()
    for batch in batches:
        term_chunks = [
            _extract_distinct_terms(chunk["text"], hasher)
            for chunk in split_batch(batch)
        ]
        labels = batch["confirmed"].to_numpy(zero_copy_only=False)
        is_confirmed = np.repeat(
            labels, np.concatenate([chunk.lengths for chunk in term_chunks])
        )
        terms, inverse = np.unique(
            np.concatenate([chunk.values for chunk in term_chunks]), return_inverse=True
        )
        confirmed_hits = np.bincount(inverse[is_confirmed], minlength=len(terms))
        unlabelled_hits = np.bincount(inverse[~is_confirmed], minlength=len(terms))
        yield pa.record_batch(
            {"term": terms, "hits": confirmed_hits, "others": unlabelled_hits}
        )


def _terms(texts: pa.Array, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word and stem, returning parallel arrays of text indices and hashes."""
    code_points = to_letter_code_points(texts)
    starts, ends = find_word_spans(code_points.values != 0, code_points.offsets)
    hasher.load(code_points.values)
    text_indices = [starts.owners()]
    hashes = [hasher.hashes(starts.values, ends)]
    for length in STEM_LENGTHS:
        longer_words = np.flatnonzero(ends - starts.values > length)
        text_indices.append(text_indices[0][longer_words])
        hashes.append(
            hasher.hashes(
                starts.values[longer_words], starts.values[longer_words] + length
            )
        )
    terms = np.concatenate(hashes) >> np.uint64(64 - _TERM_BITS)
    return np.concatenate(text_indices), terms.view(np.int64) & ~1


def _extract_distinct_terms(
    texts: pa.Array, hasher: SpanHasher, prefilter: np.ndarray | None = None
) -> RaggedArray:
    """Return each text's distinct terms and recurrence terms, applying ``prefilter`` if given."""
    text_indices, terms = _terms(texts, hasher)
    terms_per_text = np.bincount(text_indices, minlength=len(texts))
    selected = (
        slice(None)
        if prefilter is None
        else np.flatnonzero(prefilter[terms & _PREFILTER_MASK])
    )
    pairs = np.sort(text_indices[selected] << _TERM_BITS | terms[selected])
    run_starts = np.flatnonzero(mark_run_starts(pairs))
    pairs, counts = pairs[run_starts], np.diff(run_starts, append=len(pairs))
    is_recurring = (counts > 1) & (
        counts * _RECURRENCE_INTERVAL >= terms_per_text[pairs >> _TERM_BITS]
    )
    pairs = np.sort(np.concatenate([pairs, pairs[is_recurring] | 1]))
    lengths = np.bincount(pairs >> _TERM_BITS, minlength=len(texts))
    return RaggedArray(pairs & ((1 << _TERM_BITS) - 1), lengths_to_offsets(lengths))


def _sums(features: RaggedArray, weights: np.ndarray) -> np.ndarray:
    return np.bincount(
        features.owners(), weights[features.values], len(features.lengths)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
