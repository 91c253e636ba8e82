"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed letter n-grams. The SVM
for two related languages is trained on those two only, so it learns the features that distinguish
them rather than the ones they share.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, desc, lit

from tallyhouse.llm.arrays import to_letter_code_points, split_batch
from tallyhouse.llm.frames import sanitize_text, sample_training_documents

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3

# Sigmoid slope for margin to confidence: 0.5 at the decision boundary, 0.98 at the support vectors.
_STEEPNESS = 4.0


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier that votes with one linear SVM for each pair of ``classes``."""

    classes: tuple[str, ...]
    machines: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, indices: np.ndarray
    ) -> "Contest":
        """Train on the examples at ``indices``, fitting each SVM on its two classes only."""
        classes = tuple(sorted(set(labels[indices])))
        svm_weights = [
            fit_svm(
                features,
                indices[labels[indices] == first],
                indices[labels[indices] == second],
            )
            for first, second in combinations(classes, 2)
        ]
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, features.shape[1])
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and that class's lowest pairwise confidence.

        Ties in the vote are broken by the largest minimum margin, then by class name.
        """
        num_classes = len(self.classes)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(features), num_classes, num_classes), np.inf, np.float32)
        margins[:, first, second] = features @ self.machines.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = 0.5 + 0.5 * np.tanh(
            0.5 * _STEEPNESS * margins.min(axis=2).astype(float)
        )
        best = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.classes, object)[best],
            confidence[np.arange(len(best)), best],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus a language classifier per family. Empty without training data."""

    families: Contest | None
    languages: Mapping[str, Contest]

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``family``, ``lang_pred`` and a ``score`` from 0 to 1.

        Predictions use only ``text``, without truncation. The result is ``und`` with score 0 if the
        text is null or has no letters, or if the model had no training examples. Duplicate rows get
        identical predictions.
        """

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.concat_batches(
                    [self._predict(chunk) for chunk in split_batch(batch)]
                )

        texts = documents.select(
            "doc_id", sanitize_text("text"), _has_letter().alias("readable")
        )
        doc_id_type = dict(texts.dtypes)["doc_id"]
        schema = f"doc_id {doc_id_type}, family string, lang_pred string, score double"
        return texts.mapInArrow(predict, schema)

    def _predict(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        family = np.full(len(batch), UNDETERMINED, object)
        score = np.zeros(len(batch))
        language = family.copy()
        if self.families:
            features = extract_ngram_features(batch["text"])
            has_letter = batch["readable"].to_numpy(zero_copy_only=False)
            family[has_letter], score[has_letter] = self.families.decide(
                features[has_letter]
            )
            for name in set(family[has_letter]):
                in_family = has_letter & (family == name)
                language[in_family], confidence = self.languages[name].decide(
                    features[in_family]
                )
                score[in_family] *= confidence
        columns = {"family": family, "lang_pred": language, "score": score.round(4)}
        return pa.record_batch({"doc_id": batch["doc_id"], **columns})


def fit_language_model(
    examples: DataFrame,
    *,
    max_examples: int = 6000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on rows of ``doc_id``, ``text`` and ``lang``, ignoring nulls and ``und``.

    The SVMs are fitted on a stratified sample of at most ``max_examples`` full texts, balanced
    across languages. Each sampled text takes 16 kB of driver memory.
    """
    labeled = examples.select("doc_id", "text", "lang").filter(
        col("lang") != UNDETERMINED
    )
    counts = (
        labeled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_examples)
    )
    if not counts:
        return LanguageModel(None, {})
    fractions = [(lang, max_examples / len(counts) / count) for lang, count in counts]
    fraction = create_map(*(lit(value) for pair in fractions for value in pair))[
        col("lang")
    ]
    sample = sample_training_documents(labeled, fraction, max_examples).filter(
        _has_letter()
    )
    featurized = sample.select("lang", sanitize_text("text")).mapInArrow(
        _featurize_batches, "lang string, features binary"
    )
    # Sort so that the model does not depend on how the examples were partitioned.
    rows = sorted((row.lang, bytes(row.features)) for row in featurized.collect())
    if not rows:
        return LanguageModel(None, {})

    features = np.array([np.frombuffer(packed, np.float16) for _, packed in rows])
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    language_labels = np.array([lang for lang, _ in rows], object)
    family_labels = np.array(
        [family_by_lang.get(lang, lang) for lang in language_labels], object
    )
    family_classifier = Contest.fit(features, family_labels, np.arange(len(rows)))
    language_classifiers = {
        name: Contest.fit(
            features, language_labels, np.flatnonzero(family_labels == name)
        )
        for name in family_classifier.classes
    }
    return LanguageModel(family_classifier, language_classifiers)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed letter n-gram frequencies."""
    letters = to_letter_code_points(texts)
    row_offsets = letters.owners(_NUM_FEATURES)
    starts = letters.offsets[:-1][letters.lengths > 0]
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    hashes = np.zeros(len(row_offsets), np.uint32)
    for _ in range(_MAX_NGRAM_LENGTH):
        # Extend the n-gram ending at the previous position, resetting at text boundaries.
        hashes = np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
        hashes[starts] = 0
        hashes += letters.values + np.uint32(1)
        hashes *= np.uint32(0x9E3779B1)
        flat_indices = row_offsets + (hashes >> np.uint32(32 - _FEATURE_BITS))
        counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray,
    positive: np.ndarray,
    negative: np.ndarray,
    cost: float = 1.0,
    max_passes: int = 30,
) -> np.ndarray:
    """Fit linear SVM weights separating two sets of rows by hinge loss and dual coordinate descent.

    Class weights are balanced, so both sets count equally. Follows Hsieh et al. (2008).
    """
    rows = np.concatenate([positive, negative])
    sizes = np.array([len(positive), len(negative)])
    labels = np.repeat([1.0, -1.0], sizes).tolist()
    upper_bounds = np.repeat(cost * sizes.max() / sizes, sizes).tolist()
    duals = [0.0] * len(rows)
    weights = np.zeros(features.shape[1], np.float32)
    rng, active = np.random.default_rng(0), []
    for _ in range(max_passes):
        # Shrinking heuristic: skip examples beyond the margin until the active set converges.
        working_set = active or range(len(rows))
        active = []
        max_step = 0.0
        for i in rng.permutation(working_set).tolist():
            example = features[rows[i]].astype(np.float32)
            violation = 1 - labels[i] * float(weights @ example)
            if duals[i] or violation > 0:
                unclipped_dual = duals[i] + violation / max(
                    float(example @ example), 1e-12
                )
                step = min(max(unclipped_dual, 0), upper_bounds[i]) - duals[i]
                weights += step * labels[i] * example
                duals[i] += step
                max_step = max(max_step, abs(step))
                active.append(i)
        if max_step < 0.05:
            if len(working_set) == len(rows):
                break
            active = []
    return weights


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
        packed = [
            row.tobytes()
            for row in extract_ngram_features(chunk["text"]).astype(np.float16)
        ]
        yield pa.record_batch({"lang": chunk["lang"], "features": packed})
