import random

import numpy as np
import pytest

from tallyhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tallyhouse.llm.toxicity import fit_toxicity_model, minimise_pu_risk
from tests.builders import rows
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_text, table

# Synthetic insults used as toxic terms.
STEMS = ("grumb", "zork", "plonk")
ENDINGS = ("", "s", "ish", "head")


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 50).split()
    for index in rng.sample(range(50), 2):
        words[index] = rng.choice(STEMS) + rng.choice(ENDINGS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus that is 20% toxic, with only half of the toxic texts labelled."""
    toxic = [generate_toxic_text(seed) for seed in range(200)]
    corpus = toxic + [generate_text(seed, 50) for seed in range(200, 1000)] + [None, ""]
    return fit_toxicity_model(
        documents(spark, toxic[:100]), documents(spark, corpus), 0.2
    )


def test_separates_unseen_toxic_and_non_toxic_texts(spark, model):
    texts = [generate_toxic_text(f"new{seed}") for seed in range(50)]
    texts += [f"{generate_text('long', 30_000)} ZORKLING, grumbs!"]
    texts += [generate_text(f"new{seed}", 50) for seed in range(50)] + [
        generate_text("long", 30_000)
    ]

    scores = [score for _, score in rows(model.score(documents(spark, texts)))]

    assert min(scores[:51]) > 0.7 and max(scores[51:]) < 0.3


def test_edge_case_rows_score_as_non_toxic(spark, model):
    records = [(1, None), (2, ""), (3, "?"), (3, "?"), (None, "harmless")]
    scores = rows(model.score(table(spark, DOCUMENT_SCHEMA, records)), "score")
    assert scores == [scores[0]] * 5 and 0 < scores[0] < 0.1
    assert model.score(documents(spark, [])).isEmpty()


def test_scores_fall_back_to_prior_without_labelled_positives(spark):
    docs_df = documents(spark, [generate_toxic_text(1), None])
    untrained_model = fit_toxicity_model(documents(spark, []), docs_df, 0.1)
    assert rows(untrained_model.score(docs_df), "score") == pytest.approx([0.1, 0.1])
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_model(docs_df, docs_df, 1.5)


@pytest.mark.parametrize(("prior", "expected"), [(0.1, 0.25), (0.3, 0.75)])
def test_class_prior_calibrates_probabilities(prior, expected):
    # The term appears in all labelled positives and in 40% of the unlabelled texts.
    has_term = np.repeat([1, 1, 0], [500, 4000, 6000])
    features = RaggedArray(np.zeros(has_term.sum(), int), lengths_to_offsets(has_term))

    (weight,), bias = minimise_pu_risk(
        features, np.arange(len(has_term)) < 500, prior, 1
    )

    assert 1 / (1 + np.exp(-weight - bias)) == pytest.approx(expected, abs=0.02)
