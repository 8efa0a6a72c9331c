"""Tests for quality ranking and toxicity classification. All text, including the insults, is synthetic."""

import random

import pytest

from lintel.llm.quality import flag_by_quantile, fit_preferences, fit_quality
from lintel.llm.toxicity import IDENTITY_TERMS, generate_counterfactuals, fit_toxicity
from lintel.llm.training import sample_labels
from tests.llm.corpus import to_multiset, generate_words, generate_text

LABELS = "doc_id long, label int"
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (None, "no id"),
    (902, "twice"),
    (902, "twice"),
    (903, generate_text("long", 50_000)),
]


def generate_noisy_text(seed, noise_rate):
    """Generate text in which each word is uppercased and suffixed with "!!" with probability ``noise_rate``."""
    rng = random.Random(seed)
    return " ".join(
        f"{word.upper()}!!" if rng.random() < noise_rate else word
        for word in generate_words(seed, 150)
    )


def test_quality_model_learns_from_labels(documents, frame):
    junk_generators = [
        lambda n: generate_noisy_text(n, 1),
        lambda n: " | ".join(generate_words(n, 60)),
        lambda n: f"{generate_text(n, 3)} " * 40,
    ]
    rows = [
        (n, junk_generators[n % 3](n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 != 0)) for n in range(120)] + [
        (900, None),
        (None, 1),
        (5000, 0),
        (1, 1),
    ]
    docs = documents(rows + EDGE_CASE_ROWS)
    model = fit_quality(docs, frame(LABELS, labels))
    scores = model.score(docs).collect()
    assert model.poor_share == 0.25
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        (row.score >= 0.3) == (row.doc_id % 4 != 0)
        for row in scores
        if row.doc_id in range(120, 200)
    )


def test_preference_model_ranks_unseen_documents(documents, frame):
    docs = documents([(n, generate_noisy_text(n, n % 5 / 4)) for n in range(100)])
    pairs = [(n, n + 1) for n in range(80) if n % 5 < 4] + [(None, 1), (1, 5000)]
    model = fit_preferences(docs, frame("winner long, loser long", pairs))
    ranked = (
        model.score(docs.filter("doc_id >= 80"))
        .orderBy("score", ascending=False)
        .collect()
    )
    assert [row.doc_id % 5 for row in ranked] == sorted(n % 5 for n in range(20))


def test_quantile_threshold_includes_ties(frame):
    flagged = flag_by_quantile(
        frame("strength double", [(1.0,), (2.0,), (2.0,), (2.0,), (5.0,)]), 0.5
    )
    assert to_multiset(flagged.collect()) == {
        (1.0, False): 1,
        (2.0, True): 3,
        (5.0, True): 1,
    }


def test_training_sample_is_bounded_and_deterministic(frame):
    labels = [(n, n % 2) for n in range(100)]
    sample, reversed_sample = (
        to_multiset(sample_labels(frame(LABELS, rows), 10).collect())
        for rows in (labels, labels[::-1])
    )
    assert sample == reversed_sample and sample.total() == 10


def test_counterfactuals_swap_whole_words_within_identity_category():
    counterfactuals = list(
        generate_counterfactuals(
            "Many came. A Man met a girl!", [("man", "woman", "girl")]
        )
    )
    assert counterfactuals == [
        (" a man met a girl", [" a woman met a man", " a girl met a woman"])
    ]
    assert not list(generate_counterfactuals("nobody is named", IDENTITY_TERMS))


def test_counterfactual_pairing_removes_identity_bias_and_still_flags_insults(
    documents, frame
):
    # Simulate heavily biased labels: one identity term appears in every toxic document and in no other.
    insults = ["nitwit", "dunce", "oaf"]
    rows = [
        (n, f"{generate_text(n, 15)}. The muslim neighbour is a {insults[n % 3]}.")
        for n in range(60)
    ]
    rows += [
        (n, f"{generate_text(n, 15)}. The neighbour is a baker.")
        for n in range(60, 240)
    ]
    labels = frame(
        LABELS,
        [(n, int(n < 60)) for n in range(240)] + [(900, 0), (901, None), (None, 1)],
    )
    neutral_rows = [
        (1, "The muslim neighbour is a baker."),
        (2, "The hindu neighbour is a baker."),
    ]
    train = documents(rows + EDGE_CASE_ROWS)
    test = documents([*neutral_rows, (3, "You NITWITS, you oaf!"), *EDGE_CASE_ROWS])

    baseline, paired = (
        dict(fit_toxicity(train, labels, pairing=pairing).score(test).collect())
        for pairing in (0.0, 10.0)
    )
    assert baseline[1] > 0.7 > baseline[2]
    assert (
        paired[1] == pytest.approx(paired[2], abs=0.01)
        and paired[1] < 0.1
        and paired[3] > 0.7
    )
    assert paired[900] == paired[901] == min(paired.values()) and paired[903] < 0.1


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_single_class_labels_produce_constant_score(documents, frame, fit):
    docs = documents([(n, generate_text(n, 20)) for n in range(9)])
    (score,) = {
        row.score
        for row in fit(docs, frame(LABELS, [(n, 0) for n in range(8)]))
        .score(docs)
        .collect()
    }
    assert 0 < score < 0.2
