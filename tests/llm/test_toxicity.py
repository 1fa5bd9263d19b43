import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelftrace.llm import toxicity
from shelftrace.llm.arrays import lengths_to_offsets
from shelftrace.llm.factorization import TrainingConfig, FactorizationMachine, Features
from shelftrace.llm.toxicity import (
    Training,
    drop_toxic,
    hash_terms,
    score_documents,
    train,
)
from tests.llm.support import documents, make_edge_case_rows, prose, text
from tests.support import assert_same_rows, make_df

# Fictional insults and groups for testing. Each insult is toxic only when paired with one specific group.
INSULTS = ["grubbish", "snarfy"]
GROUPS = ["zorbs", "quillans"]


def labels(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def sample(count: int, seed: int) -> tuple[list[str], list[int]]:
    rng, texts, targets = random.Random(seed), [], []
    for i in range(count):
        insult, group = rng.randrange(2), rng.randrange(2)
        phrase = f"{INSULTS[insult]} {GROUPS[group]}" if i % 2 else ""
        texts.append(f"{text(seed + i, 10)} {phrase}")
        targets.append(int(bool(phrase) and insult == group))
    return texts, targets


@pytest.fixture(scope="module")
def examples(spark):
    texts, targets = sample(600, 0)
    label_rows = [
        *enumerate(targets),
        (9000, None),
        (None, 1),
        (9002, 0),
        (9002, 0),
        (77_777, 1),
    ]
    return documents(spark, [*enumerate(texts), *make_edge_case_rows()]), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(examples):
    return train(*examples)


EXAMPLES = [[0, 2, 5], [], [1], [0, 1, 2, 3, 4, 5], [3, 4]]
FEATURES = Features(
    np.concatenate(EXAMPLES).astype(int), lengths_to_offsets(list(map(len, EXAMPLES)))
)


def make_random_fm() -> FactorizationMachine:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6, 3)) * np.c_[[1, 1, 0, 1, 1, 1]]
    return FactorizationMachine(0.3, rng.normal(size=6), vectors)


def test_fm_scores_match_explicit_pairwise_sum():
    fm, logits = make_random_fm(), []
    for feature_indices in EXAMPLES:
        interactions = sum(
            x @ y for x, y in combinations(fm.vectors[feature_indices], 2)
        )
        logits.append(fm.bias + fm.weights[feature_indices].sum() + interactions)
    assert fm.probabilities(FEATURES) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


@pytest.mark.parametrize("name", ["bias", "weights", "vectors"])
def test_gradients_match_finite_differences(name):
    fm = make_random_fm()
    targets = np.array([1, 0, 0, 0, 1])

    def compute_loss(delta) -> float:
        perturbed_fm = replace(fm, **{name: getattr(fm, name) + delta})
        return -np.log(np.abs(1 - targets - perturbed_fm.probabilities(FEATURES))).sum()

    analytic_grad = np.asarray(getattr(fm.gradients(FEATURES, targets), name))
    deltas = 1e-6 * np.eye(analytic_grad.size).reshape(-1, *analytic_grad.shape)
    numeric_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6 for delta in deltas
    ]
    assert analytic_grad.ravel() == pytest.approx(numeric_grad, abs=1e-6)


def test_each_term_is_hashed_to_a_feature_index():
    words = prose(1, 5000)
    terms = {word[:prefix_length] for word in words for prefix_length in range(3, 9)}
    features = hash_terms(pa.array(["", " ".join(words), "So so, SO!"]))
    assert np.diff(features.offsets) == pytest.approx([0, len(terms), 4], rel=1e-3)


def test_learns_labels_that_depend_only_on_pairwise_interactions(spark):
    """Each insult and each group appears equally often in toxic and non-toxic texts."""
    texts = [
        f"{INSULTS[i % 2]} {text(i, 60)} {GROUPS[i // 2 % 2]}" for i in range(1000)
    ]
    targets = [int(i % 2 == i // 2 % 2) for i in range(1000)]
    fitted_model = train(
        documents(spark, enumerate(texts)), labels(spark, enumerate(targets[:600]))
    )
    assert ((fitted_model.scores(pa.array(texts[600:])) >= 0.5) == targets[600:]).all()


@pytest.mark.parametrize("bound", [{"max_examples": 100}, {"max_sample_bytes": 8000}])
def test_sampling_respects_limits_without_truncating_texts(examples, bound):
    sampled_df = toxicity._sample_examples(*examples, Training(**bound)).select(
        "doc_id", "text"
    )
    assert 70 <= sampled_df.count() <= 125
    assert sampled_df.subtract(
        examples[0].select("doc_id", "text").fillna("")
    ).isEmpty()


def test_learns_interactions_that_a_linear_model_misses(examples, model):
    texts, targets = sample(400, 5000)

    def compute_accuracy(fitted_model):
        return np.mean((fitted_model.scores(pa.array(texts)) >= 0.5) == targets)

    assert compute_accuracy(model) == 1
    assert (
        compute_accuracy(train(*examples, Training(descent=TrainingConfig(factors=0))))
        < 0.9
    )


def test_scores_full_text_and_drops_only_toxic_documents(spark, model):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, f"{text(1, 50_000)} Grubbishly, ZORBS!")]
    )
    scores = score_documents(docs, model).select("doc_id", "text", "score").collect()
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 1)
        for doc_id, _, score in scores
    )
    assert len({score for _, content, score in scores if not content}) == 1
    assert_same_rows(drop_toxic(docs, model), documents(spark, make_edge_case_rows()))
    assert score_documents(docs.limit(0), model).collect() == []


def test_model_is_independent_of_partitioning(examples, model):
    docs, labels_df = examples
    retrained_model = train(docs.repartition(5), labels_df.repartition(2))
    assert (retrained_model.machine.vectors == model.machine.vectors).all()


@pytest.mark.parametrize("marked", [[], [(9000, 0), (9003, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, marked):
    docs = documents(spark, make_edge_case_rows())
    assert drop_toxic(docs, train(docs, labels(spark, marked))).count() == docs.count()
