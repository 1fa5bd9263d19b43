"""A factorization machine over a fixed space of hashed features, trained with sparse updates.

Each feature has a linear weight and a latent vector. Every pair of features in an example
contributes the dot product of their vectors. See Rendle, "Factorization Machines" (2010).

Each step reads and updates only the parameters used by its mini-batch. Training uses
Follow-the-Regularized-Leader (FTRL), as in McMahan et al., "Ad Click Prediction: a View from the
Trenches" (2013), so a weight or vector is nonzero only while its accumulated gradient exceeds a
noise threshold. There is no upfront feature selection, and a feature that is uninformative on its
own can still learn a latent vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelftrace.llm.arrays import changes, lengths_to_offsets, concat_ranges

# Number of features and examples used to initialize latent vectors from pairwise interactions.
_GUESS_FEATURES, _GUESS_EXAMPLES = 2048, 8192

# In standard deviations; rarely reached by chance across that many feature pairs.
_INIT_SIGNIFICANCE_THRESHOLD = 5.5

_EXAMPLES_PER_STEP = 2**9
_ROWS_PER_STEP = 2**16
_SLOTS_PER_STEP = 2**21


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Training runs for at least ``min_steps`` steps and ``min_epochs`` epochs.

    The per-epoch gradient is soft-thresholded by a penalty plus ``noise`` standard deviations.
    Each step drops a ``dropout`` fraction of the features, so that features that only occur
    together in the training data also become predictive on their own.
    """

    factors: int = 8
    batch_size: int = 64
    min_steps: int = 150
    min_epochs: int = 2
    weight_rate: float = 2.0
    vector_rate: float = 0.03
    weight_penalty: float = 0.3
    vector_penalty: float = 0.3
    noise: float = 0.7
    dropout: float = 0.3
    seed: int = 0


class Features(NamedTuple):
    """Sparse binary features in CSR layout: each example's distinct hash ``slots``, in order."""

    slots: np.ndarray
    offsets: np.ndarray

    @property
    def examples(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "Features":
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Features(
            self.slots[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def only(self, mask: np.ndarray) -> "Features":
        return Features(self.slots[mask], lengths_to_offsets(mask)[self.offsets])

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.examples), np.diff(self.offsets))


def _sum_by_group(
    groups: np.ndarray, n_groups: int, table: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum the selected ``rows`` of ``table`` by group."""
    sums = np.zeros((n_groups, table.shape[1]))
    for column, values in enumerate(table.T):
        sums[:, column] = np.bincount(groups, values[rows], n_groups)
    return sums


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _vector_sums(self, features: Features) -> np.ndarray:
        active = np.flatnonzero(self.vectors.any(axis=1)[features.slots])
        rows = features.rows()[active]
        slots = features.slots[active]
        return _sum_by_group(rows, features.examples, self.vectors, slots)

    def probabilities(self, features: Features) -> np.ndarray:
        # Compute pairwise interactions in linear time as (square of sum - sum of squares) / 2.
        adjusted_weights = self.weights - np.square(self.vectors).sum(axis=1) / 2
        linear_terms = np.bincount(
            features.rows(), adjusted_weights[features.slots], features.examples
        )
        margins = (
            self.bias
            + linear_terms
            + np.square(self._vector_sums(features)).sum(axis=1) / 2
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def gradients(
        self, features: Features, labels: np.ndarray
    ) -> "FactorizationMachine":
        """Return the gradients of the summed logistic loss, in the same structure as the model."""
        errors = (self.probabilities(features) - labels)[:, None]
        per_example = np.hstack([errors, errors * self._vector_sums(features)])
        sums = _sum_by_group(
            features.slots, len(self.weights), per_example, features.rows()
        )
        vector_grads = sums[:, 1:] - sums[:, :1] * self.vectors
        return FactorizationMachine(errors.sum(), sums[:, 0], vector_grads)


class _FtrlOptimizer:
    """FTRL state for a table of parameter vectors, each derived from its accumulated gradients."""

    def __init__(
        self, shape: tuple[int, int], rate: float, penalty: float = 0, noise: float = 0
    ):
        self.rate = rate
        self.penalty = penalty
        self.noise = noise
        self.sums = np.zeros(shape, np.float32)
        self.squares = np.zeros((shape[0], 1), np.float32)

    def start_at(self, rows: np.ndarray, values: np.ndarray) -> None:
        self.sums[rows] -= values / self.rate

    def values(self, rows: np.ndarray, epochs: float) -> np.ndarray:
        sums = self.sums[rows]
        grad_scale = np.sqrt(self.squares[rows])
        threshold = self.penalty * epochs + self.noise * math.sqrt(epochs) * grad_scale
        norm = np.sqrt(np.square(sums).sum(axis=1, keepdims=True)) + 1e-12
        return -sums * (
            np.maximum(1 - threshold / norm, 0) * self.rate / (1 + grad_scale)
        )

    def learn(
        self, rows: np.ndarray, values: np.ndarray, gradients: np.ndarray
    ) -> None:
        old_squares = self.squares[rows]
        self.squares[rows] = new_squares = old_squares + np.square(gradients).sum(
            axis=1, keepdims=True
        )
        self.sums[rows] += (
            gradients
            - (np.sqrt(new_squares) - np.sqrt(old_squares)) / self.rate * values
        )


def _iter_batch_indices(
    count: int, batch_size: int = _ROWS_PER_STEP
) -> Iterator[np.ndarray]:
    return (
        np.arange(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def _unique_slots(slots: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``slots`` in chunks to avoid copying the whole array."""
    seen = slots[:0]
    for start in range(0, len(slots), _SLOTS_PER_STEP):
        seen = np.sort(np.append(seen, slots[start : start + _SLOTS_PER_STEP]))
        seen = seen[changes(seen)]
    return seen


def _find_most_frequent_slots(
    features: Features, examples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent slots and an example-by-slot indicator matrix.

    Frequencies are estimated from a prefix of ``examples``.
    """
    slots, counts = np.unique(
        features.take(examples[:_GUESS_FEATURES]).slots, return_counts=True
    )
    slots = np.sort(slots[np.argsort(-counts, kind="stable")[:_GUESS_FEATURES]])
    indicators = np.zeros((len(examples), len(slots)), bool)
    for rows in _iter_batch_indices(len(examples), _EXAMPLES_PER_STEP):
        batch = features.take(examples[rows])
        columns = np.searchsorted(slots, batch.slots)
        is_frequent = np.append(slots, -1)[columns] == batch.slots
        indicators[rows[batch.rows()[is_frequent]], columns[is_frequent]] = True
    return slots, indicators


def _initialize_factors(
    indicators: np.ndarray, labels: np.ndarray, n_factors: int
) -> np.ndarray:
    """Initialize a latent vector per column from pairs significantly correlated with the label.

    With random initialization alone, gradient descent rarely finds an interaction among the
    hundreds of terms in a text.
    """
    means = indicators.mean(axis=0, dtype=np.float32)
    errors = np.float32(labels - labels.mean())
    sums, squares = np.zeros((2, len(means), len(means)), np.float32)
    for rows in _iter_batch_indices(len(labels), _EXAMPLES_PER_STEP):
        centered = indicators[rows] - means
        weighted = centered * errors[rows, None]
        sums += centered.T @ weighted
        squares += np.square(centered).T @ np.square(weighted)
    squares *= _INIT_SIGNIFICANCE_THRESHOLD**2
    sums[np.square(sums) <= squares] = 0
    np.fill_diagonal(sums, 0)

    interacting = np.flatnonzero(sums.any(axis=1))
    vectors = np.zeros((len(means), n_factors))
    eigenvalues, eigenvectors = np.linalg.eigh(sums[np.ix_(interacting, interacting)])
    leading = np.flatnonzero(eigenvalues > 0)[::-1][:n_factors]
    scales = np.sqrt(eigenvalues[leading] / eigenvalues.max(initial=0))
    vectors[interacting, : len(leading)] = eigenvectors[:, leading] * scales
    return vectors


def fit_factorization_machine(
    features: Features, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> tuple[np.ndarray, FactorizationMachine]:
    """Fit a model and return the slots with nonzero parameters and a model with a row for each.

    Only observed slots use memory, so the hash space can be large enough to avoid collisions.
    """
    n_examples = len(labels)
    rng = np.random.default_rng(config.seed)
    bias_row = np.zeros(1, int)
    observed_slots = _unique_slots(features.slots)
    bias = _FtrlOptimizer((1, 1), config.weight_rate)
    weights = _FtrlOptimizer(
        (len(observed_slots), 1),
        config.weight_rate,
        config.weight_penalty,
        config.noise,
    )
    shape = len(observed_slots), config.factors
    vectors = _FtrlOptimizer(
        shape, config.vector_rate, config.vector_penalty, config.noise
    )

    def build_model(rows: np.ndarray, epochs: float) -> FactorizationMachine:
        params = weights.values(rows, epochs)[:, 0], vectors.values(rows, epochs)
        return FactorizationMachine(bias.values(bias_row, epochs).item(), *params)

    bias.start_at(
        bias_row, np.log((labels.sum() + 0.5) / (n_examples - labels.sum() + 1))
    )
    if not len(observed_slots):
        return observed_slots, build_model(observed_slots, 0)
    sample = rng.permutation(n_examples)[:_GUESS_EXAMPLES]
    frequent_slots, indicators = _find_most_frequent_slots(features, sample)
    initial_vectors = _initialize_factors(indicators, labels[sample], config.factors)
    vectors.start_at(np.searchsorted(observed_slots, frequent_slots), initial_vectors)
    init_std = 0.1 * math.sqrt(n_examples / len(features.slots))
    for rows in _iter_batch_indices(len(observed_slots)):
        vectors.start_at(rows, rng.normal(0, init_std, (len(rows), config.factors)))

    n_batches = math.ceil(n_examples / config.batch_size)
    epochs = max(config.min_epochs, math.ceil(config.min_steps / n_batches))
    for epoch in range(epochs):
        for step, batch_indices in enumerate(
            np.array_split(rng.permutation(n_examples), n_batches)
        ):
            batch = features.take(batch_indices)
            batch = batch.only(rng.random(len(batch.slots)) >= config.dropout)
            slots, local_slots = np.unique(batch.slots, return_inverse=True)
            rows = np.searchsorted(observed_slots, slots)
            model = build_model(rows, epoch + step / n_batches)
            gradients = model.gradients(
                batch._replace(slots=local_slots), labels[batch_indices]
            )
            bias.learn(bias_row, model.bias, np.full((1, 1), gradients.bias))
            weights.learn(rows, model.weights[:, None], gradients.weights[:, None])
            vectors.learn(rows, model.vectors, gradients.vectors)

    chunks = (
        (rows, build_model(rows, epochs))
        for rows in _iter_batch_indices(len(observed_slots))
    )
    active = np.concatenate(
        [rows[(chunk.weights != 0) | chunk.vectors.any(1)] for rows, chunk in chunks]
    )
    return observed_slots[active], build_model(active, epochs)
