"""A log-bilinear model (Mnih and Hinton, 2007) trained by noise-contrastive estimation (NCE).

The context symbols' embeddings are linearly projected to one predicted vector. A class's logit is
the dot product of that vector and the class embedding, plus a bias and the log prior. An untrained
model therefore equals the unigram model, and training only has to learn the effect of context.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from pairpick.llm import ragged

BATCH = 1024
LEARNING_RATE = 0.1
# Noise samples per example. Each group of NOISE_SHARED_BY examples shares the same samples.
NOISE_SAMPLES = 16
NOISE_SHARED_BY = 32
# Rows multiplied at a time during scoring, sized to keep their scores in the CPU cache.
SCORED_ROWS = 128
# Scoring caches factors for the HELD_SYMBOLS most frequent symbols. Other factors are computed per
# chunk of STRETCH_ROWS rows, so their memory usage does not grow with the vocabulary.
HELD_SYMBOLS = 1 << 14
STRETCH_ROWS = 1 << 13
# Lower bound on logits relative to the maximum, which prevents underflow when multiplying factors.
LOWEST_SCORE = -80.0


@dataclass(frozen=True)
class ModelShape:
    n_symbols: int
    n_classes: int
    context: int
    dimensions: int

    def tables(self) -> list[tuple[int, int]]:
        """Return the shapes of the symbol embeddings, projection and class embeddings with bias."""
        return [
            (self.n_symbols, self.dimensions),
            (self.context * self.dimensions, self.dimensions),
            (self.n_classes, self.dimensions + 1),
        ]

    def initial_state(self, seed: int) -> np.ndarray:
        """Return the flattened initial weights, followed by one AdaGrad accumulator per row."""
        sizes = [rows * columns for rows, columns in self.tables()]
        std_devs = np.repeat(
            [0.1, 1 / math.sqrt(self.context * self.dimensions), 0.0], sizes
        )
        accumulators = np.ones(sum(rows for rows, _ in self.tables()))
        weights = np.random.default_rng(seed).normal(0, std_devs)
        return np.concatenate([weights, accumulators]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class LogBilinear:
    """A mutable copy of a model. ``prior`` is the class distribution, also used to sample noise."""

    def __init__(self, shape: ModelShape, state: np.ndarray, prior: np.ndarray):
        self.state = state.astype(np.float32)
        shapes = shape.tables()
        parts = ragged.split(
            self.state, [*map(math.prod, shapes), *(rows for rows, _ in shapes)]
        )
        self._tables = [
            part.reshape(table_shape) for part, table_shape in zip(parts, shapes)
        ]
        self._squares = parts[len(shapes) :]
        self._prior = prior

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings, and predictions with a 1 appended for bias."""
        symbol_emb, projection, class_emb = self._tables
        context_emb = symbol_emb.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), class_emb.shape[1]), np.float32)
        predicted[:, :-1] = context_emb @ projection
        return context_emb, predicted

    def _ascend(self, table_index: int, rows: np.ndarray, grads: np.ndarray) -> None:
        """Apply one AdaGrad ascent step to ``rows`` of a weight table. Row indices may repeat."""
        weights = self._tables[table_index]
        accumulators = self._squares[table_index]
        np.add.at(
            accumulators, rows, np.einsum("ij,ij->i", grads, grads) / weights.shape[1]
        )
        grads *= (LEARNING_RATE / np.sqrt(accumulators.take(rows)))[:, None]
        flat_indices = rows[:, None] * weights.shape[1] + np.arange(weights.shape[1])
        np.add.at(weights.ravel(), flat_indices.ravel(), grads.ravel())

    def _learn(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> None:
        """Apply one NCE update with ``targets`` as positive and ``noise`` as negative samples."""
        _, projection, class_emb = self._tables
        context_emb, preds = self._predict(contexts)
        grouped_preds = preds.reshape(len(noise), NOISE_SHARED_BY, -1)
        pos_emb = class_emb.take(targets, axis=0)
        neg_emb = class_emb.take(noise, axis=0)
        log_noise_ratio = math.log(NOISE_SAMPLES)
        pos_grad = _sigmoid(log_noise_ratio - np.einsum("ij,ij->i", preds, pos_emb))[
            :, None
        ]
        neg_grad = -_sigmoid(grouped_preds @ neg_emb.swapaxes(1, 2) - log_noise_ratio)

        pred_grad = (pos_grad * pos_emb + (neg_grad @ neg_emb).reshape(pos_emb.shape))[
            :, :-1
        ]
        neg_emb_grad = (neg_grad.swapaxes(1, 2) @ grouped_preds).reshape(noise.size, -1)
        context_grad = pred_grad @ projection.T.copy()
        self._ascend(0, contexts.ravel(), context_grad.reshape(contexts.size, -1))
        self._ascend(1, np.arange(len(projection)), context_emb.T @ pred_grad)
        self._ascend(
            2,
            np.append(targets, noise),
            np.concatenate([pos_grad * preds, neg_emb_grad]),
        )

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one pass over the shuffled examples, without normalizing over all classes."""
        n_groups = -(-len(targets) // NOISE_SHARED_BY)
        order = np.resize(rng.permutation(len(targets)), (n_groups, NOISE_SHARED_BY))
        samples = ragged.parent_indices(
            rng.multinomial(n_groups * NOISE_SAMPLES, self._prior)
        )
        noise = rng.permutation(samples).reshape(n_groups, NOISE_SAMPLES)
        for start in range(0, n_groups, BATCH // NOISE_SHARED_BY):
            groups = slice(start, start + BATCH // NOISE_SHARED_BY)
            batch = order[groups].ravel()
            examples = (
                array.take(batch, axis=0).astype(np.intp)
                for array in (contexts, targets)
            )
            self._learn(*examples, noise[groups])

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function mapping contexts and targets to normalized natural-log probabilities.

        A class's logit is a sum over context positions, so its exponential is a product of factors.
        One batched matrix multiplication precomputes the factors of frequent symbols for all
        positions and classes, so contexts made of those symbols need no further exponentiation.
        """
        symbol_emb, projection, class_emb = self._tables
        position_weights = projection.reshape(
            -1, projection.shape[1], projection.shape[1]
        )
        class_weights = (self._prior * np.exp(class_emb[:, -1])).astype(np.float32)

        def compute_factors(embeddings: np.ndarray) -> np.ndarray:
            logits = embeddings @ position_weights @ class_emb[:, :-1].T
            logits -= logits.max(axis=2, keepdims=True)
            return np.exp(
                np.maximum(logits, LOWEST_SCORE / len(logits), out=logits), out=logits
            )

        n_cached = min(len(symbol_emb), HELD_SYMBOLS)
        n_slots = min(len(symbol_emb), n_cached + len(position_weights) * STRETCH_ROWS)
        factors = np.empty((len(position_weights), n_slots, len(class_emb)), np.float32)
        factors[:, :n_cached] = compute_factors(symbol_emb[:n_cached])

        def score_chunk(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
            slots = contexts.astype(np.intp)
            is_uncached = contexts >= n_cached
            uncached, inverse = np.unique(slots[is_uncached], return_inverse=True)
            factors[:, n_cached : n_cached + len(uncached)] = compute_factors(
                symbol_emb[uncached]
            )
            slots[is_uncached] = n_cached + inverse
            probs = class_weights[targets].astype(np.float64)
            for start in range(0, len(targets), SCORED_ROWS):
                rows = slice(start, start + SCORED_ROWS)
                odds = factors[0].take(slots[rows, 0], axis=0)
                for position in range(1, len(factors)):
                    odds *= factors[position].take(slots[rows, position], axis=0)
                probs[rows] *= odds[np.arange(len(odds)), targets[rows]] / (
                    odds @ class_weights
                )
            return np.log(probs)

        def compute_log_probs(contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
            log_probs = np.empty(len(targets))
            for start in range(0, len(targets), STRETCH_ROWS):
                rows = slice(start, start + STRETCH_ROWS)
                log_probs[rows] = score_chunk(contexts[rows], targets[rows])
            return log_probs

        return compute_log_probs
