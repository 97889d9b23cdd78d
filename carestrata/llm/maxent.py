"""A task-local, hashed maximum-entropy model that predicts the next token's vocabulary cell.

Cells are grouped into `WIDTH` classes of `WIDTH` cells each, and the softmax is factored into one over the classes
and one over the cells of the target class (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each context
feature is hashed to one row of `WIDTH` weights, so a token accesses only a few short rows.
Each feature is computed twice: over the tokens and over their cells, which lets rare tokens share parameters.
Weights rescale the cells' prior probabilities, so all-zero weights reduce to the unigram model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from carestrata.llm.arrays import HASH_MULTIPLIER, concat_ranges

WIDTH = 16
NUM_CELLS = WIDTH * WIDTH
# Token lags for each feature: bigram, trigram, and skip-bigrams that skip one and two tokens.
FEATURES = ((1,), (1, 2), (2,), (3,))
_NUM_TABLES = 2 * len(FEATURES)

_BATCH_TOKENS = 1 << 15
# Precision of the Gaussian prior on each weight, which prevents overfitting to rare features.
_PRIOR_PRECISION = 8
_MAX_STEP, _MAX_WEIGHT = 1, 10


class Maxent:
    """`weights` has a table for each factor and feature. `visits` counts the tokens that trained each row."""

    def __init__(self, cell_shares: np.ndarray, table_bits: int):
        priors = cell_shares.reshape(WIDTH, WIDTH)
        class_priors = priors.sum(axis=1)
        self._class_shares = class_priors.astype(np.float32)
        self._cell_shares = (priors / np.maximum(class_priors, 1e-300)[:, None]).astype(
            np.float32
        )
        self._bits = table_bits
        self.weights = np.zeros((2, _NUM_TABLES, 1 << table_bits, WIDTH), np.float32)
        self.visits = np.zeros(self.weights.shape[:-1])

    def __getstate__(self) -> dict:
        """Serialize only trained rows, with weights in half precision like the updates that tasks return."""
        is_trained = self.visits > 0
        return vars(self) | {
            "used": is_trained,
            "visits": self.visits[is_trained],
            "weights": self.weights[is_trained].astype("f2"),
        }

    def __setstate__(self, state: dict) -> None:
        is_trained = state.pop("used")
        vars(self).update(
            state,
            visits=np.zeros(is_trained.shape),
            weights=np.zeros((*is_trained.shape, WIDTH), np.float32),
        )
        self.visits[is_trained], self.weights[is_trained] = (
            state["visits"],
            state["weights"],
        )

    def log_gains(
        self, offsets: np.ndarray, symbols: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return ``ln(P(cell | context) / P(cell))`` for each token.

        `offsets` marks the text boundaries. `symbols` represents each token in later contexts and must be positive.
        """
        gains = np.zeros(len(cells))
        for batch_slice, factor, feature_rows, priors, labels in self._decisions(
            offsets, symbols, cells
        ):
            logits = self._logits(factor, feature_rows)
            normalizers = np.einsum("ij,ij->i", np.exp(logits), priors)
            gains[batch_slice] += logits[np.arange(len(labels)), labels] - np.log(
                normalizers
            )
        return gains

    def learn(
        self, offsets: np.ndarray, symbols: np.ndarray, cells: np.ndarray
    ) -> None:
        """Take one gradient ascent step on the log likelihood for each batch of tokens."""
        for _, factor, feature_rows, priors, labels in self._decisions(
            offsets, symbols, cells
        ):
            errors = np.exp(self._logits(factor, feature_rows))
            errors *= priors
            errors /= -np.einsum("ij->i", errors)[:, None]
            errors[np.arange(len(labels)), labels] += 1
            for weights, visits, row_indices in zip(
                self.weights[factor], self.visits[factor], feature_rows
            ):
                batch_visits = np.bincount(row_indices, minlength=len(visits))
                visited_rows = np.flatnonzero(batch_visits)
                inverse_indices = np.cumsum(batch_visits > 0)[row_indices] - 1
                visits += batch_visits
                # Approximate Newton step, damped because all features are updated from the same errors at once.
                curvature = (
                    _PRIOR_PRECISION
                    + (
                        visits[visited_rows]
                        + (_NUM_TABLES - 1) * batch_visits[visited_rows]
                    )
                    / WIDTH
                )
                steps = _sum_by_row(inverse_indices, errors, len(visited_rows))
                steps /= curvature.astype(np.float32)[:, None]
                steps.clip(-_MAX_STEP, _MAX_STEP, out=steps)
                steps += weights.take(visited_rows, axis=0)
                weights[visited_rows] = steps.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=steps)

    def _decisions(
        self, offsets: np.ndarray, symbols: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (batch slice, factor, row indices per feature, priors, labels) for each batch and softmax factor."""
        lengths, lagged = np.diff(offsets), {}
        views = np.stack((symbols.astype(np.uint64), cells.astype(np.uint64) + 1))
        for lag in set().union(*FEATURES):
            lagged[lag] = np.roll(views, lag, axis=1)
            lagged[lag][:, concat_ranges(offsets[:-1], np.minimum(lengths, lag))] = 0
        for start in range(0, len(cells), _BATCH_TOKENS):
            batch_slice = slice(start, start + _BATCH_TOKENS)
            class_labels, cell_labels = np.divmod(cells[batch_slice], WIDTH)
            contexts = [
                [lagged[feature_lag][view, batch_slice] for feature_lag in feature]
                for view in (0, 1)
                for feature in FEATURES
            ]
            class_priors = np.broadcast_to(
                self._class_shares, (len(class_labels), WIDTH)
            )
            yield batch_slice, 0, [
                self._rows(context) for context in contexts
            ], class_priors, class_labels
            feature_rows = [
                self._rows([*context, class_labels.astype(np.uint64)])
                for context in contexts
            ]
            yield batch_slice, 1, feature_rows, self._cell_shares.take(
                class_labels, axis=0
            ), cell_labels

    def _rows(self, components: list[np.ndarray]) -> np.ndarray:
        hashes = 0
        for component in components:
            hashes = (hashes + component) * HASH_MULTIPLIER
        return (hashes >> 64 - self._bits).view(np.int64)

    def _logits(self, factor: int, feature_rows: list[np.ndarray]) -> np.ndarray:
        logits = self.weights[factor, 0].take(feature_rows[0], axis=0)
        for weights, row_indices in zip(self.weights[factor, 1:], feature_rows[1:]):
            logits += weights.take(row_indices, axis=0)
        return logits


def _sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add the rows of `values` at `row_indices`. Adding flat float pairs is 10x faster than adding rows."""
    pairs_per_row = WIDTH // 2
    sums = np.zeros(num_rows * pairs_per_row, np.complex64)
    np.add.at(
        sums,
        (row_indices[:, None] * pairs_per_row + np.arange(pairs_per_row)).ravel(),
        values.view(np.complex64).ravel(),
    )
    return sums.view(np.float32).reshape(num_rows, WIDTH)
