"""NumPy implementation of a log-bilinear language model over token IDs, run within a single task."""

import math
from dataclasses import dataclass

import numpy as np

# Mini-batch size, in token positions. Each small group of positions shares its noise samples, so
# their scores can be computed in one matrix multiplication.
_POSITIONS_PER_STEP = 4096
_POSITIONS_PER_GROUP = 32
_NOISE_SAMPLES = 8
_LEARNING_RATE = 0.2
# Precision of the Gaussian prior on every parameter (L2 regularisation). Only matters for small corpora.
_PRIOR = 4.0
_TOTALS_ROWS = 256


@dataclass(frozen=True)
class Windows:
    """Each token with its two-token context. Token 0 marks the end of a text and pads its start."""

    units: np.ndarray
    before: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, offsets: np.ndarray) -> "Windows":
        padded = np.concatenate([[0, 0], token_ids])
        prev_ids = padded[1:-1]
        return cls(
            padded[2:],
            np.column_stack([np.where(prev_ids, padded[:-2], 0), prev_ids]),
            offsets,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    width = matrix.shape[1]
    flat_indices = (row_indices.reshape(-1, 1) * width + np.arange(width)).ravel()
    np.add.at(matrix.reshape(-1), flat_indices, values.ravel())


@dataclass(frozen=True)
class LogBilinear:
    """Model P(token | context) as proportional to ``noise[token] * exp(prediction . embedding)``.

    ``state[0]`` holds the parameters and ``state[1]`` AdaGrad's sums of squared gradients. The last
    element of a predicted vector is always 1, so the last element of a target embedding is its bias.
    """

    frequencies: np.ndarray
    state: np.ndarray

    @property
    def noise(self) -> np.ndarray:
        return self.frequencies / self.frequencies.sum()

    @classmethod
    def untrained(cls, frequencies: np.ndarray, dimensions: int) -> "LogBilinear":
        state = np.ones(
            (2, 2 * len(frequencies) + 2 * dimensions, dimensions), np.float32
        )
        model = cls(frequencies, state)
        context_emb, target_emb, position_weights = model._parts(state[0])
        context_emb[:] = np.random.default_rng(0).normal(0, 0.1, context_emb.shape)
        target_emb[:] = 0
        position_weights[:] = np.vstack([np.eye(dimensions) / 2, np.eye(dimensions)])
        return model

    def copy(self) -> "LogBilinear":
        # An unpickled array has its own dtype instance, which makes ufunc.at ten times slower.
        return LogBilinear(self.frequencies, self.state.astype(np.float32))

    def _parts(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Split into views: context embeddings, target embeddings and the two stacked position matrices."""
        return np.split(matrix, [len(self.frequencies), 2 * len(self.frequencies)])

    def _predict(self, context_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_emb, _, position_weights = self._parts(self.state[0])
        inputs = context_emb.take(context_ids, axis=0).reshape(
            len(context_ids), len(position_weights)
        )
        predicted = inputs @ position_weights
        predicted[:, -1] = 1
        return inputs, predicted

    def gradient(
        self, target_ids: np.ndarray, context_ids: np.ndarray, noise_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive loss. ``noise_ids`` has one row per group."""
        _, target_emb, position_weights = self._parts(self.state[0])
        inputs, predicted = self._predict(context_ids)
        log_noise_ratio = math.log(noise_ids.shape[1])
        positive_emb = target_emb.take(target_ids, axis=0)
        negative_emb = target_emb.take(noise_ids, axis=0)
        # Zero-pad the last group to full size. The padding does not affect any gradient.
        grouped = np.pad(
            predicted, ((0, -len(target_ids) % _POSITIONS_PER_GROUP), (0, 0))
        )
        grouped = grouped.reshape(len(noise_ids), _POSITIONS_PER_GROUP, -1)
        positive_error = (
            _sigmoid(np.einsum("ij,ij->i", predicted, positive_emb) - log_noise_ratio)[
                :, None
            ]
            - 1
        )
        negative_error = _sigmoid(grouped @ negative_emb.mT - log_noise_ratio)
        predicted_grad = (
            positive_error * positive_emb
            + (negative_error @ negative_emb).reshape(-1, positive_emb.shape[1])[
                : len(target_ids)
            ]
        )
        predicted_grad[:, -1] = 0
        gradient = np.zeros_like(self.state[0])
        context_grad, target_grad, position_grad = self._parts(gradient)
        _scatter_add_rows(
            context_grad, context_ids, predicted_grad @ position_weights.T
        )
        _scatter_add_rows(target_grad, target_ids, positive_error * predicted)
        _scatter_add_rows(target_grad, noise_ids, negative_error.mT @ grouped)
        position_grad[:] = inputs.T @ predicted_grad
        return gradient

    def learn(self, windows: Windows, rng: np.random.Generator) -> None:
        """Train in place for one shuffled epoch using noise-contrastive estimation."""
        parameters, squared_grad_sum = self.state
        l2_penalty = np.float32(_PRIOR / self.frequencies.sum())
        order = rng.permutation(len(windows.units))
        for batch in np.split(
            order, range(_POSITIONS_PER_STEP, len(order), _POSITIONS_PER_STEP)
        ):
            noise_shape = math.ceil(len(batch) / _POSITIONS_PER_GROUP), _NOISE_SAMPLES
            noise_ids = rng.choice(len(self.frequencies), noise_shape, p=self.noise)
            gradient = self.gradient(
                windows.units[batch], windows.before.take(batch, 0), noise_ids
            )
            gradient += len(batch) * l2_penalty * parameters
            squared_grad_sum += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    def log_totals(self) -> np.ndarray:
        """Compute the log normalising constant for every pair of context tokens.

        A token's unnormalised probability factorises by context position, so summing over the
        vocabulary is a single matrix multiplication, computed here in blocks of rows.
        """
        context_emb, target_emb, position_weights = self._parts(self.state[0])
        lag2_scores, lag1_scores = (
            context_emb @ matrix[:, :-1] @ target_emb[:, :-1].T
            for matrix in np.split(position_weights, 2)
        )
        lag1_scores += target_emb[:, -1] + np.log(self.noise)
        lag2_max = lag2_scores.max(1, keepdims=True)
        lag1_max = lag1_scores.max(1, keepdims=True)
        normalisers = np.exp(lag2_scores - lag2_max)
        lag1_scores = np.exp(lag1_scores - lag1_max).T
        for block in np.split(
            normalisers, range(_TOTALS_ROWS, len(normalisers), _TOTALS_ROWS)
        ):
            block[:] = np.log(block @ lag1_scores)
        return normalisers + lag2_max + lag1_max.T

    def log_probabilities(
        self, windows: Windows, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of the normalised probability of each token given its context."""
        _, target_emb, _ = self._parts(self.state[0])
        log_probs = (
            np.log(self.noise)[windows.units] - log_normalisers[*windows.before.T]
        )
        for start in range(0, len(log_probs), _POSITIONS_PER_STEP):
            batch = slice(start, start + _POSITIONS_PER_STEP)
            _, predicted = self._predict(windows.before[batch])
            log_probs[batch] += np.einsum(
                "ij,ij->i", predicted, target_emb[windows.units[batch]]
            )
        return log_probs
