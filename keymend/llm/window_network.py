"""A small neural network that predicts a masked symbol from its left and right context.

The concatenated context embeddings feed one hidden layer. The output is a two-level hierarchical softmax that
predicts the symbol's group and then the symbol within that group, at a fraction of the cost of a full softmax.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

_MAX_LOGIT = 40.0


class _Layers(NamedTuple):
    """Per-layer views into a flat parameter vector. The last row of each weight matrix is its bias."""

    embeddings: np.ndarray
    hidden: np.ndarray
    groups: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """The network dimensions. Symbol ``s`` is member ``s // n_groups`` of group ``s % n_groups``."""

    reach: int = 2
    embedding_size: int = 8
    hidden_size: int = 31
    n_groups: int = 64
    group_size: int = 64

    @property
    def n_symbols(self) -> int:
        """The vocabulary size, also used as the padding id for positions outside the text."""
        return self.n_groups * self.group_size

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_symbols + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size + 1, self.hidden_size),
            (self.hidden_size + 1, self.n_groups),
            (self.n_groups, self.hidden_size + 1, self.group_size),
        ]

    def layers(self, vector: np.ndarray) -> _Layers:
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self._shapes])[:-1]
        )
        return _Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial_parameters(self, symbol_counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialize the embeddings and hidden weights randomly, and the output layers to the unigram distribution."""
        parameters = np.zeros(sum(prod(shape) for shape in self._shapes), np.float32)
        layers = self.layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:-1] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden[:-1].shape
        )
        counts = (symbol_counts + 1).reshape(self.group_size, self.n_groups).T
        layers.groups[-1] = np.log(counts.sum(axis=1) / counts.sum())
        layers.members[:, -1] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return parameters


class Prediction:
    """A forward pass over one batch. ``contexts`` holds one row of context symbols for each of the ``targets``."""

    def __init__(
        self,
        architecture: Architecture,
        parameters: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
    ):
        self._architecture = architecture
        self._parameters = parameters
        layers = architecture.layers(parameters)
        # Sort rows by group so that each group's output layer applies to one contiguous slice.
        groups = (targets % architecture.n_groups).astype(
            np.min_scalar_type(architecture.n_groups)
        )
        self._order = np.argsort(groups, kind="stable")
        self._members, self._groups = np.divmod(
            targets[self._order], architecture.n_groups
        )
        offsets = np.searchsorted(self._groups, np.arange(architecture.n_groups + 1))
        self._slices = [slice(start, end) for start, end in pairwise(offsets.tolist())]

        self._contexts = contexts.take(self._order, axis=0)
        self._inputs = layers.embeddings.take(self._contexts, axis=0).reshape(
            len(targets), -1
        )
        self._hidden = np.ones(
            (len(targets), architecture.hidden_size + 1), parameters.dtype
        )
        self._hidden[:, :-1] = np.tanh(
            self._inputs @ layers.hidden[:-1] + layers.hidden[-1]
        )
        member_logits = np.empty(
            (len(targets), architecture.group_size), parameters.dtype
        )
        for weights, group_slice in zip(layers.members, self._slices):
            np.matmul(
                self._hidden[group_slice], weights, out=member_logits[group_slice]
            )
        self._group_odds = _softmax(self._hidden @ layers.groups)
        self._member_odds = _softmax(member_logits)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural logarithm of each target's probability."""
        rows = np.arange(len(self._order))
        group_probs = self._group_odds[rows, self._groups]
        member_probs = self._member_odds[rows, self._members]
        log_probs = np.empty(len(rows))
        log_probs[self._order] = np.log(group_probs) + np.log(member_probs)
        return log_probs

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to the parameters."""
        gradient = np.empty_like(self._parameters)
        layers = self._architecture.layers(self._parameters)
        grads = self._architecture.layers(gradient)
        rows = np.arange(len(self._order))
        group_errors = self._group_odds.copy()
        member_errors = self._member_odds.copy()
        group_errors[rows, self._groups] -= 1
        member_errors[rows, self._members] -= 1

        grads.groups[:] = self._hidden.T @ group_errors
        hidden_errors = group_errors @ layers.groups.T
        for weights, grad, group_slice in zip(
            layers.members, grads.members, self._slices
        ):
            np.matmul(self._hidden[group_slice].T, member_errors[group_slice], out=grad)
            hidden_errors[group_slice] += member_errors[group_slice] @ weights.T
        hidden_errors = (hidden_errors * (1 - self._hidden**2))[:, :-1]
        grads.hidden[:-1] = self._inputs.T @ hidden_errors
        grads.hidden[-1] = np.ones(len(rows), gradient.dtype) @ hidden_errors

        input_errors = (hidden_errors @ layers.hidden[:-1].T).reshape(
            self._contexts.size, -1
        )
        symbols = self._contexts.ravel().astype(np.intp)
        for grad, errors in zip(grads.embeddings.T, input_errors.T):
            grad[:] = np.bincount(symbols, errors, len(grad))
        return gradient / len(rows)


def _softmax(logits: np.ndarray) -> np.ndarray:
    probs = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
    probs *= (1 / (probs @ np.ones(probs.shape[1], probs.dtype)))[:, None]
    return probs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates a copy of the parameters."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self.parameters = parameters.copy()
        self._learning_rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._n_steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._n_steps += 1
        # Add an epsilon so the moment estimates of unused weights don't decay into subnormal floats, which are slow.
        gradient = gradient + 1e-12
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        step_size = (
            self._learning_rate
            * (1 - 0.999**self._n_steps) ** 0.5
            / (1 - 0.9**self._n_steps)
        )
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)
