"""A small neural network that predicts a masked token from its left and right context."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from tidemark.llm.learning import softmax

# Probability floor. Smaller values would become subnormal when multiplied, which slows down arithmetic.
_EPSILON = 1e-12


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions.

    Attributes:
        radius: number of context tokens on each side.
        embedded_tokens: number of most frequent tokens with a dedicated embedding. The rest share one per group.
        token_classes: number of most frequent tokens with a dedicated class. The rest share one per group.
        class_members: number of outputs within each shared class.
    """

    radius: int = 2
    embedded_tokens: int = 4096
    token_classes: int = 32
    class_members: int = 64
    embedding: int = 8
    hidden: int = 32


class Examples(NamedTuple):
    """A batch of masked tokens: context embedding indices, target classes, and member indices within shared classes."""

    windows: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    def take(self, indices: np.ndarray) -> Examples:
        """Return the examples at the given indices."""
        return Examples(*[values.take(indices, axis=0) for values in self])


class WindowNetwork:
    """Concatenated context embeddings, one ReLU layer, and a two-level hierarchical softmax (Goodman, 2001).

    The masked token is not an input, so one forward pass scores every token of a text as if only it were masked. The
    first ``groups`` embeddings and classes are shared, and the last embedding pads positions outside the text.
    All weights are views of ``flat``.
    """

    def __init__(
        self, config: NetworkConfig, groups: int, flat: np.ndarray | None = None
    ) -> None:
        shapes = [
            (groups + config.embedded_tokens + 1, config.embedding),
            (config.hidden, 2 * config.radius * config.embedding),
            (config.hidden, 1),
            (groups + config.token_classes, config.hidden + 1),
            (groups, config.class_members, config.hidden + 1),
        ]
        offsets = np.cumsum([prod(shape) for shape in shapes])
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        self._slopes = np.zeros_like(self.flat)
        weights, self._slope_parts = (
            [
                part.reshape(shape)
                for part, shape in zip(np.split(buffer, offsets[:-1]), shapes)
            ]
            for buffer in (self.flat, self._slopes)
        )
        (
            self._embeddings,
            self._inner,
            self._inner_bias,
            self._to_classes,
            self._to_members,
        ) = weights

    def initialise(self, counts: np.ndarray) -> None:
        """Initialise as a unigram model that predicts each class and member by its relative frequency in ``counts``."""
        rng = np.random.default_rng(0)
        totals = counts.sum(axis=1)
        groups = len(self._to_members)
        self._embeddings[:] = rng.normal(0, 0.3, self._embeddings.shape)
        self._inner[:] = rng.normal(
            0, (2 / self._inner.shape[1]) ** 0.5, self._inner.shape
        )
        self._to_classes[:, -1] = np.log(totals / totals.sum() + _EPSILON)
        self._to_members[:, :, -1] = np.log(
            counts[:groups] / totals[:groups, None] + _EPSILON
        )

    def _spans(self, classes: np.ndarray) -> list[tuple[int, slice]]:
        """Return a ``(group, slice)`` pair for each shared class present in the sorted ``classes``."""
        bounds = np.searchsorted(classes, np.arange(len(self._to_members) + 1)).tolist()
        return [
            (group, slice(start, stop))
            for group, (start, stop) in enumerate(pairwise(bounds))
            if start < stop
        ]

    def _forward(self, examples: Examples) -> tuple[np.ndarray, ...]:
        """Run the forward pass on examples sorted by class.

        Returns the inputs, the hidden activations with a bias row of ones, and the class and member probabilities.
        """
        inputs = self._embeddings.take(examples.windows, axis=0).reshape(
            -1, self._inner.shape[1]
        )
        hidden = np.empty((len(self._inner) + 1, len(inputs)), np.float32)
        np.matmul(self._inner, inputs.T, out=hidden[:-1])
        hidden[:-1] += self._inner_bias
        hidden[-1] = 1
        hidden *= hidden > 0
        spans = self._spans(examples.classes)
        logits = np.empty(
            (self._to_members.shape[1], spans[-1][1].stop if spans else 0), np.float32
        )
        for group, span in spans:
            np.matmul(self._to_members[group], hidden[:, span], out=logits[:, span])
        return (
            inputs,
            hidden,
            softmax(self._to_classes @ hidden, axis=0),
            softmax(logits, axis=0),
        )

    def log_probabilities(self, examples: Examples) -> np.ndarray:
        """Return the natural log-probability of each example's class and member, given its context window."""
        order = np.argsort(examples.classes, kind="stable")
        sorted_examples = examples.take(order)
        log_probs = np.empty(len(order))
        _, _, class_probs, member_probs = self._forward(sorted_examples)
        probs = class_probs[sorted_examples.classes, np.arange(len(order))]
        shared_idx = np.arange(member_probs.shape[1])
        probs[shared_idx] *= member_probs[
            sorted_examples.members[shared_idx], shared_idx
        ]
        log_probs[order] = np.log(probs + _EPSILON)
        return log_probs

    def gradient(self, examples: Examples) -> np.ndarray:
        """Return the mean negative log-likelihood gradient, laid out like ``flat``. The next call overwrites it."""
        windows, classes, members = sorted_examples = examples.take(
            np.argsort(examples.classes, kind="stable")
        )
        inputs, hidden, class_errors, member_errors = self._forward(sorted_examples)
        shared_idx = np.arange(member_errors.shape[1])
        class_errors[classes, np.arange(len(classes))] -= 1
        member_errors[members[shared_idx], shared_idx] -= 1

        (
            embedding_grad,
            hidden_weight_grad,
            hidden_bias_grad,
            class_weight_grad,
            member_weight_grad,
        ) = self._slope_parts
        self._slopes.fill(0)
        np.matmul(class_errors, hidden.T, out=class_weight_grad)
        hidden_errors = self._to_classes[:, :-1].T @ class_errors
        member_hidden_errors = np.empty(
            (len(hidden_errors), len(shared_idx)), np.float32
        )
        for group, span in self._spans(classes):
            np.matmul(
                self._to_members[group, :, :-1].T,
                member_errors[:, span],
                out=member_hidden_errors[:, span],
            )
            np.matmul(
                member_errors[:, span], hidden[:, span].T, out=member_weight_grad[group]
            )
        hidden_errors[:, : len(shared_idx)] += member_hidden_errors
        hidden_errors *= hidden[:-1] > 0

        np.matmul(hidden_errors, inputs, out=hidden_weight_grad)
        hidden_errors.sum(axis=1, keepdims=True, out=hidden_bias_grad)
        flat_idx = (
            np.arange(embedding_grad.size)
            .reshape(embedding_grad.shape)
            .take(windows, axis=0)
        )
        np.add.at(
            embedding_grad.ravel(),
            flat_idx.ravel(),
            (hidden_errors.T @ self._inner).ravel(),
        )
        self._slopes *= 1 / len(classes)
        return self._slopes
