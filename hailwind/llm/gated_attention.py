"""A gated-attention network that classifies bags of feature vectors.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018)::

    h     = tanh(x E + e)                           for each instance x of a bag
    a     = softmax((tanh(h V) * sigmoid(h U)) w)   over the bag
    score = sigmoid(sum(a h) c + b)

Bags are concatenated into one matrix and delimited by an offsets array. Bags must not be empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from hailwind.llm.blocks import sizes_to_offsets, offsets_to_segment_ids

Weights = dict[str, np.ndarray]

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16
_BAGS_PER_STEP = 64
_INSTANCES_PER_STEP = 2048
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.001
# Prevents standardization from amplifying features with near-zero variance in the sample.
_STD_FLOOR = 0.1


class _ForwardPass(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True, eq=False)
class GatedAttention:
    """A fitted network and its input standardization parameters."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> GatedAttention:
        """Minimise bag-level log loss with Adam. With no training bags, all scores are 0.5.

        A mini-batch holds fewer bags if they are large, and an oversized bag counts as several
        steps. This bounds time and memory without truncating any bag.
        """
        rng = np.random.default_rng(seed)
        n_features = features.shape[1]
        weights = init_weights(n_features, rng)
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)
        model = cls(features.mean(axis=0), features.std(axis=0) + _STD_FLOOR, weights)

        sizes = np.diff(offsets)
        first_moments, second_moments = (
            {name: 0.0 for name in weights} for _ in range(2)
        )
        step = budget_used = 0
        while budget_used < steps:
            bags = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bags = bags[sizes_to_offsets(sizes[bags])[:-1] < _INSTANCES_PER_STEP]
            indptr = sizes_to_offsets(sizes[bags])
            rows = np.arange(indptr[-1]) + np.repeat(
                offsets[bags] - indptr[:-1], sizes[bags]
            )
            grads = gradients(
                weights, model._scaled(features[rows]), indptr, labels[bags]
            )
            lr = _LEARNING_RATE * min(1.0, 2 * (1 - budget_used / steps))
            step = step + 1
            budget_used = budget_used + max(len(rows) // _INSTANCES_PER_STEP, 1)
            for name, grad in grads.items():
                grad = grad + _WEIGHT_DECAY * weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                denom = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
                weights[name] -= lr * first_moments[name] / (1 - 0.9**step) / denom
        return model

    def predict(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's score and each instance's attention weight within its bag."""
        result = forward(self.weights, self._scaled(features), offsets)
        return result.scores, result.attention

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return (features.astype(np.float64) - self.centre) / self.spread


def init_weights(n_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights for ``n_features`` inputs, with zero biases and output layer."""
    shapes = {
        "E": (n_features, _HIDDEN_DIM),
        "V": (_HIDDEN_DIM, _ATTENTION_DIM),
        "U": (_HIDDEN_DIM, _ATTENTION_DIM),
        "w": (_ATTENTION_DIM,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "e": np.zeros(_HIDDEN_DIM),
        "c": np.zeros(_HIDDEN_DIM),
        "b": np.zeros(1),
    }


def forward(weights: Weights, inputs: np.ndarray, offsets: np.ndarray) -> _ForwardPass:
    """Compute the bag scores and the intermediate activations needed for backpropagation."""
    bag_ids = offsets_to_segment_ids(offsets)
    starts = offsets[:-1]
    hidden = np.tanh(inputs @ weights["E"] + weights["e"])
    content = np.tanh(hidden @ weights["V"])
    gate = _sigmoid(hidden @ weights["U"])
    logits = (content * gate) @ weights["w"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
    attention /= np.add.reduceat(attention, starts)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * hidden, starts)
    scores = _sigmoid(pooled @ weights["c"] + weights["b"])
    return _ForwardPass(hidden, content, gate, attention, pooled, scores)


def gradients(
    weights: Weights, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean bag-level log loss with respect to each weight."""
    hidden, content, gate, attention, pooled, scores = forward(weights, inputs, offsets)
    bag_ids = offsets_to_segment_ids(offsets)
    d_bag_logits = (scores - labels) / len(labels)
    d_instance_logits = attention * d_bag_logits[bag_ids]
    d_attn_logits = d_instance_logits * ((hidden - pooled[bag_ids]) @ weights["c"])
    d_gated = np.outer(d_attn_logits, weights["w"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_hidden = np.outer(d_instance_logits, weights["c"])
    d_hidden += d_content @ weights["V"].T + d_gate @ weights["U"].T
    d_hidden *= 1 - hidden**2
    return {
        "E": inputs.T @ d_hidden,
        "e": d_hidden.sum(axis=0),
        "V": hidden.T @ d_content,
        "U": hidden.T @ d_gate,
        "w": d_attn_logits @ (content * gate),
        "c": d_bag_logits @ pooled,
        "b": d_bag_logits.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
