"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag of instances x has one label. Each instance is encoded as h = tanh(x E) and assigned the attention weight
a = softmax(w . (tanh(h V) * sigmoid(h U))) within its bag. The bag's score is sigmoid(c . sum(a h)).

Instances are the rows of a matrix. Bag i spans rows ``bounds[i]:bounds[i + 1]`` and must not be empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from basketweave.llm.words import enumerate_groups, sizes_to_offsets

_HIDDEN, _ATTENTION = 32, 16
_BATCH_BAGS = 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.005, 1e-4

# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.999

# Added to each feature's standard deviation so that scaling doesn't amplify near-constant training features.
_MIN_STD = 0.05


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention model: feature standardisation statistics and weights keyed by name."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "GatedAttention":
        """Minimise the bag-level log loss with Adam. With no training bags, the model always scores 0.5."""
        rng = np.random.default_rng(seed)
        n_features = instances.shape[1]
        shapes = {
            "E": (n_features, _HIDDEN),
            "V": (_HIDDEN, _ATTENTION),
            "U": (_HIDDEN, _ATTENTION),
            "w": (_ATTENTION,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {"E0": np.zeros(_HIDDEN), "c": np.zeros(_HIDDEN), "c0": np.zeros(1)}
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        model = cls(
            instances.mean(axis=0, dtype=float),
            instances.std(axis=0).astype(float) + _MIN_STD,
            weights,
        )
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            batch = rng.integers(len(labels), size=_BATCH_BAGS)
            sizes = np.diff(bounds)[batch]
            bag_idx, offset = enumerate_groups(sizes)
            grads = model.gradients(
                instances[bounds[batch][bag_idx] + offset],
                sizes_to_offsets(sizes),
                labels[batch],
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - _MEMORY**step) ** 0.5
                / (1 - _MOMENTUM**step)
            )
            for name, weight in weights.items():
                grad = grads[name] + _WEIGHT_DECAY * weight
                first_moment[name] = (
                    _MOMENTUM * first_moment[name] + (1 - _MOMENTUM) * grad
                )
                second_moment[name] = (
                    _MEMORY * second_moment[name] + (1 - _MEMORY) * grad**2
                )
                weight -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def forward(self, instances: np.ndarray, bounds: np.ndarray) -> _ForwardPass:
        """Compute the bag ``scores``, the per-instance ``attention`` and the intermediate activations."""
        weights = self.weights
        starts = bounds[:-1]
        sizes = np.diff(bounds)
        inputs = (instances - self.mean) / self.spread
        encoded = np.tanh(inputs @ weights["E"] + weights["E0"])
        content = np.tanh(encoded @ weights["V"])
        gate = _sigmoid(encoded @ weights["U"])
        attn_logits = (content * gate) @ weights["w"]
        exp_logits = np.exp(
            attn_logits - np.repeat(np.maximum.reduceat(attn_logits, starts), sizes)
        )
        attention = exp_logits / np.repeat(np.add.reduceat(exp_logits, starts), sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return _ForwardPass(
            inputs,
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["c"] + weights["c0"]),
        )

    def gradients(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss, keyed by weight name."""
        weights, sizes = self.weights, np.diff(bounds)
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bounds
        )
        d_logits = (scores - labels) / len(labels)
        d_instance_logits = np.repeat(d_logits, sizes) * attention
        d_attn_logits = d_instance_logits * (
            encoded @ weights["c"] - np.repeat(pooled @ weights["c"], sizes)
        )
        d_gated = np.outer(d_attn_logits, weights["w"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            np.outer(d_instance_logits, weights["c"])
            + d_content @ weights["V"].T
            + d_gate @ weights["U"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "E": inputs.T @ d_preactivation,
            "E0": d_preactivation.sum(axis=0),
            "V": encoded.T @ d_content,
            "U": encoded.T @ d_gate,
            "w": (content * gate).T @ d_attn_logits,
            "c": pooled.T @ d_logits,
            "c0": d_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
