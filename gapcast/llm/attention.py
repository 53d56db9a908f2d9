"""Multiple-instance learning with gated attention (Ilse et al., 2018): labels are known for bags, not instances."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gapcast.llm.ragged import lengths_to_offsets, parent_indices, ranges

_MIN_STD = 0.1


@dataclass(frozen=True)
class TrainingSettings:
    """Hidden layer sizes and AdamW hyperparameters."""

    hidden: int = 32
    attention: int = 16
    steps: int = 800
    bags_per_step: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


class Activations(NamedTuple):
    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass
class GatedAttention:
    """Bag classifier that encodes each instance, applies attention pooling and scores the pooled embedding.

    Inputs are a matrix of instances, stored contiguously by bag, and ``bag_sizes`` (each at least 1).
    """

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        settings: TrainingSettings,
    ) -> "GatedAttention":
        """Fit the model by minimizing bag-level cross-entropy. With no training bags, it always predicts 0.5."""
        rng = np.random.default_rng(settings.seed)
        shapes = {
            "encoder": (instances.shape[1], settings.hidden),
            "content": (settings.hidden, settings.attention),
            "gate": (settings.hidden, settings.attention),
            "attention": (settings.attention,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "shift": np.zeros(settings.hidden),
            "head": np.zeros(settings.hidden),
            "bias": np.zeros(1),
        }
        if not len(bag_sizes):
            return cls(np.zeros(1), np.ones(1), weights)
        model = cls(
            instances.mean(axis=0, dtype=float),
            np.maximum(instances.std(axis=0), _MIN_STD),
            weights,
        )

        starts = lengths_to_offsets(bag_sizes)
        moments = dict.fromkeys(weights, (0.0, 0.0))
        for step in range(1, settings.steps + 1):
            batch = rng.integers(len(bag_sizes), size=settings.bags_per_step)
            learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
            gradients = model.gradients(
                instances[ranges(starts[batch], bag_sizes[batch])],
                bag_sizes[batch],
                labels[batch],
            )
            for name, gradient in gradients.items():
                exp_avg, exp_avg_sq = moments[name]
                exp_avg, exp_avg_sq = moments[name] = (
                    0.9 * exp_avg + 0.1 * gradient,
                    0.99 * exp_avg_sq + 0.01 * gradient**2,
                )
                direction = (
                    exp_avg
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
                )
                weights[name] -= learning_rate * (
                    direction + settings.weight_decay * weights[name]
                )
        return model

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        bag_idx = parent_indices(bag_sizes)
        inputs = (instances - self.centre) / self.spread
        encoded = np.tanh(inputs @ weights["encoder"] + weights["shift"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = _sigmoid(pooled @ weights["head"] + weights["bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        inputs, encoded, content, gate, attention, pooled, scores = self.forward(
            instances, bag_sizes
        )
        weights = self.weights
        bag_idx = parent_indices(bag_sizes)
        d_logits = (scores - labels) / len(bag_sizes)
        d_instance_logits = d_logits[bag_idx] * attention
        d_attn_logits = d_instance_logits * (
            (encoded - pooled[bag_idx]) @ weights["head"]
        )
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded_attn = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_preactivation = (
            np.outer(d_instance_logits, weights["head"]) + d_encoded_attn
        ) * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_preactivation,
            "shift": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "head": d_logits @ pooled,
            "bias": d_logits.sum(keepdims=True),
        }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
