"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

STEPS = 1500
BATCH_ROWS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.003
# Adam decay rates (beta1, beta2) for the first and second moments of the gradients.
MOMENTA = (0.9, 0.999)
TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, targets: np.ndarray, hidden: int, seed: int = 0
    ) -> "Network":
        """Train with mini-batch Adam, minimizing cross-entropy against targets in [0, 1].

        If the targets are empty or all equal, the network always predicts their smoothed mean.
        """
        rng = np.random.default_rng(seed)
        num_features = inputs.shape[1]
        prior_logit = np.log((targets.sum() + 1) / ((1 - targets).sum() + 1))
        hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden))
        weights = [
            hidden_weights,
            np.zeros(hidden),
            np.zeros(hidden),
            np.array([prior_logit]),
        ]
        if len(np.unique(targets)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, weights)
        moments = [np.zeros((2, *param.shape)) for param in weights]
        for step in range(1, STEPS + 1):
            batch_indices = rng.integers(len(inputs), size=BATCH_ROWS)
            grads = network.gradients(inputs[batch_indices], targets[batch_indices])
            step_size = LEARNING_RATE * (1 - step / STEPS)
            step_size *= np.sqrt(1 - MOMENTA[1] ** step) / (1 - MOMENTA[0] ** step)
            for param, grad, (first_moment, second_moment) in zip(
                weights, grads, moments, strict=True
            ):
                first_moment += (1 - MOMENTA[0]) * (grad - first_moment)
                second_moment += (1 - MOMENTA[1]) * (grad**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def calibrated(self, inputs: np.ndarray, targets: np.ndarray) -> "Network":
        """Return a copy with the temperature fitted on held-out rows (Guo et al., 2017).

        Targets are smoothed as in Platt scaling, so a few easy rows cannot make the model
        overconfident. The network is returned unchanged unless both classes are present.
        """
        num_positive = targets.sum()
        num_negative = (1 - targets).sum()
        if not (num_positive and num_negative):
            return self
        smoothed_targets = targets * (num_positive + 1) / (num_positive + 2) + (
            1 - targets
        ) / (num_negative + 2)
        logits = self._forward(inputs)[-1]
        losses = [
            cross_entropy(logits / temperature, smoothed_targets)
            for temperature in TEMPERATURES
        ]
        return replace(self, temperature=float(TEMPERATURES[np.argmin(losses)]))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(inputs)[-1] / self.temperature)

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return per-parameter gradients of the mean cross-entropy plus weight decay on both layers."""
        hidden_weights, _, output_weights, _ = self.weights
        standardized, activations, logits = self._forward(inputs)
        logit_grads = (_sigmoid(logits) - targets) / len(targets)
        hidden_grads = np.outer(logit_grads, output_weights) * (activations > 0)
        return [
            standardized.T @ hidden_grads + WEIGHT_DECAY * hidden_weights,
            hidden_grads.sum(axis=0),
            logit_grads @ activations + WEIGHT_DECAY * output_weights,
            logit_grads.sum(keepdims=True),
        ]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        standardized = (inputs - self.centre) / self.scale
        activations = np.maximum(standardized @ hidden_weights + hidden_bias, 0)
        return standardized, activations, activations @ output_weights + output_bias


def cross_entropy(logits: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - targets * logits))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
