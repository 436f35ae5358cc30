"""A two-layer neural network for binary classification, calibrated with temperature scaling.

See Guo et al., *On Calibration of Modern Neural Networks* (2017).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from spyhop.llm.learning import fit_logistic, sigmoid

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999
# Every nth example of each class is held out from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_MAX_TEMPERATURE = 100.0


@dataclass(frozen=True)
class Network:
    """``sigmoid((relu(x @ hidden + hidden_bias) @ output + output_bias) / temperature)``."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, units: int, seed: int
    ) -> Network:
        """Train the network, then calibrate on a holdout set if that set contains both classes."""
        rng = np.random.default_rng(seed)
        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            shuffled = rng.permutation(np.flatnonzero(labels == label))
            is_holdout[shuffled[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True

        network = cls(
            rng.normal(0, np.sqrt(1 / inputs.shape[1]), (inputs.shape[1], units)),
            np.zeros(units),
            rng.normal(0, np.sqrt(1 / units), units),
            np.zeros(1),
        )
        network._train(inputs[~is_holdout], labels[~is_holdout], rng)
        if len(np.unique(labels[is_holdout])) < 2:
            return network
        (inverse_temperature,) = fit_logistic(
            network.logits(inputs[is_holdout])[:, None], labels[is_holdout]
        )
        return replace(
            network, temperature=1 / max(inverse_temperature, 1 / _MAX_TEMPERATURE)
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        # Unlike matmul, this gives bit-identical results for a row regardless of its batch.
        activations = np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden) + self.hidden_bias, 0
        )
        return (activations * self.output).sum(axis=1) + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)

    def _train(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
        parameters = (self.hidden, self.hidden_bias, self.output, self.output_bias)
        first_moments = [np.zeros_like(parameter) for parameter in parameters]
        second_moments = [np.zeros_like(parameter) for parameter in parameters]
        for step in range(1, _STEPS + 1):
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = self._gradients(inputs[batch_idx], labels[batch_idx])
            learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
            learning_rate *= np.sqrt(1 - _SCALE_MOMENTUM**step) / (1 - _MOMENTUM**step)
            for parameter, grad, m, v in zip(
                parameters, gradients, first_moments, second_moments
            ):
                m += (1 - _MOMENTUM) * (grad - m)
                v += (1 - _SCALE_MOMENTUM) * (grad**2 - v)
                parameter -= learning_rate * m / (np.sqrt(v) + 1e-8)

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        activations = np.maximum(
            np.einsum("ij,jk->ik", inputs, self.hidden) + self.hidden_bias, 0
        )
        errors = (sigmoid(activations @ self.output + self.output_bias) - labels) / len(
            labels
        )
        hidden_errors = np.outer(errors, self.output) * (activations > 0)
        return (
            np.einsum("ij,ik->jk", inputs, hidden_errors) + _WEIGHT_DECAY * self.hidden,
            hidden_errors.sum(axis=0),
            errors @ activations + _WEIGHT_DECAY * self.output,
            errors.sum(keepdims=True),
        )
