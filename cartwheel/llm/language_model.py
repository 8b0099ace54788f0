"""Sparse multinomial logistic regression on TF-IDF character n-grams."""

from dataclasses import dataclass

import numpy as np

Features = tuple[np.ndarray, np.ndarray]

_HASH_MULTIPLIER = 0x9E3779B1
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased character n-grams of length 1 to `max_order` to `bits`-bit indices."""

    max_order: int = 3
    bits: int = 18

    @property
    def size(self) -> int:
        return 1 << self.bits

    def counts(self, text: str) -> Features:
        """Return the text's feature indices and their counts."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        rolling_hashes = np.ones(len(code_points), np.uint32)
        features = []
        for order in range(min(self.max_order, len(code_points))):
            rolling_hashes = (
                rolling_hashes[: len(code_points) - order] + code_points[order:]
            ) * _HASH_MULTIPLIER
            features.append(rolling_hashes >> 32 - self.bits)
        features, counts = np.unique(np.concatenate(features), return_counts=True)
        return features.astype(np.intp), counts

    def tf_idf(self, text: str, idf: np.ndarray) -> Features:
        """Return the text's feature indices and their L2-normalised sublinear TF-IDF values."""
        features, counts = self.counts(text)
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        return features, values / np.sqrt(values @ values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with elastic-net penalties (McMahan et al., 2013).

    The state has shape (2, features, classes): adjusted gradient sums and squared gradient sums.
    """

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute regularised weights, exactly zero where abs(gradient sum) is at most `l1`."""
        grad_sums, squared_grad_sums = state
        thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(self, state: np.ndarray, example: Features, label: int) -> None:
        """Update `state` in place, touching only the example's features."""
        features, values = example
        active_state = state.take(features, axis=1)
        weights = self.weights(active_state)
        errors = np.exp(log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        squared_grad_sums = active_state[1] + gradient**2
        active_state[0] += (
            gradient
            - (np.sqrt(squared_grad_sums) - np.sqrt(active_state[1]))
            / self.rate
            * weights
        )
        active_state[1] = squared_grad_sums
        state[:, features] = active_state


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size depends on the features and languages, not on the corpus."""

    languages: list[str]
    grams: CharNgramHasher
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        features, values = self.grams.tf_idf(text, self.idf)
        return (values @ self.weights.take(features, axis=0)).astype(np.float64)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language (the first if tied) and its calibrated probability."""
        probabilities = np.exp(log_softmax(self.logits(text) / self.temperature))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy on held-out examples.

    Targets are smoothed as in Platt scaling. Otherwise, a perfectly classified holdout set would
    drive the temperature to 0.
    """
    num_examples, num_classes = logits.shape
    smoothing = 1 / (num_examples + 2)
    targets = np.where(
        np.eye(num_classes, dtype=bool)[labels],
        1 - smoothing,
        smoothing / max(num_classes - 1, 1),
    )
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
