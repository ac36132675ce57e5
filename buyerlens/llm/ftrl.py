"""Logistic regression using follow-the-regularised-leader updates with per-feature learning rates.

This is FTRL-Proximal, from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from dataclasses import dataclass

import numpy as np


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser. The defaults suit relative frequency features, well below 1.

    The state array has one column per feature and two rows: the adjusted gradient sum (``z`` in
    the paper) and the sum of squared gradients (``n``).
    """

    rate: float = 20.0
    damping: float = 0.2
    l1: float = 0.02
    l2: float = 0.0
    # Log odds of an example with no features. Set by the caller and fixed during training.
    intercept: float = 0.0

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the regularised weights. Features with ``|z|`` below ``l1`` get weight 0."""
        grad_sums, squared_grad_sums = state
        soft_thresholded = grad_sums.clip(-self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.damping + np.sqrt(squared_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``state`` in place from one example. ``feature_indices`` must be unique."""
        grad_sums, squared_grad_sums = active_state = state.take(
            feature_indices, axis=1
        )
        weights = self.weights(active_state)
        gradient = (
            logistic(self.intercept + (weights * values).sum()) - label
        ) * values
        new_squared_grad_sums = squared_grad_sums + gradient**2
        sigma = (
            np.sqrt(new_squared_grad_sums) - np.sqrt(squared_grad_sums)
        ) / self.rate
        state[0, feature_indices] = grad_sums + gradient - sigma * weights
        state[1, feature_indices] = new_squared_grad_sums
