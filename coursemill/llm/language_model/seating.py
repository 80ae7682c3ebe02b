"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count. Dishes are
conditionally independent given the restaurant's auxiliary gamma variable and their parent
probabilities, so all are resampled at once. ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * weight ** t``, where ``S`` are the generalised Stirling numbers and
``weight`` is the gamma variable times the dish's parent probability.
"""

from dataclasses import dataclass

import numpy as np

MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYorPrior:
    """Prior for one model level, with a ``discount`` between 0 and 1 and a positive ``strength``."""

    discount: float
    strength: float

    def new_table_weight(self, n_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the weight of opening a new table, i.e. backing off to the parent distribution."""
        return self.strength + self.discount * n_tables

    def draw_weight(
        self, n_tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary gamma variable, whose mean is :meth:`new_table_weight`."""
        return rng.gamma(self.new_table_weight(n_tables) / self.discount, self.discount)

    def draw_tables(
        self,
        n_customers: np.ndarray,
        weights: np.ndarray | float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample each dish's table count, using an approximation above ``MAX_EXACT_CUSTOMERS``."""
        weights = np.maximum(np.broadcast_to(weights, n_customers.shape), 1e-300)
        n_tables = np.minimum(n_customers, 1)
        repeated_idx = np.flatnonzero(n_customers > 1)
        repeated_idx = repeated_idx[
            np.argsort(n_customers[repeated_idx], kind="stable")
        ]
        bounds = np.searchsorted(
            n_customers[repeated_idx], np.arange(MAX_EXACT_CUSTOMERS + 2)
        )
        log_stirling = np.zeros(1)
        for count in range(2, MAX_EXACT_CUSTOMERS + 1):
            log_existing = log_stirling + np.log(
                count - 1 - self.discount * np.arange(1, count)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing, -np.inf), np.append(-np.inf, log_stirling)
            )
            if len(indices := repeated_idx[bounds[count] : bounds[count + 1]]):
                log_probs = log_stirling[:, None] + np.outer(
                    np.arange(count), np.log(weights[indices])
                )
                cdf = np.exp(log_probs - log_probs.max(0)).cumsum(0)
                n_tables[indices] += (cdf < cdf[-1] * rng.random(len(indices))).sum(0)
        if len(indices := repeated_idx[bounds[-1] :]):
            n_tables[indices] += self._further_tables(
                n_customers[indices] - 1, weights[indices], rng
            )
        return n_tables

    def _further_tables(
        self, n_remaining: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the number of tables beyond the first from a gamma mixture of binomials.

        The mixture matches the mean and variance of the saddle-point approximation, where the
        saddle point ``z`` solves ``weights * z * (1 - z) ** (discount - 1) = n_remaining``.
        """
        target = np.log(n_remaining) - np.log(weights)
        exponent = 1 - self.discount
        logit = target.copy()
        for _ in range(12):
            log_z = -np.logaddexp(0, -logit)
            log_1mz = -np.logaddexp(0, logit)
            logit -= (log_z - exponent * log_1mz - target) / (
                np.exp(log_1mz) + exponent * np.exp(log_z)
            )
        mean = -np.expm1(self.discount * log_1mz) * weights / self.discount
        variance = mean - n_remaining * np.exp(log_1mz) / (
            np.exp(log_1mz) + exponent * np.exp(log_z)
        )
        # Sample the count of the rarer outcome: opening a new table or joining an existing one.
        rare_mean = np.clip(np.minimum(mean, n_remaining - mean), 1e-300, None)
        dispersion = variance / rare_mean
        overdispersion = np.maximum(dispersion - 1, 1e-9)
        rare_mean = rng.gamma(rare_mean / overdispersion, overdispersion)
        n_trials = np.floor(rare_mean / np.clip(1 - dispersion, 1e-3, 1)) + 1
        rare_count = np.minimum(
            rng.binomial(n_trials.astype(np.int64), rare_mean / n_trials), n_remaining
        )
        return np.where(2 * mean > n_remaining, n_remaining - rare_count, rare_count)
