"""The three-parameter Newton optimizer used by ``fit_groups``.

It needs only a loss, a gradient and a Hessian, so it serves both in-memory and distributed
fitting. The method is proximal Newton (Lee, Sun and Saunders, 2014).
"""

import itertools
import math

import numpy as np

from turnout.model import ELASTIC_NET_PARAM, MAX_ITERATIONS

_MIN_IMPROVEMENT = 1e-13
# Keeps the Hessian invertible when a feature is constant and the penalty is zero.
_DAMPING = 1e-12


class NewtonOptimizer:
    """Minimises the penalised loss over two standardised coefficients and an intercept.

    Until ``done``, evaluate the mean loss and its derivatives at ``trial`` and call ``update``.
    The result is ``best``, whose unpenalised loss is ``loss``.
    """

    def __init__(self, n_pos: float, n_neg: float, penalty: float):
        self.penalty = penalty
        self._l1 = penalty * ELASTIC_NET_PARAM * np.array([1.0, 1.0, 0.0])
        self._l2 = penalty * (1 - ELASTIC_NET_PARAM) * np.array([1.0, 1.0, 0.0])
        self.best = self.trial = np.array([0.0, 0.0, math.log(n_pos / n_neg)])
        self.loss = self._objective = self._expected_gain = math.inf
        self._iterations = 0

    @property
    def done(self) -> bool:
        return (
            not self._expected_gain > _MIN_IMPROVEMENT
            or self._iterations >= MAX_ITERATIONS
        )

    def update(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Accept the trial and step from it if it lowers the objective; otherwise halve the step."""
        self._iterations += 1
        objective = loss + self._penalty(self.trial)
        if objective < self._objective:
            self.best, self.loss, self._objective = self.trial, loss, objective
            self._plan_step(gradient, hessian + _DAMPING * np.eye(3))
        else:
            self.trial = (self.best + self.trial) / 2
            self._expected_gain /= 2

    def _penalty(self, params: np.ndarray) -> float:
        return self._l1 @ np.abs(params) + self._l2 @ params**2 / 2

    def _plan_step(self, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Minimise the loss's quadratic approximation plus the penalty.

        Once the signs of the coefficients are fixed, the L1 term is linear and the minimum solves
        a linear system. There are only nine sign combinations, so all are evaluated.
        """

        def approximate_objective(params: np.ndarray) -> float:
            step = params - self.best
            return gradient @ step + step @ hessian @ step / 2 + self._penalty(params)

        penalised_hessian = hessian + np.diag(self._l2)
        candidates = []
        for signs in itertools.product((0, -1, 1), (0, -1, 1), (1,)):
            active = np.flatnonzero(signs)
            rhs = hessian @ self.best - gradient - self._l1 * signs
            params = np.zeros(3)
            params[active] = np.linalg.solve(
                penalised_hessian[np.ix_(active, active)], rhs[active]
            )
            candidates.append(params)
        self.trial = min(candidates, key=approximate_objective)
        self._expected_gain = approximate_objective(self.best) - approximate_objective(
            self.trial
        )
