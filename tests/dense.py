"""Dense NumPy reference implementation of the ALS objective and its solutions."""

from dataclasses import dataclass

import numpy as np

from tests.helpers import collect_sorted_rows
from tests.samples import brute_force_recommendations


@dataclass
class DenseModel:
    """ALS factors and interaction weights as dense matrices, with users and items sorted by ID."""

    users: dict[str, np.ndarray]
    items: dict[str, np.ndarray]
    weights: np.ndarray

    @classmethod
    def of(cls, user_factors, item_factors, rows):
        users, items = (
            {
                entity_id: np.array(vector)
                for entity_id, vector in sorted(
                    collect_sorted_rows(factors_df.select(id_col, "factors"))
                )
            }
            for factors_df, id_col in (
                (user_factors, "user_id"),
                (item_factors, "item_id"),
            )
        )
        user_index, item_index = (
            {entity_id: i for i, entity_id in enumerate(ids)} for ids in (users, items)
        )
        weights = np.zeros((len(users), len(items)))
        for user, item, _, weight, _ in rows:
            if user in users and item in items:
                weights[user_index[user], item_index[item]] += weight or 0.0
        return cls(users, items, weights)

    @property
    def x(self):
        return np.array(list(self.users.values()))

    @property
    def y(self):
        return np.array(list(self.items.values()))

    def fit_loss(self, scores=None):
        scores = self.x @ self.y.T if scores is None else scores
        return ((1 + self.weights) * ((self.weights > 0) - scores) ** 2).sum()

    def best_constant_loss(self):
        return self.fit_loss(
            np.average(self.weights > 0, axis=0, weights=1 + self.weights)
        )

    def penalty(self, regularization=0.05):
        squared_norms = np.add.outer((self.x**2).sum(axis=1), (self.y**2).sum(axis=1))
        return regularization * squared_norms[self.weights > 0].sum()

    def best_users(self, regularization=0.05):
        y, solutions = self.y, []
        for weights in self.weights:
            ridge = regularization * max((weights > 0).sum(), 1) * np.eye(y.shape[1])
            weighted = y.T * (1 + weights)
            solutions.append(
                np.linalg.solve(weighted @ y + ridge, weighted @ (weights > 0))
            )
        return np.array(solutions)

    def lists(self, rows, k):
        return brute_force_recommendations(
            rows, lambda user, item: float(self.users[user] @ self.items[item]), k
        )
