"""ALS hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AlsSettings:
    num_factors: int = 32
    regularization: float = 0.05
    iterations: int = 15
    seed: int = 42

    def __post_init__(self):
        if min(self.num_factors, self.regularization, self.iterations) <= 0:
            raise ValueError(
                f"Factors, regularization and iterations must be positive: {self}"
            )
