"""The ALS model: user and item factor vectors whose dot product predicts preference.

Fitting minimises the sum of these two terms over *all* user-item pairs, where ``p`` is 1 for a pair
with positive weight and 0 otherwise::

    fit_loss = Σ (1 + weight) · (p − user · item)²
    penalty  = Σ regularization · p · (|user|² + |item|²)
"""

from reelrank.models.als.model import AlsModel
from reelrank.models.als.settings import AlsSettings

__all__ = ["AlsModel", "AlsSettings"]
