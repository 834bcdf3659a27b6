"""Item-item collaborative filtering based on co-occurrence in user histories.

With ``n(u, i)`` the number of events for user ``u`` and item ``i``::

    similarity(i, j) = Σ over users v of n(v, i) · n(v, j)
    score(u, j)      = Σ over items i of n(u, i) · similarity(i, j)

No normalisation is applied, and neither history length nor neighbour count is capped.
"""

from reelrank.models.item_item.model import ItemItemModel

__all__ = ["ItemItemModel"]
