"""The three recommenders: popularity, item-item co-occurrence and implicit-feedback ALS.

Each model is stored as a few DataFrames. It is fitted on an interaction history
(``operators.interactions.to_history``) and produces ranked recommendations,
``user_id, rank, item_id, score``, for a whole table of users in one batch.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
