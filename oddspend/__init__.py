"""Detect anomalous purchases in very large purchase-order tables.

Purchase lines are embedded and scored against a per-vendor PCA model, and vendors with flagged
lines are sent to a judge for review. Jobs are defined in `oddspend.plans` and `oddspend.streaming`.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so they ship with each task: executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
