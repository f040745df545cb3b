"""Daily stock-market research on Spark: panels, labels, meta-models and signal performance."""

import sys

from pyspark import cloudpickle

from tickerloom.settings import LabelMethod, Study, TradingRules

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["LabelMethod", "Study", "TradingRules"]
