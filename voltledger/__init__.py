"""Load, validate, store, analyse and forecast power-outage indicators with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so this package does not need to be installed on
# the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
