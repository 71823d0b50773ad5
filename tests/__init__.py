"""Test suite for lakeveil. All names, addresses, keys and passwords are synthetic."""

import sys

from pyspark import cloudpickle

# Pickle by value because the fake services run in Python workers, which can't import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
