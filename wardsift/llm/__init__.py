"""Text corpus preparation for language models: filtering, deduplication, mixing and packing.

The operators take and return DataFrames. ``documents`` defines their shared conventions, and
``kernels`` contains the array routines that some of them run on executors.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
