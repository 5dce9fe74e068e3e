"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator
returns one row per input row, treats null text as an empty string, returns an empty result for empty
input, and overwrites an input column only if its name matches a documented output column.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
