"""Column expressions: article text, text analysis, relevance formulas and title distance.

Long expressions are written as SQL strings, which are easier to read and need only one JVM call.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow kernels by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
