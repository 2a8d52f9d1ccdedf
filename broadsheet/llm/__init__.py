"""Text corpus preparation for language model training: cleaning, deduplication, mixing, packing and embeddings.

Operators read the columns they need from ``doc_id``, ``text``, ``lang`` and ``source``, or from ``vec_id`` and
``embedding``. Operators that return their input rows pass all other columns through, regardless of name. An output
column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels and models by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
