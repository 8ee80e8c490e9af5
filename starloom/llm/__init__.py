"""Operators that prepare text corpora for training language models.

The rest of the library does not depend on this package. Its task code is pickled by value with each
job, so executors need numpy, pyarrow and xxhash, but not Starloom itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
