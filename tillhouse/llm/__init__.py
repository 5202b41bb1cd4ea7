"""Operators that turn crawled text into training data for language models.

Nothing else in the library depends on this package. Its executor code is pickled by value, so the
executors need numpy, pyarrow, xxhash and tokenizers installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
