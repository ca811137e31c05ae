"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``arrays`` has the shared byte and word
arithmetic.  Nothing outside this subpackage imports it.

Functions that run inside tasks travel with the task, so executors need numpy
and pyarrow but not this library.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
