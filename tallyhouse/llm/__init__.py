"""Operators that prepare text, web pages, vectors and chats as training data for language models.

Unless documented otherwise, an operator treats null text as empty, returns no rows for empty input,
ignores columns it does not reference, and overwrites input columns with the same names as its outputs.

Executor-side code is pickled by value and shipped with each task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
