"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, operators read only the ``doc_id`` and ``text`` columns, so additional columns may have
any name. Null text is treated as an empty string, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
