"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators read the ``doc_id`` and ``text`` columns and ignore all
others, regardless of name. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
