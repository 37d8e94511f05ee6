"""Text corpus preprocessing for language model training.

The operators read ``doc_id`` (an integer), ``text`` and any other columns listed in their
docstrings. Extra columns are ignored, so they cannot collide with output columns. Join results
back on ``doc_id``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
