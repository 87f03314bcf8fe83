"""Text corpus preprocessing for language model training.

Document tables have an integer ``doc_id`` and a string ``text`` column. Embedding tables have an
integer ``vec_id`` and a numeric array ``embedding`` column. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
