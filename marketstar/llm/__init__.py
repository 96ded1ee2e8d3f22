"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer `doc_id` and a `text`; some operators also read `source` or `lang`. Other
columns are never read, so their names can't cause collisions. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
