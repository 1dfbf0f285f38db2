"""Operators that prepare web-scale text for language-model training.

Each operator takes and returns DataFrames.  ``jobs`` applies them to the
``documents``, ``pages``, ``benchmark`` and ``labels`` tables.
"""

import sys

from pyspark import cloudpickle

# Python workers need not have this package installed: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
