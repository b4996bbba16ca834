"""Preparing text for language-model training: one operator per module, and
``jobs`` with the ready-to-run queries over a folder of tables.

Python code that runs inside tasks is shipped to the executors by value, so
they need PyArrow and NumPy but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
