"""Operators that prepare web text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
works on whole texts and at any number of rows. ``queries`` applies them to a
folder of tables.

Functions of this package travel with the tasks that call them, so executors
needn't have it installed.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
