"""Preparing text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` runs
them over the tables of a data folder. Python functions of this package travel
to the executors with the tasks, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
