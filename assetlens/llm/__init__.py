"""Operators for preparing language-model training text: deduplication, filtering, scanning, tokenizing.

Functions that run in Python workers are sent along with each job, so the
executors need the third-party packages but no copy of this one.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
