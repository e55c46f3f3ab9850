"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and packing.

Every operator processes full texts of any length and returns an empty result for empty input. Its
docstring describes how it handles nulls, duplicate rows and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
