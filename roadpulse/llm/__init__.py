"""Operators that turn crawled text into training data for language models.

Each operator takes DataFrames and documents how it handles nulls, ties and duplicate rows. Output
columns overwrite input columns of the same name, and empty input produces an empty result.
``queries`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
