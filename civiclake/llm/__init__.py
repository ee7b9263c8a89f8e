"""Operators that turn a raw text corpus into training data for language models.

See ``README.md`` in this folder for a description of each operator. The rest of the library does not depend on them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
