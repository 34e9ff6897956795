"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
