"""Text preprocessing for language model training: cleaning, scoring, deduplication and tokenization.

Operators read the `doc_id` and `text` columns. Operators that add columns preserve the input columns, but
overwrite any with the same name as an output column. Nothing else in Starloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need the third-party libraries but not Starloom itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
