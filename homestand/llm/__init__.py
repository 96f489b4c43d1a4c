"""Corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task-side array code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
