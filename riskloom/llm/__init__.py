"""Prepare text corpora for language-model training: filtering, deduplication, tokenization and archiving.

Nothing else in riskloom depends on this package. Its operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Operators that add columns preserve the input columns, but overwrite any with the same name as an output.
* An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
