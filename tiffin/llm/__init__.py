"""Text preprocessing for language models: filtering, deduplication, redaction, mixing, tokenization and archiving.

Nothing else in the library depends on this package. `jobs` applies each operator to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
