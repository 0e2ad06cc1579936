"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Additional columns may have
any name: operators that return documents pass them through, and the others ignore them. Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
