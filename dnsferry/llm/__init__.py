"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. All operators follow the same input contract:

- Null text is treated as an empty string, and text is never truncated on read.
- Rows with a null `doc_id` are dropped.
- Rows are deduplicated by `doc_id`, keeping the row with the greatest `text` value.
- Other columns are ignored or passed through, regardless of their names.
- An empty corpus produces an empty result with the usual schema.

Spark handles partitioning and shuffling. Within a task, texts are processed in blocks with NumPy, so task memory
scales with the block size and the longest text, never with the size of the corpus.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
