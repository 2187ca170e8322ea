"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and search.

Unless stated otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``.
Other columns are not read and may have any name. Texts are never truncated, regardless of length,
and invalid UTF-8 bytes are treated as U+FFFD. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this library's dependencies but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
