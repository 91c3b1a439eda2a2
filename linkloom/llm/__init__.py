"""Text preparation for language-model training: filtering, deduplication, mixing and sharding.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as empty, and ``doc_id`` may be null or duplicated;
* each input row produces one output row, so duplicates are preserved and empty input gives empty output;
* other columns pass through, except that a result column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle the Arrow UDFs by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
