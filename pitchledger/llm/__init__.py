"""Text corpus preprocessing for language model training.

The operators take *documents*, a DataFrame with at least ``doc_id`` and ``text``. Unless a
docstring says otherwise:

* each input row produces one output row, including duplicates and rows with a null id;
* null text is treated as an empty string, and text is never truncated;
* an empty DataFrame produces an empty DataFrame;
* other columns are never read, and an added column replaces any existing one with the same name.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
