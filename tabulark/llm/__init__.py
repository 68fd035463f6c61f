"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents and return it with additional columns. Unless documented
otherwise:

* Null text is treated as having no words, and texts are never truncated.
* Each row is a separate document, even if its id is null or it duplicates another row.
* Output columns overwrite input columns of the same name. All other columns pass through.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
