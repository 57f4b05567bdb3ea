"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and layout.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as
empty, every input row gets its own result even if it is a duplicate or has a null id, empty input gives empty output,
and other columns are neither read nor overwritten, whatever their names. The ``drop_*`` functions preserve the input
schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
