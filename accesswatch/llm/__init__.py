"""Corpus preparation for language-model training: deduplication, filtering, redaction, formatting and mixing.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so the library doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
