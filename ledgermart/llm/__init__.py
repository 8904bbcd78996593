"""Text preprocessing for language model training: filtering, deduplication, scoring and mixing.

Operators look up their input columns by name (e.g. ``doc_id`` and ``text``). Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
