"""Text corpus preparation for language model training: cleaning, deduplication and packing.

Nothing else in the library imports this package. See :mod:`flowgauge.llm.corpus` for the
conventions shared by all document operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
