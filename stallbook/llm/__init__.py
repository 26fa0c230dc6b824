"""LLM training data preparation: filtering, deduplication, decontamination, tokenization and packing.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, null text is treated as empty, empty input produces empty output, other columns pass through, and an
added column overwrites any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
