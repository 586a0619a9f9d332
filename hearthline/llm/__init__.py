"""Operators that turn a raw text corpus into training data for language models.

Shared conventions:

- A *word* is a run of characters other than ASCII whitespace (space, and tab through carriage return).
- Null text is treated as empty, and text is never truncated. A task's memory use scales with its longest document.
- Operators that add columns preserve all input rows and columns, including duplicate rows. An added column
  overwrites any input column with the same name. Empty input produces empty output.
- Randomness comes from hashing the data with a seed, so reruns and task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
