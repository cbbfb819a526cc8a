"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames. Document operators read ``doc_id`` (an integer) and ``text``,
and follow these conventions:

* A *word* is a run of characters other than space and U+0009 to U+000D. Null text has no words.
* Texts are never truncated. Empty input produces empty output.
* Every row is a document, identified by id and text together, so null and duplicate ids are
  safe. When ids are used as a tiebreaker, nulls sort last.
* An operator that passes columns through overwrites those that share a name with its outputs,
  and preserves all others regardless of name.

Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor reruns only
its own tasks. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
