"""Operators that prepare a text corpus for language-model training.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. An operator reads only
the columns it specifies, so extra columns may have any name. Several operators read their input
more than once, so pass a materialized table rather than an expensive or nondeterministic plan.
"""

from pyspark import cloudpickle

import cohortlake

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(cohortlake)
