"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and, at its end, the query that
applies it to the tables of a data folder: secret scanning, near-duplicate
joins, exact vector search, main-text extraction, substring removal, quality
classification, sequence packing, benchmark decontamination and chat
formatting.

Python code that runs inside tasks is shipped with the task, so executors do
not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
