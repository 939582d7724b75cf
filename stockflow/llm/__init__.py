"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents, pages or
conversations, and the job that runs it over a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so a cluster needs no copy of
# this package beside the libraries it imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
