"""Preparing text for training language models: filtering, deduplication,
decontamination, scanning, tokenizing and archive handling as Spark jobs.

Every operator takes DataFrames and returns a DataFrame; the functions named
``*_report`` take ``(spark, folder)``, read the tables they need from
``<folder>/<table>.parquet`` and return the operator's whole result.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python tasks travel with their code, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
