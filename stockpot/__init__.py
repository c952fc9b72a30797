"""Ingest, clean and cluster recipes by their ingredients, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Arrow helpers that run inside tasks are serialized with the job.
# Executors need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
