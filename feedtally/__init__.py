"""feedtally: word counts, windows, state, request decoding and metric roll-ups on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions (``operators``,
``functions``), table readers (``sources``), whole jobs over a folder of tables
(``plans``) and Structured Streaming jobs (``streaming``).

The few functions that run inside tasks (pandas UDFs and streaming state
functions) are pickled by value, so executors need pyspark, pandas, numpy and
pyarrow but not this package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
