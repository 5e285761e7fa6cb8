"""Customer segmentation on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions and the NumPy helpers that run inside tasks;
* ``operators``: validation, joins, model fitting and reports on DataFrames;
* ``sources``: readers, writers and persisted tables;
* ``plans`` and ``streaming``: end-to-end batch and streaming jobs and their outputs;
* ``queries``: every job and report as a function of a SparkSession and a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
