"""tablewise: analytics over market, advertising, sales, wholesale-spend and game-score tables on Spark.

The package is organised by layer:

* ``sources``   - declared table schemas, loaders that clean raw tables and quarantine bad rows,
                  LibSVM line parsing, CSV and LibSVM file readers.
* ``functions`` - Column helpers (UTC calendar parts, text tidying, keyed splits, guarded statistics).
* ``operators`` - reusable DataFrame operators (record breaks, gaps, global positions, profiles,
                  contingency tests, correlation matrices, k-means, classifier training and export).
* ``plans``     - the named queries, one function ``(spark, folder) -> DataFrame`` each, grouped by table.
* ``streaming`` - Structured Streaming jobs that keep results current while rows arrive.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Arrow-batched helpers run in Python workers. Pickling this package's functions by value
# lets executors run them without the package being installed on every node.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
