"""realmstat: Spark jobs for online-game and virtual-economy data.

Layout:

* ``sources``   - readers and writers for the game's exports, logs and files.
* ``functions`` - reusable column expressions and the ordered-fold helper.
* ``operators`` - table-level building blocks (tier joins, ranking, allocation,
  spatial joins, detectors, ...), each a function of DataFrames.
* ``plans``     - the named jobs: each reads a folder of tables and composes
  sources and operators with the default game rules.
* ``streaming`` - Structured Streaming forms of the ingest and detector jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with the functions Spark sends to Python workers, so
# executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"
