"""Fantasy football feeds, tables, reports and squad recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with their task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
