"""Trade-record ETL, warehouse reports and photo classification for a fruit distributor, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value along with the task functions, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
