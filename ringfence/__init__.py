"""Access-filtered retrieval and question answering on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side helpers by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
