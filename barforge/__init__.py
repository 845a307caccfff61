"""barforge: a Spark warehouse for daily stock and ETF bars.

Layers (bronze, current bronze, silver, gold), month-bounded volume and price
features, a volume forest, request scoring, audits and streams, all as Spark
DataFrame, MLlib and Structured Streaming jobs.  See ``barforge.catalog`` for
ready-to-run jobs and ``barforge.plans`` for the warehouse and model jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Tasks get this package's functions with their code, so executors need no copy of it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
