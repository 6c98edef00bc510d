"""riskline: transaction risk scoring on Spark tables and streams.

Decodes JSON transaction and payment topics, derives calendar and per-user
history features, trains and applies a random forest and an isolation forest,
blends them into one risk score with an amount rule as fallback, and reports
on the scored table. Every job is a DataFrame plan; the only Python that runs
inside tasks is the vectorised tree walk and the per-tree isolation growth.
"""

import sys

from pyspark import cloudpickle

# Functions shipped to Python workers (tree walkers, grouped tree growth) are
# pickled by value so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
