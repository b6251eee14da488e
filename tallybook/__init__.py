"""tallybook: a transaction ledger on Spark.

Settles feeds of deposits, withdrawals, disputes, resolves and chargebacks into
per-client balances with exact decimal arithmetic, as batch DataFrame
operators and as Structured Streaming jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python code that runs inside tasks (the withdrawal scan, the streaming state
# processors) is shipped by value with each task, so executors need no
# installation of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
