"""quarry: shop, film, rental, trade-feed, text and stock-ledger jobs as Spark DataFrame plans.

Jobs live in :mod:`quarry.plans` (batch) and :mod:`quarry.streaming`
(restartable streams); reusable pieces are in :mod:`quarry.operators`,
:mod:`quarry.functions` and :mod:`quarry.sources`.

Functions that run in Python workers (the stock ledger, price compounding,
stateful streams) are serialized by value, so executors need only PySpark,
pandas and NumPy, not this package installed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

cloudpickle.register_pickle_by_value(sys.modules[__name__])
