"""tarifa: a Spark job library that turns a corpus of messy supplier price lists into
clean product tables with per-file quality reports.

Each input file (a scanned workbook or a raw CSV upload) has its own layout. The library
finds every sheet's header, names its columns, maps them to a product taxonomy, normalizes
prices, tax rates, barcodes, units and text, enriches categories, validates products and
reports duplicates, all as DataFrame jobs keyed by ``file_id``.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run on executors (pandas UDFs, mapInPandas bodies)
# travel with the task by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
