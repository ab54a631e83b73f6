"""Named queries and jobs over a directory of input tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Those that write output use a new directory under
`spark.checkpoint.dir`; batch jobs take an `out_dir` instead. The `sql` directory contains plain SQL equivalents of
most queries, as an independent check.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobloom.queries import cleaning, collection, learning, loading, reports, streams
