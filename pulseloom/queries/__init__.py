"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that persist results also take ``warehouse_dir``. If it is omitted, they create a new warehouse under
the shared checkpoint directory. Jobs with a lookback window take their reference time as ``as_of``.
"""

from datetime import UTC, datetime

# End of data collection, used as the jobs' default reference time.
AS_OF = datetime(2025, 2, 21, tzinfo=UTC)
