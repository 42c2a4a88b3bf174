"""DataFrame size estimates for broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame


def _plan_input_bytes(plan) -> int:
    leaves = plan.collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables of ``df``."""
    return _plan_input_bytes(df._jdf.queryExecution().optimizedPlan())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is Spark's estimate, which is the file size for a stored table. For a join Spark multiplies
    the sizes of its sides; since joins here only look rows up, the size of all inputs counts if that is less.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(plan.stats().sizeInBytes()) <= threshold
        or _plan_input_bytes(plan) <= threshold
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split before expensive per-row work. Larger inputs are unchanged."""
    if is_broadcastable(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Co-locate rows by ``columns`` before a write to reduce the number of files per partition.

    The rebalance hint splits skewed keys across several tasks. It would also coalesce a small input into one
    task that writes every file sequentially, so small inputs are repartitioned across all cores instead.
    """
    if is_broadcastable(df):
        return df.repartition(
            2 * df.sparkSession.sparkContext.defaultParallelism, *columns
        )
    return df.hint("rebalance", *columns)
