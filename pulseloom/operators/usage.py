"""Usage and cost reports based on the warehouse job log. A gigabyte is 2^30 bytes and a terabyte is 2^40."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    next_day,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from pulseloom.functions.numeric import fraction_of_rows
from pulseloom.functions.rules import first_match
from pulseloom.functions.time import utc_date, whole_seconds_between
from pulseloom.plans.skew import time_block

GB = 2**30
TB = 2**40
USD_PER_TB_SCANNED = 6.25
MONTHLY_QUOTA_TB = 1.0
USER_QUOTA_TB = 0.1
QUOTA_WARNING_RATIO = 0.8


def total_bytes(column: str) -> Column:
    """Sum a byte count column as a decimal to avoid overflow."""
    return F.sum(col(column).cast("decimal(28,0)"))


def _sum_billed(bytes_per_unit: int) -> Column:
    return total_bytes("total_bytes_billed").cast("double") / bytes_per_unit


def _filter_recent_jobs(jobs: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return jobs.filter(col("creation_time") >= as_of - timedelta(days=days))


def _filter_select_queries(jobs: DataFrame) -> DataFrame:
    return jobs.filter(
        (col("statement_type") == "SELECT") & (col("job_type") == "QUERY")
    )


def _top_jobs_by_cost(jobs: DataFrame, limit: int) -> DataFrame:
    return jobs.orderBy(desc_nulls_last("total_bytes_billed"), "job_id").limit(limit)


def query_audit(
    jobs: DataFrame,
    as_of: datetime,
    days: int = 7,
    limit: int = 20,
    usd_per_tb: float = USD_PER_TB_SCANNED,
) -> DataFrame:
    """Return the cost, duration and cache status of the most expensive recent successful queries."""
    succeeded = (col("state") == "DONE") & col("error_result").isNull()
    bytes_billed = col("total_bytes_billed")
    bytes_processed = col("total_bytes_processed")
    cost_flag = first_match(
        [(bytes_billed > TB, "EXPENSIVE"), (bytes_billed > 100 * GB, "MODERATE")],
        "EFFICIENT",
    )
    return _top_jobs_by_cost(
        _filter_select_queries(_filter_recent_jobs(jobs, as_of, days)).filter(
            succeeded
        ),
        limit,
    ).select(
        "creation_time",
        "job_id",
        "user_email",
        "query",
        F.round(col("total_slot_ms") / 1000, 2).alias("total_slot_seconds"),
        F.round(bytes_processed / GB, 2).alias("gb_processed"),
        F.round(bytes_billed / GB, 2).alias("gb_billed"),
        F.round(bytes_billed / TB * usd_per_tb, 4).alias("estimated_cost_usd"),
        whole_seconds_between("start_time", "end_time").alias("execution_time_sec"),
        try_divide(bytes_billed, bytes_processed).alias("billing_efficiency"),
        cost_flag.alias("cost_flag"),
        when(col("cache_hit"), "Cache Hit").otherwise("No Cache").alias("cache_status"),
    )


def expensive_queries(
    jobs: DataFrame, as_of: datetime, days: int = 7, limit: int = 10
) -> DataFrame:
    """Return the recent jobs with the most bytes billed, regardless of job type or outcome."""
    gb_billed = (col("total_bytes_billed") / GB).alias("gb_billed")
    return _top_jobs_by_cost(_filter_recent_jobs(jobs, as_of, days), limit).select(
        "job_id", "creation_time", gb_billed, "query"
    )


def daily_query_usage(
    jobs: DataFrame,
    as_of: datetime,
    days: int = 30,
    usd_per_tb: float = USD_PER_TB_SCANNED,
) -> DataFrame:
    """Return the query count, billed volume, cost and cache hit rate per UTC day, latest first."""
    return (
        _filter_select_queries(_filter_recent_jobs(jobs, as_of, days))
        .groupBy(utc_date("creation_time").alias("query_date"))
        .agg(
            count("*").alias("query_count"),
            _sum_billed(TB).alias("total_tb_billed"),
            (_sum_billed(TB) * usd_per_tb).alias("estimated_cost_usd"),
            (avg("total_bytes_billed") / GB).alias("avg_gb_per_query"),
            fraction_of_rows(col("cache_hit")).alias("cache_hit_rate"),
        )
        .orderBy(desc("query_date"))
    )


def usage_totals(daily_usage: DataFrame) -> DataFrame:
    """Aggregate ``daily_query_usage`` into totals and an unweighted mean of the daily cache hit rates."""
    return daily_usage.agg(
        coalesce(F.sum("query_count"), lit(0)).alias("total_queries"),
        *(
            coalesce(F.sum(name), lit(0.0)).alias(name)
            for name in ("total_tb_billed", "estimated_cost_usd")
        ),
        avg("cache_hit_rate").alias("avg_cache_hit_rate"),
    )


def query_cost_anomalies(
    jobs: DataFrame, days: int = 30, stddev_threshold: float = 3
) -> DataFrame:
    """Return the billed volume, most expensive job and an anomaly flag for each day with queries.

    The baseline covers the preceding ``days`` days, counting days without queries as zero. Nothing is flagged until
    the log has that much history. The window is unpartitioned, but processes at most one row per calendar day.
    """
    bytes_billed = coalesce("total_bytes_billed", lit(0)).cast("decimal(28,0)")
    daily_usage = (
        _filter_select_queries(jobs)
        .groupBy(utc_date("creation_time").alias("query_date"))
        .agg(
            count("*").alias("query_count"),
            (F.sum(bytes_billed).cast("double") / TB).alias("tb_billed"),
            F.min(struct(-bytes_billed, "job_id"))["job_id"].alias("top_job_id"),
        )
    )
    date_window = Window.orderBy(unix_date("query_date"))
    prior_volumes = collect_list("tb_billed").over(date_window.rangeBetween(-days, -1))
    has_full_history = (
        datediff("query_date", F.min("query_date").over(date_window)) >= days
    )
    baseline = when(
        has_full_history,
        F.slice(concat(prior_volumes, array_repeat(lit(0.0), days)), 1, days),
    )
    # Sum offsets from the first value so the mean has no floating-point error when all values are equal.
    first_value = col("before")[0]
    mean = col("baseline_tb")
    offset_sum = aggregate("before", lit(0.0), lambda acc, x: acc + (x - first_value))
    sum_of_squares = aggregate(
        "before", lit(0.0), lambda acc, x: acc + F.pow(x - mean, 2)
    )
    is_anomaly = F.abs(col("tb_billed") - mean) > stddev_threshold * col(
        "baseline_stddev_tb"
    )
    return (
        daily_usage.withColumn("before", baseline)
        .withColumn("baseline_tb", first_value + offset_sum / days)
        .withColumn("baseline_stddev_tb", sqrt(sum_of_squares / (days - 1)))
        .select(
            *daily_usage.columns[:3],
            "baseline_tb",
            "baseline_stddev_tb",
            is_anomaly.alias("is_anomaly"),
            "top_job_id",
        )
    )


def weekly_query_usage(jobs: DataFrame, as_of: datetime, days: int = 90) -> DataFrame:
    """Return the GB billed per week across all job types, latest first. Weeks start on Sunday."""
    week_start = date_sub(next_day(utc_date("creation_time"), "Sunday"), 7)
    return (
        _filter_recent_jobs(jobs, as_of, days)
        .groupBy(week_start.alias("week_start"))
        .agg(_sum_billed(GB).alias("gb_billed"))
        .orderBy(desc("week_start"))
    )


def frequent_expensive_queries(
    jobs: DataFrame,
    as_of: datetime,
    days: int = 30,
    usd_per_tb: float = USD_PER_TB_SCANNED,
) -> DataFrame:
    """Return queries that ran more than once, most expensive first, as candidates for materialization."""
    return (
        _filter_select_queries(_filter_recent_jobs(jobs, as_of, days))
        .filter(col("query").isNotNull())
        .groupBy("query")
        .agg(
            count("*").alias("run_count"),
            count_distinct("user_email").alias("user_count"),
            coalesce(_sum_billed(TB), lit(0.0)).alias("tb_billed"),
            coalesce(_sum_billed(TB) * usd_per_tb, lit(0.0)).alias(
                "estimated_cost_usd"
            ),
            fraction_of_rows(col("cache_hit")).alias("cache_hit_rate"),
            F.max("creation_time").alias("last_run"),
        )
        .filter(col("run_count") > 1)
        .orderBy(desc("tb_billed"))
    )


def _budget_status(used_tb: Column, quota_tb: float) -> Column:
    status_rules = [
        (used_tb >= quota_tb, "ALERT"),
        (used_tb >= QUOTA_WARNING_RATIO * quota_tb, "WARNING"),
    ]
    return first_match(status_rules, "HEALTHY").alias("status")


def _month_to_date_queries(jobs: DataFrame, as_of: datetime) -> DataFrame:
    month_start = as_of.astimezone(UTC).replace(
        day=1, hour=0, minute=0, second=0, microsecond=0
    )
    return _filter_select_queries(jobs).filter(col("creation_time") >= month_start)


def _budget_aggregates(quota_tb: float, usd_per_tb: float) -> list[Column]:
    used_tb = coalesce(_sum_billed(TB), lit(0.0))
    return [
        count("*").alias("query_count"),
        used_tb.alias("tb_billed"),
        (used_tb * usd_per_tb).alias("estimated_cost"),
        (used_tb * 100 / quota_tb).alias("quota_used_pct"),
        greatest(quota_tb - used_tb, lit(0.0)).alias("remaining_tb"),
        _budget_status(used_tb, quota_tb),
    ]


def monthly_budget_status(
    jobs: DataFrame,
    as_of: datetime,
    quota_tb: float = MONTHLY_QUOTA_TB,
    usd_per_tb: float = USD_PER_TB_SCANNED,
) -> DataFrame:
    """Compare query usage since the start of the UTC month containing ``as_of`` against the quota."""
    return _month_to_date_queries(jobs, as_of).agg(
        *_budget_aggregates(quota_tb, usd_per_tb)
    )


def user_budget_status(
    jobs: DataFrame,
    as_of: datetime,
    quota_tb: float = USER_QUOTA_TB,
    usd_per_tb: float = USD_PER_TB_SCANNED,
) -> DataFrame:
    """Compare month-to-date usage against the per-user quota, highest first. Jobs with a null user form one row."""
    queries_by_user = _month_to_date_queries(jobs, as_of).groupBy("user_email")
    return queries_by_user.agg(*_budget_aggregates(quota_tb, usd_per_tb)).orderBy(
        desc("tb_billed"), "user_email"
    )


def query_charges(jobs: DataFrame) -> DataFrame:
    """Return the month, creation time and bytes billed of each query that counts against the budget."""
    return _filter_select_queries(jobs).select(
        trunc(utc_date("creation_time"), "month").alias("month_start"),
        "creation_time",
        coalesce("total_bytes_billed", lit(0)).alias("total_bytes_billed"),
    )


def charges_by_block(charges: DataFrame) -> DataFrame:
    """Aggregate ``query_charges`` into a query count and total bytes billed per month and time block."""
    return charges.groupBy(
        "month_start", time_block("creation_time").alias("block")
    ).agg(
        count("*").alias("query_count"),
        total_bytes("total_bytes_billed").alias("total_bytes_billed"),
    )


def _threshold_conditions(quota_tb: float) -> dict[str, Column]:
    """Return the warning and alert conditions on ``billed_so_far``, keyed by output timestamp column."""
    used_tb = col("billed_so_far").cast("double") / TB
    return {
        "warning_at": used_tb >= QUOTA_WARNING_RATIO * quota_tb,
        "alert_at": used_tb >= quota_tb,
    }


def find_threshold_crossings(
    block_totals: DataFrame, quota_tb: float = MONTHLY_QUOTA_TB
) -> DataFrame:
    """Find the blocks in ``charges_by_block`` where each budget threshold is first reached (at most two per month).

    ``billed_before`` holds the month's cumulative bytes billed before the block.
    """
    month_window = Window.partitionBy("month_start")
    first_blocks = (
        F.min(when(reached, col("block"))).over(month_window)
        for reached in _threshold_conditions(quota_tb).values()
    )
    return (
        block_totals.withColumn(
            "billed_so_far",
            F.sum("total_bytes_billed").over(month_window.orderBy("block")),
        )
        .withColumn("crosses", col("block").isin(*first_blocks))
        .filter("crosses")
        .select(
            "block",
            (col("billed_so_far") - col("total_bytes_billed")).alias("billed_before"),
        )
    )


def budget_history(
    block_totals: DataFrame,
    crossings: DataFrame,
    charges: DataFrame,
    quota_tb: float = MONTHLY_QUOTA_TB,
) -> DataFrame:
    """Return monthly usage and budget status, with the times the warning threshold and quota were first reached.

    Totals come from ``charges_by_block``. ``charges`` only needs to cover the blocks from ``find_threshold_crossings``.
    """
    block_running_total = total_bytes("total_bytes_billed").over(
        Window.partitionBy("block").orderBy("creation_time")
    )
    crossing_times = (
        charges.withColumn("block", time_block("creation_time"))
        .join(crossings, "block")
        .withColumn("billed_so_far", col("billed_before") + block_running_total)
        .groupBy("month_start")
        .agg(
            *(
                F.min(when(reached, col("creation_time"))).alias(name)
                for name, reached in _threshold_conditions(quota_tb).items()
            )
        )
    )
    monthly_totals = block_totals.groupBy("month_start").agg(
        F.sum("query_count").alias("query_count"),
        _sum_billed(TB).alias("tb_billed"),
        _budget_status(_sum_billed(TB), quota_tb),
    )
    return monthly_totals.join(crossing_times, "month_start", "left")
