"""Warehouse storage and query cost reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs import monitoring
from pulseloom.operators import table_costs, usage
from pulseloom.queries import AS_OF
from pulseloom.sources.inputs import read_table
from pulseloom.warehouse import Warehouse


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and size of each table."""
    return table_costs.table_sizes(read_table(spark, data_dir, "table_stats"))


def storage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage cost and full-scan cost of each non-empty table."""
    return table_costs.storage_costs(read_table(spark, data_dir, "table_stats"))


def projected_storage_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly cost of all tables in active and in long-term storage."""
    return table_costs.projected_storage_cost(
        read_table(spark, data_dir, "table_stats")
    )


def layout_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tables that lack partitioning, clustering or a required partition filter."""
    return table_costs.layout_recommendations(
        read_table(spark, data_dir, "table_stats")
    )


def query_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 most expensive successful queries of the last seven days."""
    return usage.query_audit(read_table(spark, data_dir, "job_log"), as_of)


def expensive_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten jobs by bytes billed over the last seven days."""
    return usage.expensive_queries(read_table(spark, data_dir, "job_log"), as_of)


def frequent_expensive_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return queries run repeatedly in the last 30 days, with the total cost per query text."""
    return usage.frequent_expensive_queries(
        read_table(spark, data_dir, "job_log"), as_of
    )


def daily_query_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return daily query count, data volume, cost and cache hit rate for the last 30 days."""
    return usage.daily_query_usage(read_table(spark, data_dir, "job_log"), as_of)


def usage_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total query count, data volume and cost, and the mean daily cache hit rate, for the last 30 days."""
    return usage.usage_totals(daily_query_usage(spark, data_dir, as_of))


def query_cost_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with anomalous billed volume versus the prior 30 days, each with its most expensive job."""
    return usage.query_cost_anomalies(read_table(spark, data_dir, "job_log"))


def weekly_query_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return weekly billed volume for the last 90 days."""
    return usage.weekly_query_usage(read_table(spark, data_dir, "job_log"), as_of)


def monthly_budget_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare month-to-date query volume with the quota. ``jobs.monitoring.check_budget`` fails on an alert."""
    return usage.monthly_budget_status(read_table(spark, data_dir, "job_log"), as_of)


def user_budget_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    quota_tb: float = usage.USER_QUOTA_TB,
) -> DataFrame:
    """Compare each user's month-to-date query volume with a per-user quota, to find who caused a budget alert."""
    return usage.user_budget_status(
        read_table(spark, data_dir, "job_log"), as_of, quota_tb
    )


def optimization_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Summarize storage cost, layout findings and usage in one row, and persist the findings and daily usage."""
    return monitoring.build_optimization_report(
        Warehouse(spark, warehouse_dir), data_dir, as_of
    ).summary
