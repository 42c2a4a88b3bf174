"""Warehouse cost monitoring and budget alerts."""

import logging
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from pulseloom.operators import table_costs, usage
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.sources.inputs import empty_table, has_table, read_table
from pulseloom.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

RECENT_DAYS = 10

RECOMMENDATIONS = Table(
    "report_layout_recommendations",
    "The layout rules that each table broke at the latest optimization report",
    """table_name STRING, recommendation_type STRING, priority STRING, issue STRING, recommendation STRING,
    potential_savings STRING""",
)

DAILY_USAGE = Table(
    "report_daily_query_usage",
    "Query usage per day at the latest optimization report",
    """query_date DATE, query_count BIGINT, total_tb_billed DOUBLE, estimated_cost_usd DOUBLE,
    avg_gb_per_query DOUBLE, cache_hit_rate DOUBLE""",
)


class OptimizationReport(NamedTuple):
    """A one-row summary with the underlying layout recommendations and recent daily usage."""

    summary: DataFrame
    recommendations: DataFrame
    recent_usage: DataFrame


class BudgetAlert(Exception):
    """Raised when the monthly quota is exhausted or the job log cannot be read."""


def build_optimization_report(
    warehouse: Warehouse, data_dir: str, as_of: datetime
) -> OptimizationReport:
    """Report storage cost, layout recommendations and 30 days of usage. Usage is zero if there is no job log."""
    spark = warehouse.spark
    table_stats = read_table(spark, data_dir, "table_stats")
    if has_table(spark, data_dir, "job_log"):
        job_log = read_table(spark, data_dir, "job_log")
    else:
        log.warning(
            "There is no job history in %s; reporting storage and layout only.",
            data_dir,
        )
        job_log = empty_table(spark, "job_log")
    recommendations, daily_usage = run_concurrently(
        spark,
        lambda: warehouse.replace(
            RECOMMENDATIONS, table_costs.layout_recommendations(table_stats)
        ),
        lambda: warehouse.replace(DAILY_USAGE, usage.daily_query_usage(job_log, as_of)),
    )
    metrics = (
        table_costs.projected_storage_cost(table_stats)
        .unionByName(
            recommendations.agg(count("*").alias("recommendation_count")),
            allowMissingColumns=True,
        )
        .unionByName(usage.usage_totals(daily_usage), allowMissingColumns=True)
    )
    summary = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
    return OptimizationReport(
        summary,
        recommendations,
        daily_usage.orderBy(desc("query_date")).limit(RECENT_DAYS),
    )


def check_budget(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    quota_tb: float = usage.MONTHLY_QUOTA_TB,
) -> Row:
    """Return the monthly budget status. Raises ``BudgetAlert`` on ALERT or if the job log is unreadable."""
    try:
        status = usage.monthly_budget_status(
            read_table(spark, data_dir, "job_log"), as_of, quota_tb
        ).first()
    except (PySparkException, Py4JJavaError) as error:
        raise BudgetAlert(f"The job log in {data_dir} cannot be read.") from error
    message = f"{status.status}: {status.tb_billed:.2f} of {quota_tb:g} TB billed to {status.query_count} queries."
    if status.status == "ALERT":
        raise BudgetAlert(message)
    log.log(logging.WARNING if status.status == "WARNING" else logging.INFO, message)
    return status
