"""Table cost estimates and layout recommendations based on warehouse catalog statistics."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from pulseloom.functions.rules import first_match
from pulseloom.operators.usage import GB, TB, USD_PER_TB_SCANNED, total_bytes

USD_PER_GB_MONTH = 0.02
USD_PER_GB_MONTH_LONG_TERM = 0.01

# Maps each table name prefix to its category.
TABLE_CATEGORIES = {
    "dim": "Dimension",
    "fact": "Fact",
    "derived": "Derived",
    "analytics": "Analytics",
}


class LayoutRecommendation(NamedTuple):
    """Recommendation reported for a table that violates a layout rule."""

    recommendation_type: str
    priority: str
    issue: str
    recommendation: str
    potential_savings: str


# Maps the SQL predicate that detects each layout violation to its recommendation.
LAYOUT_RULES = {
    "row_count > 100000 AND NOT partitioned": LayoutRecommendation(
        "PARTITIONING",
        "HIGH",
        "Large table without partitioning",
        "Partition by the date that queries filter on",
        "A query on a few days skips all other days",
    ),
    "row_count > 10000 AND NOT clustered": LayoutRecommendation(
        "CLUSTERING",
        "MEDIUM",
        "No clustering configured",
        "Cluster by the columns that queries filter on most",
        "A selective query skips most blocks",
    ),
    "partitioned AND require_partition_filter IS NOT TRUE": LayoutRecommendation(
        "PARTITION_FILTER",
        "LOW",
        "Partition filter not required",
        "Require a filter on the partition column",
        "No full scan by accident",
    ),
}


def table_sizes(table_stats: DataFrame) -> DataFrame:
    """Return the row count and size in MB of every table and view, sorted by name."""
    size_mb = F.round(col("size_bytes") / 2**20, 2).alias("size_mb")
    return table_stats.select("table_name", "table_type", "row_count", size_mb).orderBy(
        "table_name"
    )


def storage_costs(
    table_stats: DataFrame,
    usd_per_gb_month: float = USD_PER_GB_MONTH,
    usd_per_tb: float = USD_PER_TB_SCANNED,
) -> DataFrame:
    """Estimate the monthly storage cost and full scan cost of each non-empty table, largest first."""
    size_bytes = col("size_bytes")
    table_name = col("table_name")
    category_rules = (
        (table_name.like(f"{prefix}_%"), category)
        for prefix, category in TABLE_CATEGORIES.items()
    )
    return (
        table_stats.filter(col("row_count") > 0)
        .orderBy(size_bytes.desc_nulls_last(), table_name)
        .select(
            table_name,
            "row_count",
            F.round(size_bytes / GB, 2).alias("size_gb"),
            F.round(size_bytes / GB * usd_per_gb_month, 4).alias(
                "monthly_storage_cost_usd"
            ),
            F.round(size_bytes / TB * usd_per_tb, 4).alias("full_scan_cost_usd"),
            first_match(category_rules, "Other").alias("table_category"),
        )
    )


def projected_storage_cost(
    table_stats: DataFrame,
    usd_per_gb_month: float = USD_PER_GB_MONTH,
    usd_per_gb_month_long_term: float = USD_PER_GB_MONTH_LONG_TERM,
) -> DataFrame:
    """Return the total size of all tables and the monthly cost at active and long-term storage rates."""
    total_gb = total_bytes("size_bytes").cast("double") / GB
    return table_stats.agg(
        total_gb.alias("total_storage_gb"),
        (total_gb * usd_per_gb_month).alias("monthly_storage_cost"),
        (total_gb * usd_per_gb_month_long_term).alias("monthly_long_term_storage_cost"),
    )


def layout_recommendations(table_stats: DataFrame) -> DataFrame:
    """Return one recommendation per non-empty table and violated layout rule."""
    layout_flags = {
        "partitioned": coalesce(col("partitioning_type") != "", lit(False)),
        "clustered": coalesce(size("clustering_ordinal_positions") > 0, lit(False)),
    }
    recommendations = (
        when(
            expr(predicate),
            struct(
                *(lit(text).alias(name) for name, text in details._asdict().items())
            ),
        )
        for predicate, details in LAYOUT_RULES.items()
    )
    return (
        table_stats.filter(col("row_count") > 0)
        .withColumns(layout_flags)
        .select("table_name", inline(array_compact(array(*recommendations))))
    )
