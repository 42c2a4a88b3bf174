"""Read and write the upload folder inventory as JSON, nested by session type and sorted by subject."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from pulseloom.plans.scratch import materialize

_SCHEMA = """
    session_type STRING,
    subjects ARRAY<STRUCT<
        subject_id: STRING, files_found: BIGINT, files_expected: BIGINT, missing_files: ARRAY<STRING>,
        known_issue: STRING, quality: STRING, total_size_mb: DOUBLE>>"""


def write_inventory(inventory: DataFrame, path: str, page_size: int = 10_000) -> None:
    """Write JSON Lines records ``{"session_type": ..., "subjects": [...]}`` to a new folder.

    Large session types are paginated across lines, in order, with at most ``page_size`` folders per line.
    """
    sorted_inventory = materialize(
        inventory.orderBy("session_type", "subject_id").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    detail_columns = [
        name for name in inventory.columns if name not in ("session_type", "subject_id")
    ]
    pages = sorted_inventory.groupBy(
        "session_type", expr(f"place div {page_size:d}").alias("page")
    ).agg(
        sort_array(collect_list(struct("subject_id", *detail_columns))).alias(
            "subjects"
        )
    )
    pages.orderBy("session_type", "page").drop("page").write.json(
        path, ignoreNullFields=False
    )


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_inventory`` and flatten it to one row per session folder."""
    return spark.read.json(path, _SCHEMA, mode="FAILFAST").select(
        "session_type", inline("subjects")
    )
