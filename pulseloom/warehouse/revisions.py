"""Per-subject revisions, stored in a separate table so that updating a subject does not rewrite other rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from pulseloom.plans.skew import join_lookup
from pulseloom.warehouse.table import Partition, Table


def get_revisions_table(table: Table) -> Table:
    """Return the revisions table for ``table``.

    Each revision is one partition containing the new rows and a marker row for each revised subject.
    """
    return replace(
        table,
        name=f"{table.name}_revisions",
        columns=f"{table.columns}, is_mark BOOLEAN, revision INT",
        partition=Partition("revision", "INT"),
    )


def build_revision(
    df: DataFrame, subjects: DataFrame, revision_number: int
) -> DataFrame:
    """Build a revision that replaces all rows for ``subjects`` with ``df``, which may be empty."""
    markers = subjects.select("subject_id", lit(True).alias("is_mark"))
    return df.unionByName(markers, allowMissingColumns=True).withColumn(
        "revision", lit(revision_number)
    )


def apply_revisions(
    table: Table, base_df: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Replace each revised subject's rows in ``base_df`` with that subject's latest revision."""
    latest_revisions = (
        revisions.filter("is_mark")
        .groupBy("subject_id")
        .agg(F.max("revision").alias("latest"))
    )
    all_versions = base_df.unionByName(
        revisions.filter(isnull("is_mark")), allowMissingColumns=True
    )
    with_latest = join_lookup(
        all_versions, latest_revisions, ["subject_id"], table.time, "left"
    )
    return with_latest.filter("revision <=> latest").select(base_df.columns)
