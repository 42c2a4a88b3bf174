"""Table definitions: schema, partitioning and sort order."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod
from pyspark.sql.types import StructType

from pulseloom.functions.time import utc_date
from pulseloom.plans.bulk import with_write_task
from pulseloom.plans.skew import time_block

SUBJECT_BUCKETS = 16


def to_sql_literal(value: object) -> str:
    """Format ``value`` as an escaped Spark SQL string literal, or NULL for ``None``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Partition:
    """A partition column: either one of the table's columns, or computed from them by ``derive``."""

    name: str
    data_type: str = "DATE"
    derive: Callable[[], Column] | None = None

    @classmethod
    def by_date(cls, name: str, timestamp_column: str) -> "Partition":
        return cls(name, "DATE", lambda: utc_date(timestamp_column))

    @classmethod
    def by_subject(cls) -> "Partition":
        """Partition by subject hash bucket, for tables that are updated by subject rather than by date."""
        return cls(
            "subject_bucket",
            "INT",
            lambda: pmod(F.hash("subject_id"), lit(SUBJECT_BUCKETS)),
        )

    def is_in(self, values: Collection) -> Column:
        """Build a predicate that matches the given partition ``values`` and allows partition pruning."""
        literals = ", ".join(
            f"CAST({to_sql_literal(value)} AS {self.data_type})" for value in values
        )
        predicate = expr(f"{self.name} IN ({literals})" if values else "false")
        return predicate | isnull(self.name) if None in values else predicate

    def values_in(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``. They are dates or buckets, so the result is bounded."""
        column = col(self.name) if self.name in df.columns else self.derive()
        return [value for (value,) in df.select(column).distinct().collect()]


@dataclass(frozen=True)
class Table:
    """A table definition. ``columns`` is a DDL schema string in which NOT NULL marks a required column.

    Rows are sorted by ``sort_by`` within each file, so that filters on those columns skip row groups.
    ``time`` names the timestamp column used to salt skewed join keys.
    ``per_sample`` tables have one row per sample and are written with the ``plans.bulk`` settings.
    """

    name: str
    description: str
    columns: str
    partition: Partition | None = None
    sort_by: tuple[str, ...] = ()
    time: str | None = None
    per_sample: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def stored_columns(self) -> str:
        if self.partition and self.partition.derive:
            return f"{self.columns}, {self.partition.name} {self.partition.data_type}"
        return self.columns

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the stored columns.

        A null in a required column fails the job, since the Parquet write would not enforce NOT NULL.
        """
        validated_df = df.selectExpr(
            *(
                (
                    column.name
                    if column.nullable
                    else f"coalesce({column.name}, raise_error('{self.name}.{column.name} is null')) AS {column.name}"
                )
                for column in self.schema
            )
        )
        if self.partition and self.partition.derive:
            return validated_df.withColumn(self.partition.name, self.partition.derive())
        return validated_df

    def with_write_task(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the stored columns of ``df`` with a write task ID, and the number of tasks.

        A series is split across tasks only at time block boundaries.
        """
        clustering_keys = [
            time_block(name) if name == self.time else name for name in self.sort_by
        ]
        return with_write_task(self.conform(df), self.partition.name, clustering_keys)
