"""Star schema creation and dimension loading."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from pulseloom.domain import SIGNALS
from pulseloom.operators.roster import clean_roster
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.sources.literals import create_dataframe
from pulseloom.sources.paths import unique_name
from pulseloom.sources.roster_csv import read_clean_roster, write_clean_roster
from pulseloom.warehouse import Table, Warehouse
from pulseloom.warehouse.base_tables import BASE_TABLES, SIGNAL_TYPES, SUBJECTS


def build_signal_dimension(spark: SparkSession) -> DataFrame:
    """Return the rows of the signal type dimension."""
    return create_dataframe(spark, SIGNALS, SIGNAL_TYPES.columns).coalesce(1)


def create_star_schema(warehouse: Warehouse) -> None:
    """Create the six base tables if they do not exist, and seed the signal types once."""
    for table in BASE_TABLES:
        warehouse.create(table)
    warehouse.fill_once(SIGNAL_TYPES, build_signal_dimension(warehouse.spark))


def seed_tables(warehouse: Warehouse, seed_data: Mapping[Table, DataFrame]) -> None:
    """Load each table's initial rows without transformation, skipping tables that are already in use."""
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.fill_once, *entry) for entry in seed_data.items()),
    )


def load_roster(warehouse: Warehouse, roster: DataFrame) -> DataFrame:
    """Clean the roster, export it as CSV and overwrite the subject dimension from that export."""
    export_path = str(warehouse.root / f"exports/subjects/{unique_name()}")
    write_clean_roster(clean_roster(roster), export_path)
    subjects = read_clean_roster(warehouse.spark, export_path)
    return warehouse.replace(
        SUBJECTS, subjects.withColumn("enrollment_date", lit(None).cast("date"))
    )


def upsert_roster(warehouse: Warehouse, roster: DataFrame) -> None:
    """Clean the roster and upsert it into the subject dimension on ``subject_id``."""
    updates_df = clean_roster(roster)
    unchanged_df = warehouse.read(SUBJECTS).join(updates_df, "subject_id", "left_anti")
    warehouse.replace(
        SUBJECTS, unchanged_df.unionByName(updates_df, allowMissingColumns=True)
    )


def count_table_rows(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return each table's row count and its number of non-null partitions (``period_count``)."""

    def get_counts(table: Table) -> DataFrame:
        partition_count = (
            count_distinct(table.partition.name)
            if table.partition
            else lit(0).cast("long")
        )
        return warehouse.scan(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            partition_count.alias("period_count"),
        )

    return reduce(DataFrame.union, map(get_counts, tables))
