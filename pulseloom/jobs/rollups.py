"""Fact table aggregates that are maintained incrementally from new files only.

Progress is tracked as a per-date checksum of the processed files' names and modification times. An event-time
watermark would not work, because a load can contain arbitrarily late rows. Files written since the last run are
aggregated and appended. If a date's older files no longer match its checksum, because some were rewritten, removed
or committed late, that date is fully recomputed.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lit,
    regexp_extract,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from pulseloom.domain import EARLIEST_VALID_TIME, TIMESTAMP
from pulseloom.operators import cohorts, stress
from pulseloom.operators.minute_totals import (
    merged_totals,
    minute_figures,
    totals_of_samples,
)
from pulseloom.operators.timeseries import (
    DAILY_KEY,
    with_measurement_date,
    filter_since,
)
from pulseloom.plans.concurrency import run_concurrently
from pulseloom.plans.scratch import materialize, scratch_scope
from pulseloom.sources.literals import create_dataframe
from pulseloom.sources.paths import escape_glob
from pulseloom.warehouse import MergedTable, Partition, Table, Warehouse
from pulseloom.warehouse.derived_tables import MINUTE_TOTAL_COLUMNS, SESSION_COLUMNS

FIRST_VALID_DAY = EARLIEST_VALID_TIME.date()

_DATE_PARTITION = Partition("measurement_date")
_PROGRESS_COLUMNS = (
    "measurement_date DATE, file_checksum BIGINT, written_until BIGINT, batch_id BIGINT"
)


@dataclass(frozen=True)
class Rollup:
    """A date-partitioned table, its partial aggregate expressions, and a function selecting the input fact rows."""

    table: MergedTable
    of_samples: Callable[[], list[Column]]
    samples: Callable[[DataFrame], DataFrame] = lambda fact: fact

    @property
    def progress(self) -> Table:
        return Table(
            f"{self.table.name}_progress",
            f"The fact files counted in {self.table.name}",
            _PROGRESS_COLUMNS,
        )

    def catch_up(
        self, warehouse: Warehouse, fact: DataFrame, start_date: date = FIRST_VALID_DAY
    ) -> None:
        """Update the rollup to cover ``fact`` from ``start_date`` onward. ``fact`` must be a plain Parquet scan."""
        catch_up(warehouse, fact, {self: start_date})


def _file_modified_micros() -> Column:
    return unix_micros("_metadata.file_modification_time")


def _list_fact_files(fact: DataFrame) -> DataFrame:
    """List the fact table's files by ``day``, with a ``file`` hash and a ``written_at`` time.

    Date-partitioned files are dated from their paths without being opened. Other files are dated from their rows.
    """
    file_columns = (
        xxhash64("_metadata.file_name", _file_modified_micros()).alias("file"),
        _file_modified_micros().alias("written_at"),
    )
    if _DATE_PARTITION.name not in fact.columns:
        return (
            with_measurement_date(fact)
            .select(col(_DATE_PARTITION.name).alias("day"), *file_columns)
            .distinct()
        )
    patterns = [escape_glob(unquote(uri)) for uri in fact.inputFiles()]
    day = regexp_extract("path", f".*/{_DATE_PARTITION.name}=([^/]+)/", 1).try_cast(
        "date"
    )
    return (
        fact.sparkSession.read.format("binaryFile")
        .load(patterns)
        .select(day.alias("day"), *file_columns)
    )


class _Backlog:
    """A rollup's pending work: ``outdated`` dates to recompute and ``grown`` dates with new files to append."""

    def __init__(self, warehouse: Warehouse, rollup: Rollup, files: DataFrame):
        self.warehouse = warehouse
        self.rollup = rollup
        self.parts = rollup.table.parts
        progress = (
            warehouse.read(rollup.progress).collect()
            if warehouse.exists(rollup.progress)
            else []
        )
        stored_checksums = {row.measurement_date: row.file_checksum for row in progress}
        self.batch_id = 1 + max((row.batch_id for row in progress), default=0)
        self.counted_until = max((row.written_until for row in progress), default=None)
        old_file_hash = when(~self.is_new(col("written_at")), col("file"))
        self.listing = (
            files.groupBy("day")
            .agg(bit_xor("file"), F.max("written_at"), bit_xor(old_file_hash))
            .collect()
        )
        old_file_checksums = {day: checksum for day, *_, checksum in self.listing}
        self.outdated = {
            day
            for day in old_file_checksums.keys() | stored_checksums.keys()
            if old_file_checksums.get(day) != stored_checksums.get(day)
        }
        if warehouse.exists(self.parts):
            uncommitted_df = warehouse.scan(self.parts).filter(
                col("batch_id") >= self.batch_id
            )
            self.outdated |= set(_DATE_PARTITION.values_in(uncommitted_df))
        self.grown = {
            day
            for day, checksum, *_ in self.listing
            if checksum != stored_checksums.get(day)
        } - self.outdated

    def is_new(self, written_at: Column) -> Column:
        return (
            lit(True) if self.counted_until is None else written_at > self.counted_until
        )

    def store(self, df: DataFrame, is_new: Column, agg_exprs: list[Column]) -> None:
        """Aggregate the pending rows of ``df`` with ``agg_exprs``, write the result, then record progress."""

        def aggregate(condition: Column) -> DataFrame:
            grouped = df.filter(condition).groupBy(*self.parts.sort_by)
            return grouped.agg(
                *agg_exprs, lit(self.batch_id).cast("long").alias("batch_id")
            )

        if self.outdated:
            self.warehouse.rewrite(
                self.parts,
                aggregate(_DATE_PARTITION.is_in(self.outdated)),
                self.outdated,
            )
        if self.grown:
            self.warehouse.append(
                self.parts, aggregate(_DATE_PARTITION.is_in(self.grown) & is_new)
            )
        progress_rows = [(*row[:3], self.batch_id) for row in self.listing]
        progress_df = create_dataframe(
            self.warehouse.spark, progress_rows, _PROGRESS_COLUMNS
        )
        self.warehouse.replace(self.rollup.progress, progress_df.coalesce(1))


def _process_backlogs(samples: DataFrame, backlogs: list[_Backlog]) -> None:
    """Process ``backlogs`` in one pass over ``samples``.

    Multiple backlogs share a pre-aggregation over the union of their grouping keys.
    """
    if len(backlogs) == 1:
        (backlog,) = backlogs
        backlog.store(
            samples,
            backlog.is_new(_file_modified_micros()),
            backlog.rollup.of_samples(),
        )
        return
    backlogs_by_flag = {f"new_to_{backlog.parts.name}": backlog for backlog in backlogs}
    is_new_flags = {
        flag: backlog.is_new(_file_modified_micros())
        for flag, backlog in backlogs_by_flag.items()
    }
    stale_dates = {day for backlog in backlogs for day in backlog.outdated}
    append_dates = {day for backlog in backlogs for day in backlog.grown} - stale_dates
    # Keep the filters separate: a single combined predicate could not prune the older files of append-only dates.
    conditions = (
        _DATE_PARTITION.is_in(stale_dates),
        _DATE_PARTITION.is_in(append_dates) & reduce(or_, is_new_flags.values()),
    )
    pending_df = reduce(
        DataFrame.union,
        (
            samples.filter(condition).withColumns(is_new_flags)
            for condition in conditions
        ),
    )
    group_keys = dict.fromkeys(
        key for backlog in backlogs for key in backlog.parts.sort_by
    )
    agg_exprs = (expr for backlog in backlogs for expr in backlog.rollup.of_samples())
    with scratch_scope():
        totals = materialize(
            pending_df.groupBy(*group_keys, *is_new_flags).agg(*agg_exprs)
        )
        write_tasks = (
            partial(b.store, totals, col(flag), b.rollup.table.totals())
            for flag, b in backlogs_by_flag.items()
        )
        run_concurrently(samples.sparkSession, *write_tasks)


def catch_up(
    warehouse: Warehouse, fact: DataFrame, start_dates: Mapping[Rollup, date]
) -> None:
    """Update each rollup to cover ``fact`` from its start date onward. Rollups with the same input share one scan."""
    fact = filter_since(fact, datetime.combine(min(start_dates.values()), time(), UTC))
    files = _list_fact_files(fact)
    backlogs_by_selector = defaultdict(list)
    backlog_tasks = (
        partial(_Backlog, warehouse, r, files.filter(col("day") >= day))
        for r, day in start_dates.items()
    )
    for backlog in run_concurrently(warehouse.spark, *backlog_tasks):
        if backlog.outdated or backlog.grown:
            backlogs_by_selector[backlog.rollup.samples].append(backlog)
    for select_samples, backlogs in backlogs_by_selector.items():
        _process_backlogs(select_samples(with_measurement_date(fact)), backlogs)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _finalize_daily_summaries(totals: DataFrame) -> DataFrame:
    return totals.select(
        *DAILY_KEY,
        "measurement_count",
        try_divide("value_sum", "value_count").alias("avg_value"),
    )


DAILY_SUMMARIES = Rollup(
    MergedTable(
        "mv_daily_summaries",
        Table(
            "mv_daily_summary_parts",
            "Row counts and value sums per recent day, subject, session type and signal",
            """measurement_date DATE, subject_id STRING, session_type STRING, signal_type STRING,
            measurement_count BIGINT, value_count BIGINT, value_sum DOUBLE, batch_id BIGINT""",
            _DATE_PARTITION,
            sort_by=DAILY_KEY,
        ),
        lambda: _sum_columns("measurement_count", "value_count", "value_sum"),
        _finalize_daily_summaries,
    ),
    lambda: [
        count("*").alias("measurement_count"),
        count("value").alias("value_count"),
        F.sum("value").alias("value_sum"),
    ],
)

MINUTE_TOTALS = Rollup(
    MergedTable(
        "mv_minute_signals",
        Table(
            "mv_minute_parts",
            "Mergeable totals of the stress signals per session and minute",
            f"measurement_date DATE, {SESSION_COLUMNS}, time_window TIMESTAMP, {MINUTE_TOTAL_COLUMNS}, batch_id BIGINT",
            _DATE_PARTITION,
            sort_by=(_DATE_PARTITION.name, *stress.MINUTE_KEY),
        ),
        merged_totals,
        minute_figures,
    ),
    totals_of_samples,
    stress.minute_samples,
)

SESSION_DAYS = Rollup(
    MergedTable(
        "mv_session_days",
        Table(
            "mv_session_day_parts",
            "The volume of each session per day, with a checksum of its samples",
            """measurement_date DATE, subject_id STRING, session_id STRING, rows BIGINT, hr_rows BIGINT,
            eda_rows BIGINT, first TIMESTAMP, last TIMESTAMP, checksum BIGINT, batch_id BIGINT""",
            _DATE_PARTITION,
            sort_by=(_DATE_PARTITION.name, "subject_id", "session_id"),
        ),
        lambda: [
            *_sum_columns("rows", "hr_rows", "eda_rows", "checksum"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        ],
    ),
    lambda: [
        *cohorts.volume_aggregates(),
        F.sum(F.hash("session_type", "signal_type", TIMESTAMP, "value")).alias(
            "checksum"
        ),
    ],
)

ROLLUPS = (DAILY_SUMMARIES, MINUTE_TOTALS, SESSION_DAYS)
