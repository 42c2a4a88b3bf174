"""Builders for small test inputs. All subjects and readings are synthetic."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.sources.paths import unique_name
from pulseloom.sources.schemas import SCHEMAS

START = datetime(2025, 2, 15, 10, 0, tzinfo=UTC)
EPOCH = int(START.timestamp())
DAY = 86_400


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def sample(
    signal: str,
    seconds: float,
    value: float | None,
    subject="S1",
    kind="STRESS",
    **overrides,
) -> dict:
    return {
        "measurement_id": f"{subject}_{kind}_{signal}_{seconds}",
        "subject_id": subject,
        "session_id": f"{subject}_{kind}",
        "measurement_timestamp": timestamp_at(seconds),
        "signal_type": signal,
        "value": value,
        "session_type": kind,
        "data_quality_flag": "VALID",
        "loaded_at": START,
    } | overrides


def make_series(
    signal: str, values: Iterable, start: float = 0, step: float = 1, **sample_kwargs
) -> list[dict]:
    return [
        sample(signal, start + index * step, value, **sample_kwargs)
        for index, value in enumerate(values)
    ]


def session(subject="S1", kind="STRESS", start: float | None = 0) -> dict:
    start_time = None if start is None else timestamp_at(start)
    return {
        "session_id": f"{subject}_{kind}",
        "subject_id": subject,
        "session_type": kind,
        "session_date": start_time and start_time.date(),
        "session_start_time": start_time,
    }


def make_upload(path: str, *lines: object, ending: str = "\n") -> dict:
    return {
        "path": path,
        "modified_at": timestamp_at(DAY),
        "content": "".join(f"{line}{ending}" for line in lines),
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_input_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append the given rows to each named table in ``data_dir`` as a new Parquet file."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), table_dir / f"{unique_name()}.parquet"
        )
    return str(data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_single_record(df: DataFrame) -> dict:
    (record,) = collect_records(df)
    return record


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted in ascending order with nulls first."""
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns).orderBy(*columns))
    ]


def collect_as_map(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_tuples(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} is repeated"
    return dict(pairs)
