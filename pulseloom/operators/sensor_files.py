"""Parse and validate raw sensor files.

Line 1 of a file holds its start time and line 2 its sample rate in Hz. Each data line holds one value, three
for ACC, or an offset and an interval for IBI. Files are accepted or rejected as a whole.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    explode,
    forall,
    format_string,
    get,
    least,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from pulseloom.domain import (
    ACCELERATION_AXES,
    EARLIEST_VALID_TIME,
    FOLDER_KEY,
    NOMINAL_RATES_HZ,
)
from pulseloom.functions.rules import first_match, map_lookup
from pulseloom.functions.text import (
    SPACE,
    field,
    line_chunks,
    line_count,
    parse_checked_number,
    parse_number,
    parse_time,
    split_lines,
    remove_blank_lines,
)
from pulseloom.functions.time import MINUTE, seconds_between, try_add_seconds
from pulseloom.operators.inventory import filter_session_files
from pulseloom.plans.sizing import is_broadcastable, repartition_if_small

FILE_SIGNALS = ("BVP", "EDA", "TEMP", "ACC", "HR", "IBI")
SINGLE_VALUE_SIGNALS = ("BVP", "EDA", "TEMP", "HR")

LINES_PER_CHUNK = 50_000
LARGE_FILE_BYTES = 8 * 2**20

# Plausible range of a data line's first field: the sensor's measurement range, or the offset in seconds for IBI.
_FIRST_FIELD_RANGES = {
    "BVP": (-2048, 2048),
    "EDA": (0, 100),
    "TEMP": (-40, 115),
    "ACC": (-512, 512),
    "HR": (0, 300),
    "IBI": (0, 1_000_000),
}
_FILE_RATES_HZ = {**NOMINAL_RATES_HZ, "ACC": NOMINAL_RATES_HZ["ACC_X"]}

_MISSING_VALUE_PATTERN = rf"(?i)\A{SPACE}*+(?:nan)?{SPACE}*+\z"
_PLAIN_NUMBER_PATTERN = r"-?\d{1,20}+(?:\.\d++)?+"
# Matches any line other than plain numbers separated by at most %d commas. The limit is substituted per file.
_NONSTANDARD_LINE_PATTERN = (
    rf"(?md)^(?!{_PLAIN_NUMBER_PATTERN}(?:,{_PLAIN_NUMBER_PATTERN}){{0,%d}}+\r?$).+"
)


def filter_signal_files(files: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return the ``<signal>.csv`` files directly inside a session folder, with their keys and ``signal``."""
    signal_files = filter_session_files(files).filter(
        col("file_name").isin([f"{name}.csv" for name in signals])
    )
    return signal_files.withColumn("signal", substring_index("file_name", ".", 1))


def _decode_files(files: DataFrame, signals: Sequence[str]) -> DataFrame:
    text = remove_blank_lines("content").alias("text")
    return repartition_if_small(filter_signal_files(files, signals)).select(
        "path", *FOLDER_KEY, "signal", "modified_at", text
    )


def _parse_headers(
    files: DataFrame, signals: Sequence[str] = FILE_SIGNALS
) -> DataFrame:
    """Parse the two header lines of each sensor file and put the remaining text in ``body``."""
    first_line, second_line, body = (get("parts", i) for i in range(3))
    raw_cols = {
        "first_line": first_line,
        "start_text": field(first_line, 1),
        "rate_text": field(second_line, 1),
        "body": body,
    }
    header_cols = {
        "start_time": parse_time("start_text"),
        "sample_rate_hz": parse_number("rate_text"),
    }
    split_files = _decode_files(files, signals).withColumn(
        "parts", split("text", "\n", 3)
    )
    return split_files.withColumns(raw_cols).withColumns(header_cols)


def _is_ibi_file() -> Column:
    return col("signal") == "IBI"


def _count_commas(line: Column) -> Column:
    return size(split(line, ",")) - 1


def _all_lines_parseable(text_col: str) -> Column:
    """Check that no line has more fields than the file's first line and each field is numeric, empty or ``nan``.

    IBI lines also require an offset. Nearly all lines contain only plain numbers, so a single regex pass
    extracts the nonstandard lines and only those are validated field by field.
    """
    max_commas = _count_commas(col("first_line"))

    def is_valid_field(text: Column) -> Column:
        return text.rlike(_MISSING_VALUE_PATTERN) | parse_number(text).isNotNull()

    def is_valid_line(line: Column) -> Column:
        has_required_offset = ~_is_ibi_file() | ~field(line, 1).rlike(
            _MISSING_VALUE_PATTERN
        )
        return (
            (_count_commas(line) <= max_commas)
            & forall(split(line, ","), is_valid_field)
            & has_required_offset
        )

    nonstandard_pattern = format_string(
        _NONSTANDARD_LINE_PATTERN, least(max_commas, lit(len(ACCELERATION_AXES) - 1))
    )
    return forall(regexp_extract_all(text_col, nonstandard_pattern, 0), is_valid_line)


def sensor_headers(files: DataFrame) -> DataFrame:
    """Return each sensor file's start time and sample rate, null if missing or unparseable. IBI files have no rate."""
    rate = when(~_is_ibi_file(), col("sample_rate_hz")).alias("sample_rate_hz")
    return _parse_headers(files).select(
        "path", *FOLDER_KEY, "signal", "start_time", rate
    )


def _with_line_stats(files: DataFrame) -> DataFrame:
    """Add statistics for ``body``: the line count, whether all lines parse, and the min and max IBI offsets."""
    first_fields = regexp_extract_all(
        when(_is_ibi_file(), col("body")), lit(r"([^,\n]*+)[^\n]*+\n"), 1
    )
    return files.withColumn(
        "offsets", transform(first_fields, parse_checked_number)
    ).select(
        *files.columns,
        line_count("body").cast("long").alias("lines"),
        _all_lines_parseable("body").alias("readable"),
        array_min("offsets").alias("least_offset"),
        array_max("offsets").alias("greatest_offset"),
    )


def _with_line_stats_by_chunk(files: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Add the same statistics as ``_with_line_stats``, distributing each file's chunks across tasks."""
    header_cols = files.drop("body").columns
    chunks = files.select(
        *header_cols,
        posexplode_outer(line_chunks("body", lines_per_chunk)).alias("chunk", "body"),
    )
    return (
        _with_line_stats(chunks.hint("rebalance", "path", "chunk"))
        .groupBy(*header_cols)
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("chunk", "body")))["body"]
            ).alias("body"),
            F.sum("lines").alias("lines"),
            bool_and("readable").alias("readable"),
            F.min("least_offset").alias("least_offset"),
            F.max("greatest_offset").alias("greatest_offset"),
        )
    )


def validate_files(
    files: DataFrame,
    signals: Sequence[str] = FILE_SIGNALS,
    keep_first_beat: bool = False,
    long_file_bytes: int = LARGE_FILE_BYTES,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Return each sensor file's header and ``status``, plus its ``sample_count``, time range and ``data`` if OK.

    Line 2 is treated as a header in every file. IBI files have no rate, so ``keep_first_beat`` reads it as data.
    A file is invalid if its rate or an offset would put a timestamp outside the years 1 to 9999.
    Large files are validated in chunks unless the whole input is small.
    """

    def parse_files(condition: Column) -> DataFrame:
        from_line_two = concat(get("parts", 1), lit("\n"), "body")
        body = (
            when(_is_ibi_file() & keep_first_beat, from_line_two)
            .otherwise(col("body"))
            .alias("body")
        )
        return _parse_headers(files.filter(condition), signals).select(
            *header_cols, "first_line", body
        )

    header_cols = (
        "path",
        *FOLDER_KEY,
        "signal",
        "modified_at",
        "start_time",
        "sample_rate_hz",
    )
    is_large = octet_length("content") > long_file_bytes
    rate = col("sample_rate_hz")
    is_ibi = _is_ibi_file()
    if is_broadcastable(files):
        stats = _with_line_stats(parse_files(lit(True)))
    else:
        stats = _with_line_stats(parse_files(~is_large)).unionByName(
            _with_line_stats_by_chunk(parse_files(is_large), lines_per_chunk)
        )
    offsets = {
        "first_time": when(is_ibi, col("least_offset")).otherwise(0.0),
        "last_time": when(is_ibi, col("greatest_offset")).otherwise(
            try_divide(col("lines") - 1, rate)
        ),
    }
    has_overflow = (col("lines") > 0) & (
        col("first_time").isNull() | col("last_time").isNull()
    )
    error_rules = [
        (col("lines").isNull(), "TOO_SHORT"),
        (col("start_time").isNull(), "BAD_START"),
        (rate.isNull() | (~is_ibi & ((rate <= 0) | has_overflow)), "BAD_RATE"),
        (~col("readable") | has_overflow, "BAD_DATA"),
    ]
    is_valid = col("status") == "OK"
    samples_per_line = when(col("signal") == "ACC", len(ACCELERATION_AXES)).otherwise(1)
    return (
        stats.withColumns(
            {
                name: try_add_seconds("start_time", offset)
                for name, offset in offsets.items()
            }
        )
        .withColumn("status", first_match(error_rules, "OK"))
        .select(
            *header_cols,
            "status",
            when(is_valid, col("lines") * samples_per_line)
            .otherwise(0)
            .alias("sample_count"),
            *(
                when(is_valid & (col("lines") > 0), col(name)).alias(name)
                for name in offsets
            ),
            when(is_valid, col("body")).alias("data"),
        )
    )


def sensor_file_status(folders: DataFrame, validated_files: DataFrame) -> DataFrame:
    """Return the status of the six expected sensor files in each folder, marking absent files as MISSING."""
    expected = folders.select(
        *FOLDER_KEY, explode(lit(list(FILE_SIGNALS))).alias("signal")
    )
    actual = validated_files.select(*FOLDER_KEY, "signal", "status", "sample_count")
    statuses = expected.join(actual, [*FOLDER_KEY, "signal"], "left")
    return statuses.fillna({"status": "MISSING", "sample_count": 0})


def _first_line_is_sample() -> Column:
    """Check whether line 1 is a sample rather than a start time.

    After a clock reset to 1970, the start time is also a small number. A sample must therefore be within the
    signal's range and must not be an integer followed by the signal's nominal rate.
    """
    value = parse_number("start_text")
    in_range = map_lookup(
        "signal",
        {name: value.between(*limits) for name, limits in _FIRST_FIELD_RANGES.items()},
    )
    looks_like_header = (value == rint(value)) & (
        col("sample_rate_hz") == map_lookup("signal", _FILE_RATES_HZ)
    )
    return col("start_text").rlike(_MISSING_VALUE_PATTERN) | first_match(
        [(looks_like_header, False), (in_range, True)], False
    )


def infer_missing_headers(
    files: DataFrame, fallback_start: datetime | None = None
) -> DataFrame:
    """Return headerless files with an inferred start time and the signal's nominal sample rate.

    ``start_source`` records where the start time came from, in order of precedence: SIBLINGS (the earliest valid
    start time in the same folder), FALLBACK (``fallback_start``, if given) or ARRIVAL (the file's modification time).
    """
    parsed_files = _parse_headers(files)
    is_headerless = _first_line_is_sample()
    sibling_starts = parsed_files.groupBy(*FOLDER_KEY).agg(
        F.min(when(col("start_time") >= EARLIEST_VALID_TIME, col("start_time"))).alias(
            "sibling_start"
        )
    )
    start_candidates = {
        "SIBLINGS": col("sibling_start"),
        "FALLBACK": lit(fallback_start).cast("timestamp"),
        "ARRIVAL": col("modified_at"),
    }
    return (
        parsed_files.filter(when(is_headerless, _all_lines_parseable("text")))
        .join(sibling_starts, list(FOLDER_KEY))
        .select(
            *FOLDER_KEY,
            "signal",
            "modified_at",
            coalesce(*start_candidates.values()).alias("start_time"),
            first_match(
                (start.isNotNull(), source)
                for source, start in start_candidates.items()
            ).alias("start_source"),
            map_lookup("signal", _FILE_RATES_HZ).alias("sample_rate_hz"),
            lit("OK").alias("status"),
            col("text").alias("data"),
        )
    )


def validate_tag_files(files: DataFrame) -> DataFrame:
    """Parse each ``tags.csv`` into button-press ``times`` in file order; BAD_DATA if any line is not a timestamp."""
    has_invalid_time = exists("times", lambda ts: ts.isNull())
    return (
        _decode_files(files, ["tags"])
        .select(
            *FOLDER_KEY,
            "signal",
            transform(split_lines("text"), parse_time).alias("times"),
        )
        .withColumn("status", when(has_invalid_time, "BAD_DATA").otherwise("OK"))
    )


def event_markers(tag_files: DataFrame) -> DataFrame:
    """Explode valid tag files into markers, numbered in file order, with offsets from each file's earliest marker."""
    offset = seconds_between("earliest", "marker_time")
    return (
        tag_files.filter(col("status") == "OK")
        .withColumn("earliest", array_min("times"))
        .select(
            *FOLDER_KEY, "earliest", posexplode("times").alias("place", "marker_time")
        )
        .select(
            *FOLDER_KEY,
            (col("place") + 1).cast("long").alias("event_number"),
            "marker_time",
            offset.alias("seconds_from_start"),
            (offset / MINUTE).alias("minutes_from_start"),
        )
    )
