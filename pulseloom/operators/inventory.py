"""Inventory of the upload folder and rules for which sessions to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    split,
    when,
)

from pulseloom.domain import FOLDER_KEY, SESSION_TYPES
from pulseloom.functions.rules import first_match

EXPECTED_FILES = (
    "ACC.csv",
    "BVP.csv",
    "EDA.csv",
    "HR.csv",
    "IBI.csv",
    "TEMP.csv",
    "tags.csv",
)

# Issue codes that always exclude a session, and those that skip it unless problematic sessions are included.
EXCLUDING_ISSUES = ("test_not_performed", "invalid_signals_no_cover_removed")
SKIPPING_ISSUES = ("incomplete_procedure", "duplicated_data", "split_data")


def filter_session_files(files: DataFrame) -> DataFrame:
    """Keep files under a session folder, parsing ``session_type``, ``subject_id`` and ``file_name`` from the path."""
    path_parts = split("path", "/", 3)
    parsed_files = files.withColumns(
        {
            name: get(path_parts, index)
            for index, name in enumerate((*FOLDER_KEY, "file_name"))
        }
    )
    return parsed_files.filter(
        col("path").rlike(rf"(?s)\A(?:{'|'.join(SESSION_TYPES)})/[^/]+/.")
    )


def session_folders(files: DataFrame) -> DataFrame:
    """Return the distinct session folders that contain a file at any depth."""
    return filter_session_files(files).select(*FOLDER_KEY).distinct()


def dataset_inventory(listing: DataFrame, issues: DataFrame) -> DataFrame:
    """Report expected files found and missing, their total size, known issue and quality class per session folder."""
    file_name = col("file_name")
    missing_file_exprs = (
        when(~bool_or(file_name == expected_file), expected_file)
        for expected_file in EXPECTED_FILES
    )
    folders = (
        filter_session_files(listing)
        .groupBy(*FOLDER_KEY)
        .agg(
            array_compact(array(*missing_file_exprs)).alias("missing_files"),
            F.sum(
                when(file_name.isin(*EXPECTED_FILES), col("size_bytes")).otherwise(0)
            ).alias("size_bytes"),
        )
    )
    expected_count = lit(len(EXPECTED_FILES)).cast("long")
    missing_count = size("missing_files")
    quality = first_match(
        [(col("issue") != "", "PROBLEMATIC"), (missing_count > 0, "INCOMPLETE")], "GOOD"
    )
    return folders.join(issues, list(FOLDER_KEY), "left").select(
        *FOLDER_KEY,
        (expected_count - missing_count).alias("files_found"),
        expected_count.alias("files_expected"),
        "missing_files",
        col("issue").alias("known_issue"),
        quality.alias("quality"),
        (col("size_bytes") / 2**20).alias("total_size_mb"),
    )


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Return folder counts by quality class and the total size for each session type."""
    return inventory.groupBy("session_type").agg(
        count("*").alias("folders"),
        *(
            count_if(col("quality") == q).alias(q.lower())
            for q in ("GOOD", "PROBLEMATIC", "INCOMPLETE")
        ),
        F.sum("total_size_mb").alias("total_size_mb"),
    )


def session_admission(folders: DataFrame, issues: DataFrame) -> DataFrame:
    """Assign each folder LOAD, SKIP or EXCLUDE, both by default and with problematic sessions included."""
    exclude_rule = (col("issue").isin(*EXCLUDING_ISSUES), "EXCLUDE")
    skip_rule = (col("issue").isin(*SKIPPING_ISSUES), "SKIP")
    return folders.join(issues, list(FOLDER_KEY), "left").select(
        *FOLDER_KEY,
        "issue",
        first_match([exclude_rule, skip_rule], "LOAD").alias("default_decision"),
        first_match([exclude_rule], "LOAD").alias("lenient_decision"),
    )


def admitted(load_decisions: DataFrame, include_problematic: bool = False) -> DataFrame:
    """Return the folders marked LOAD, with their issue codes."""
    decision = col("lenient_decision" if include_problematic else "default_decision")
    return load_decisions.filter(decision == "LOAD").select(*FOLDER_KEY, "issue")


def load_summary(folders: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Count loaded folders (at least one sample), skipped folders (none) and total samples per session type."""
    sample_counts = loaded_files.groupBy(*FOLDER_KEY).agg(
        F.sum("sample_count").alias("samples")
    )
    return (
        folders.join(sample_counts, list(FOLDER_KEY), "left")
        .fillna(0, ["samples"])
        .groupBy("session_type")
        .agg(
            count("*").alias("subjects_found"),
            count_if(col("samples") > 0).alias("loaded"),
            count_if(col("samples") == 0).alias("skipped"),
            F.sum("samples").alias("measurements"),
        )
    )
