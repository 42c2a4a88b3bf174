"""CSV I/O for the subject roster: the raw sheet entered by staff and the cleaned export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

# Maps raw sheet headers to column names.
HEADER_TO_COLUMN = {
    "Info": "info",
    "Gender": "gender",
    "Age": "age",
    "Height (cm)": "height_cm",
    "Weight (kg)": "weight_kg",
}

CLEAN_SCHEMA = """
    subject_id STRING, cohort STRING, age BIGINT, weight_kg DOUBLE, height_cm DOUBLE, bmi DOUBLE,
    gender STRING"""

# IDs are matched exactly as entered, so whitespace, quotes and line breaks must survive the round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_roster_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw sheet as string columns plus ``line_no``. Headers are trimmed and unknown columns are dropped."""
    sheet = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    sheet = sheet.toDF(*(header.strip() for header in sheet.columns))
    # A multi-line CSV file is not splittable, so the generated IDs preserve line order.
    return sheet.select(
        monotonically_increasing_id().alias("line_no"),
        *(col(f"`{header}`").alias(name) for header, name in HEADER_TO_COLUMN.items()),
    )


def write_clean_roster(subjects: DataFrame, path: str) -> None:
    """Write cleaned subjects to a new folder of CSV files, each with a header."""
    subjects.write.options(**_CSV_OPTIONS, lineSep="\n", quoteAll=True).csv(path)


def read_clean_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_clean_roster``. Fails on a header mismatch or a malformed row."""
    reader = spark.read.schema(CLEAN_SCHEMA).options(**_CSV_OPTIONS)
    return reader.csv(
        path, lineSep="\n", multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
