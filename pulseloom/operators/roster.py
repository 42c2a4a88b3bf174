"""Cleaning and summary statistics for the subject roster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    percentile,
    replace,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from pulseloom.functions.rules import protocol_version
from pulseloom.functions.text import parse_integer, parse_number, strip


def _strip_asterisks(col_name: str) -> Column:
    """Remove the asterisks that staff use to mark self-reported rather than measured values."""
    return replace(col_name, lit("*"))


def clean_roster(roster: DataFrame) -> DataFrame:
    """Deduplicate to each subject's last row with a parseable age, weight and height. IDs are not normalized."""
    valid_rows = (
        roster.filter(col("info") != "")
        .select(
            col("info").alias("subject_id"),
            "line_no",
            parse_integer(_strip_asterisks("age")).alias("age"),
            parse_number(_strip_asterisks("weight_kg")).alias("weight_kg"),
            parse_number(_strip_asterisks("height_cm")).alias("height_cm"),
            nullif(upper(strip("gender")), lit("")).alias("gender"),
        )
        .dropna(subset=["age", "weight_kg", "height_cm"])
    )
    latest_record = max_by(
        struct("age", "weight_kg", "height_cm", "gender"), "line_no"
    ).alias("line")
    return (
        valid_rows.groupBy("subject_id")
        .agg(latest_record)
        .select(
            "subject_id",
            protocol_version().alias("cohort"),
            "line.age",
            "line.weight_kg",
            "line.height_cm",
            try_divide("line.weight_kg", F.pow(col("line.height_cm") / 100, 2)).alias(
                "bmi"
            ),
            "line.gender",
        )
    )


def subject_summary(subjects: DataFrame) -> DataFrame:
    """Return a single row with cohort and gender counts and the min, max and mean of age and BMI."""
    by_gender = subjects.groupBy("gender").agg(
        count("*").alias("subjects"),
        count_if(col("cohort") == "V1").alias("v1_subjects"),
        count_if(col("cohort") == "V2").alias("v2_subjects"),
        *(
            struct(
                F.min(name).alias("least"),
                F.max(name).alias("greatest"),
                F.sum(col(name).cast("double")).alias("total"),
                count(name).alias("known"),
            ).alias(name)
            for name in ("age", "bmi")
        ),
    )

    def build_summary_aggregates(col_name: str) -> list[Column]:
        return [
            F.min(f"{col_name}.least").alias(f"min_{col_name}"),
            F.max(f"{col_name}.greatest").alias(f"max_{col_name}"),
            try_divide(F.sum(f"{col_name}.total"), F.sum(f"{col_name}.known")).alias(
                f"avg_{col_name}"
            ),
        ]

    gender_counts = sort_array(
        collect_list(when(col("gender").isNotNull(), struct("gender", "subjects")))
    )
    formatted_counts = transform(
        gender_counts,
        lambda g: concat_ws("=", g["gender"], g["subjects"].cast("string")),
    )
    return by_gender.agg(
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("subjects", "v1_subjects", "v2_subjects")
        ),
        *build_summary_aggregates("age"),
        *build_summary_aggregates("bmi"),
        array_join(formatted_counts, ", ").alias("gender_counts"),
    )


def age_distribution(subjects: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of age.

    Exact percentiles are cheap here because Spark only buffers one count per distinct age.
    """
    quartiles = percentile("age", [0.25, 0.5, 0.75])
    return subjects.agg(
        count("age").alias("age_count"),
        avg("age").alias("mean_age"),
        stddev_samp("age").alias("stddev_age"),
        F.min("age").alias("min_age"),
        *(
            quartiles[index].alias(f"{name}_age")
            for index, name in enumerate(("q1", "median", "q3"))
        ),
        F.max("age").alias("max_age"),
    )
