"""Shared training utilities: train/test split, feature pipeline stages, logistic regression and evaluation."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, right

from pulseloom.plans.scratch import materialize

HOLDOUT_ID_SUFFIXES = ("2", "5", "8")


def split_by_subject(examples: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag based on the last character of the subject id, and materialize the result for reuse."""
    return materialize(
        examples.withColumn(
            "held_out", right("subject_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
        )
    )


def filter_training_rows(examples: DataFrame) -> DataFrame:
    """Return the training split of ``split_by_subject`` output."""
    return examples.filter(~col("held_out"))


def make_column_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions, so the expressions are saved with the model."""
    projections = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projections} FROM __THIS__")


def constant_model(prediction_sql: str) -> PipelineModel:
    """Build a model that always predicts ``prediction_sql``, as a fallback for degenerate training data."""
    return PipelineModel([make_column_transformer({"prediction": prediction_sql})])


def fit(
    train_df: DataFrame, features: Mapping[str, str], *stages: Estimator | Transformer
) -> PipelineModel:
    """Assemble ``features`` into a vector and fit ``stages`` on it. Features must be non-null SQL expressions."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[make_column_transformer(features), assembler, *stages]).fit(
        train_df
    )


def _has_both_labels(df: DataFrame) -> bool:
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, str]
) -> PipelineModel:
    """Fit a model whose ``prediction`` is the probability that ``label`` is true, or 0.5 if either class is missing.

    Newton's method converges to the unique optimum of an L2-regularised logistic regression in a few
    iterations, so the result does not depend on how the rows are partitioned.
    """
    if not _has_both_labels(train_df):
        return constant_model("0.5D")
    estimator = GeneralizedLinearRegression(
        family="binomial", labelCol="target", regParam=0.002, tol=1e-8
    )
    return fit(
        train_df.withColumn("target", col("label").cast("double")), features, estimator
    )


def evaluate_classifier(scored_df: DataFrame, probability_col: str) -> dict:
    """Return the held-out row count, positive count and ROC AUC (``None`` if either class is missing)."""
    holdout_df = scored_df.filter("held_out").select(
        col("label").cast("double"), probability_col
    )
    row_count, positive_count = holdout_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    auc = evaluator.evaluate(holdout_df) if 0 < positive_count < row_count else None
    return {"rows": row_count, "positives": positive_count, "auc": auc}
