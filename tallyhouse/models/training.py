"""Fit Spark ML estimators on feature columns, with fallbacks for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.money import finite_or_null
from tallyhouse.operators.joins import drop_null_rows
from tallyhouse.workspace import materialize

_HOLDOUT_MODULUS = 5
_L2_PENALTY = 0.005


def is_held_out(id_col: str) -> Column:
    """Return whether a row belongs to the holdout set, based on its ID."""
    return F.col(id_col) % _HOLDOUT_MODULUS == 0


def feature_array(features: Sequence[ColumnOrName]) -> Column:
    """Assemble features into an array of doubles, replacing null and non-finite values with 0."""
    values = (finite_or_null(as_column(feature).cast("double")) for feature in features)
    return F.array(*(F.coalesce(value, F.lit(0.0)) for value in values))


def fit_predict_probability(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[ColumnOrName],
    label: Column,
) -> DataFrame:
    """Fit a logistic regression and return ``passthrough_cols`` and the predicted ``probability``.

    Rows that are ``held_out`` or have a null ``label`` are scored but excluded from training. If
    either class is missing from the training data, every row gets the smoothed base rate.
    """
    dataset, training_data = _prepare_training_data(
        df, passthrough_cols, features, label
    )
    n_rows, n_positives = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_rows):
        return dataset.select(
            *passthrough_cols,
            F.lit((n_positives + 1) / (n_rows + 2)).alias("probability")
        )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(training_data)
    return dataset.select(
        *passthrough_cols, (1 / (1 + F.exp(-_linear_score(model)))).alias("probability")
    )


def fit_predict_regression(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[ColumnOrName],
    target: Column,
) -> DataFrame:
    """Fit a ridge regression and return ``passthrough_cols`` and an ``estimate`` of ``target``.

    Rows that are ``held_out`` or have a null target are scored but excluded from training. Estimates
    are clipped to the range of the training targets, and are 0 if there is no training data.
    """
    dataset, training_data = _prepare_training_data(
        df, passthrough_cols, features, target
    )
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return dataset.select(
            *passthrough_cols, F.lit(min_label or 0.0).alias("estimate")
        )
    model = LinearRegression(regParam=_L2_PENALTY, solver="normal").fit(training_data)
    estimate = F.least(
        F.greatest(_linear_score(model), F.lit(min_label)), F.lit(max_label)
    )
    return dataset.select(*passthrough_cols, estimate.alias("estimate"))


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    """Return the model's linear predictor as a column expression.

    Spark compiles the expression, which avoids serializing the model to each task.
    """
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("features")[i] * weight for i, weight in enumerate(weights))
    return sum(terms, F.lit(model.intercept))


def _prepare_training_data(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    features: Sequence[ColumnOrName],
    label: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with materialized features, and the training subset with feature vectors."""
    training_label = F.when(~F.col("held_out"), finite_or_null(label.cast("double")))
    columns = [
        *passthrough_cols,
        feature_array(features).alias("features"),
        training_label.alias("label"),
    ]
    dataset = materialize(df.select(*columns))
    training_data = drop_null_rows(dataset, "label").withColumn(
        "features", array_to_vector(F.col("features"))
    )
    return dataset, training_data
