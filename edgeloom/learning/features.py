"""Shared helpers for train/test splitting, feature assembly and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: Column, num_test_buckets: int = 3) -> Column:
    """Return whether a key is in the test set.

    The first hex digit of its MD5 hash assigns it to one of 16 buckets, so the split is reproducible in any tool.
    """
    return F.substring(F.md5(key), 1, 1).isin(
        list("0123456789abcdef"[:num_test_buckets])
    )


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric or boolean features into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(F.array(*map(_to_double_or_zero, features)))


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Score a fitted linear model as a column expression, which supports codegen and avoids serializing the model to tasks."""
    terms = (
        _to_double_or_zero(feature) * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))


def _to_double_or_zero(feature: Column) -> Column:
    return F.coalesce(feature.cast("double"), F.lit(0.0))
