"""Train a generalized linear model on labelled examples and score the unlabelled ones.

Training and scoring rows share one DataFrame, with a null ``label`` marking the scoring rows, so both
go through the same feature transformations. All statistics are fitted on the labelled rows only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from marketloom.functions.numeric import coalesce_zero
from marketloom.operators.joins import lookup_join
from marketloom.operators.sizes import materialize_unless_small
from marketloom.sources.scratch import checkpoint, materialize

_FOLDS = 5
# Target encoding smoothing: the weight of the global mean, expressed as a number of examples.
_PRIOR_EXAMPLES = 20
_REGULARIZATION = 1e-4


@dataclass(frozen=True)
class Features:
    """Model inputs: named numeric expressions and categorical column names."""

    numeric: Mapping[str, Column]
    categorical: Sequence[str]


def predict_probability(examples: DataFrame, key: str, features: Features) -> DataFrame:
    """Return each unlabelled example's ``key`` and its probability as ``prediction``. Labels must be in [0, 1]."""
    return _predict(examples, key, features, family="binomial")


def predict_value(examples: DataFrame, key: str, features: Features) -> DataFrame:
    """Return each unlabelled example's ``key`` and a ``prediction`` clipped to the training label range."""
    return _predict(examples, key, features, family="gaussian")


def _predict(
    examples: DataFrame, key: str, features: Features, family: str
) -> DataFrame:
    """Build features, fit and score. Predict a constant if there are fewer than two distinct labels."""
    is_labelled = col("label").isNotNull()
    columns = [
        key,
        col("label").cast("double"),
        when(is_labelled, pmod(xxhash64(key), lit(_FOLDS))).cast("int").alias("fold"),
        *(value.cast("double").alias(name) for name, value in features.numeric.items()),
        *features.categorical,
    ]
    examples = materialize(examples.select(*columns), "examples")
    train_df = examples.filter(is_labelled)
    summary = train_df.agg(
        coalesce_zero(avg("label")),
        F.min("label"),
        F.max("label"),
        *map(avg, features.numeric),
    )
    mean_label, min_label, max_label, *feature_means = summary.first()
    if min_label == max_label:
        return examples.filter(~is_labelled).select(
            key, lit(mean_label).alias("prediction")
        )

    feature_cols = [
        coalesce(name, lit(mean or 0.0))
        for name, mean in zip(features.numeric, feature_means, strict=True)
    ]
    encoded = examples
    for category_col in features.categorical:
        encoded = lookup_join(
            encoded,
            _label_totals(train_df, category_col),
            category_col,
            salt_by=key,
            keys_from=examples,
        )
        feature_cols.append(_out_of_fold_target_mean(category_col, mean_label))
    vectors = checkpoint(
        encoded.select(
            key, "label", array_to_vector(array(*feature_cols)).alias("features")
        )
    )

    # With few features, iteratively reweighted least squares needs far fewer passes than gradient descent.
    regression = GeneralizedLinearRegression(
        family=family, regParam=_REGULARIZATION, tol=1e-3
    )
    scored = regression.fit(vectors.filter(is_labelled)).transform(
        vectors.filter(~is_labelled)
    )
    return scored.select(
        key,
        least(greatest("prediction", lit(min_label)), lit(max_label)).alias(
            "prediction"
        ),
    )


def _label_totals(train_df: DataFrame, category_col: str) -> DataFrame:
    """Compute per-fold label sums and example counts for each value of ``category_col``."""

    def sum_by_fold(value: Column) -> Column:
        return array(
            *(
                coalesce_zero(F.sum(when(col("fold") == fold, value)))
                for fold in range(_FOLDS)
            )
        )

    totals = train_df.groupBy(category_col).agg(
        sum_by_fold(col("label")).alias(f"{category_col}_labels"),
        sum_by_fold(lit(1)).alias(f"{category_col}_examples"),
    )
    return materialize_unless_small(totals, "label_totals")


def _out_of_fold_target_mean(category_col: str, global_mean: float) -> Column:
    """Return the smoothed target encoding, excluding the row's own fold to prevent target leakage."""

    def sum_other_folds(totals_col: str) -> Column:
        return coalesce_zero(
            sum(col(totals_col)[fold] for fold in range(_FOLDS))
        ) - coalesce_zero(get(totals_col, "fold"))

    label_sum = sum_other_folds(f"{category_col}_labels")
    example_count = sum_other_folds(f"{category_col}_examples")
    return (label_sum + global_mean * _PRIOR_EXAMPLES) / (
        example_count + _PRIOR_EXAMPLES
    )
