"""Predict the probability that each user is a subscriber, using logistic regression."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, unwrap_udt

from reelmill.domain.events import IS_COMMENT, IS_LIKE, IS_TAG_EVENT
from reelmill.domain.users import INTERESTS, IS_SUBSCRIBER
from reelmill.functions.sql import alias_expressions
from reelmill.session import run_concurrently
from reelmill.storage.scratch import materialize

NUM_FOLDS = 5

# Feature hashing keeps the model size independent of the data.
_NUM_HASHED_FEATURES = 1 << 13
# L2 penalty on the summed loss. It limits overfitting to rare interests and weakens with more users.
_PENALTY = 3.0
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-3

_ACTIVITIES = {"likes": IS_LIKE, "comments": IS_COMMENT, "edits": IS_TAG_EVENT}


def predict_subscription(
    users: DataFrame, events: DataFrame, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each user's `label`, `fold` and out-of-fold predicted `probability`."""
    spark = users.sparkSession
    examples = materialize(_build_examples(users, events, folds), "subscriptions")
    fold_counts = (
        examples.groupBy("fold")
        .agg(*alias_expressions(users="count(*)", ones="sum(label)"))
        .collect()
    )

    def train_excluding_fold(fold: int) -> dict:
        num_examples = sum(row.users for row in fold_counts if row.fold != fold)
        num_positives = sum(row.ones for row in fold_counts if row.fold != fold)
        weights, intercept = _fit(
            examples.filter(f"fold <> {fold}"), num_examples, num_positives
        )
        return {"fold": fold, "weights": weights, "intercept": intercept}

    models = run_concurrently(
        spark, *[partial(train_excluding_fold, fold) for fold in range(folds)]
    )
    terms = "zip_with(traits.indices, traits.values, (index, value) -> weights[index] * value)"
    margin = f"reduce({terms}, intercept, (total, term) -> total + term)"
    # Score all folds in one pass. The broadcast table has one fixed-size row per fold.
    return (
        examples.withColumn("traits", unwrap_udt("features"))
        .join(broadcast(spark.createDataFrame(pa.Table.from_pylist(models))), "fold")
        .selectExpr(
            "user_id", "label", "fold", f"1 / (1 + exp(-{margin})) AS probability"
        )
    )


def _fit(
    examples: DataFrame, num_examples: int, num_positives: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept. Single-class data gets zero weights and smoothed log-odds."""
    if num_positives in (0, num_examples):
        return np.zeros(_NUM_HASHED_FEATURES), math.log(
            (num_positives + 1) / (num_examples - num_positives + 1)
        )
    model = LogisticRegression(
        regParam=_PENALTY / num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(examples)
    return model.coefficients.toArray(), model.intercept


def _build_examples(users: DataFrame, events: DataFrame, folds: int) -> DataFrame:
    """Build one example per user, with `features` hashed from country, interests and activity.

    Each activity token is repeated floor(log2(1 + count)) times, which log-scales its feature.
    """
    log_counts = {
        name: f"int(log2(1 + count_if({condition})))"
        for name, condition in _ACTIVITIES.items()
    }
    token_exprs = [
        "array(concat('country=', country))",
        f"transform(coalesce({INTERESTS}, array()), tag -> concat('interest=', tag))",
        *[f"array_repeat('{name}', coalesce({name}, 0))" for name in _ACTIVITIES],
    ]
    user_tokens = (
        users.withColumnRenamed("id", "user_id")
        .join(
            events.groupBy("user_id").agg(*alias_expressions(**log_counts)),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            f"int({IS_SUBSCRIBER}) AS label",
            f"int(pmod(user_id, {folds})) AS fold",
            f"concat({', '.join(token_exprs)}) AS traits",
        )
    )
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(user_tokens).drop("traits")
