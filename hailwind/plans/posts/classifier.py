"""Sentiment classifier trained on human labels, so it can learn slang that lexicons lack."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat_ws,
    get,
    lit,
    lower,
    transform,
    when,
)

from hailwind.functions.columns import any_of, let
from hailwind.functions.text import WORD_PATTERN, extract_words
from hailwind.operators.caching import cached
from hailwind.plans.posts.scoring import LABELS
from hailwind.session import materialize_to_parquet

log = logging.getLogger(__name__)

# Common English negations, and the number of following tokens they apply to.
NEGATIONS = (
    "not",
    "no",
    "never",
    "without",
    "don't",
    "doesn't",
    "didn't",
    "isn't",
    "wasn't",
)
_NEGATION_WINDOW = 3
_EMOTICON_PATTERN = r"[:;]-?[()]"
_TEST_SPLIT_MODULUS = 5
# Feature hashing keeps the model size fixed without dropping any tokens.
_NUM_FEATURES = 2**18


def split_labels(labels: DataFrame) -> DataFrame:
    """Keep valid labels and add ``data_split``, holding out every fifth post id for testing."""
    split = when(col("post_id") % _TEST_SPLIT_MODULUS == 0, "test").otherwise("train")
    return labels.filter(col("human_label").isin(*LABELS)).withColumn(
        "data_split", split
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to posts with a ``human_label``; return None for empty input."""
    label = array_position(lit(list(LABELS)), col("human_label")) - 1
    stages = [
        HashingTF(
            inputCol="cues",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="multinomial", regParam=3e-4, standardization=False, maxIter=20
        ),
    ]
    with cached(
        examples.select(label.alias("label"), _feature_tokens().alias("cues"))
    ) as train_df:
        return None if train_df.isEmpty() else Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel | None, posts: DataFrame) -> DataFrame:
    """Return each post's id and ``predicted_label``, which is 'neutral' if there is no model."""
    if model is None:
        return posts.select("post_id", lit("neutral").alias("predicted_label"))
    predictions = model.transform(
        posts.select("post_id", _feature_tokens().alias("cues"))
    )
    label = get(lit(list(LABELS)), col("prediction").cast("int"))
    return predictions.select("post_id", label.alias("predicted_label"))


def classify_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the training split, predict labels for all posts, and log the test accuracy."""
    valid_labels = split_labels(labels)
    model = train(
        posts.join(valid_labels.filter(col("data_split") == "train"), "post_id")
    )
    joined = predict(model, posts).join(valid_labels, "post_id", "left")
    predictions = materialize_to_parquet(joined.fillna({"data_split": "unlabelled"}))
    log.info("Accuracy on the test posts: %s", held_out_accuracy(predictions))
    return predictions


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy against human labels on the test split, or None if it is empty."""
    is_correct = (col("predicted_label") == col("human_label")).cast("double")
    return (
        predictions.filter(col("data_split") == "test").agg(avg(is_correct)).first()[0]
    )


def _feature_tokens() -> Column:
    """Tokenize the text, tagging tokens that follow a negation or precede a contrastive "but"."""

    def tag_tokens(tokens: Column, but_position: Column) -> Column:
        def tag_token(token: Column, index: Column) -> Column:
            preceding = (
                get(tokens, index - offset) for offset in range(1, _NEGATION_WINDOW + 1)
            )
            is_negated = any_of(word.isin(*NEGATIONS) for word in preceding)
            return concat_ws(
                " ", when(is_negated, "not"), token, when(index < but_position, "but")
            )

        return transform(tokens, tag_token)

    return let(
        extract_words(lower("tweet_text"), f"{_EMOTICON_PATTERN}|{WORD_PATTERN}"),
        lambda tokens: let(
            array_position(tokens, "but"),
            lambda but_position: tag_tokens(tokens, but_position),
        ),
    )
