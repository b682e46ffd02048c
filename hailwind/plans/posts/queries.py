"""Batch jobs and reports on posts, run against the tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailwind.functions.json_values import parse_text_fields
from hailwind.functions.text import utf8_text
from hailwind.plans.posts import classifier, messages, reports
from hailwind.plans.posts.scoring import FunctionScorer, LexiconScorer, sentiment_label
from hailwind.plans.posts.symbols import SymbolAwareScorer
from hailwind.session import create_scratch_folder
from hailwind.sources.parquet import read_table
from hailwind.sources.topics import FolderTopic


def post_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts as JSON messages, then read them back from the topic and parse them."""
    topic = FolderTopic(spark, f"{create_scratch_folder(spark)}/posts")
    topic.publish(messages.encode_posts(_posts(spark, data_dir)))
    return (
        topic.read()
        .withColumn("msg_text", utf8_text(col("msg_value")))
        .withColumn("sent", parse_text_fields(col("msg_text"), messages.MESSAGE_FIELDS))
        .select(
            "post_id",
            col("msg_key").cast("string"),
            "msg_text",
            *(
                col("sent")[name].alias(f"sent_{name}")
                for name in messages.MESSAGE_FIELDS
            ),
        )
    )


def post_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse post messages into typed columns, keeping and flagging malformed ones."""
    return messages.parse_messages(read_table(spark, data_dir, "post_topic")).drop(
        "corrupt_record"
    )


def post_sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's lexicon-based sentiment score."""
    return _score_posts(spark, data_dir).select("post_id", "sentiment_score")


def post_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's score and its positive, neutral or negative label."""
    label = sentiment_label(col("sentiment_score"))
    return post_sentiment_score(spark, data_dir).withColumn("sentiment_label", label)


def post_symbol_aware_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each post, also accounting for emoticons, emoji, idioms and question marks."""
    scorer = SymbolAwareScorer(_read_lexicon(spark, data_dir))
    return scorer.score(_posts(spark, data_dir)).select("post_id", "sentiment_score")


def post_custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Callable[[str], float] | None = None
) -> DataFrame:
    """Score each post with a Python function; the default compares smile and frown counts."""

    def score_emoticons(text: str) -> float:
        smiles = text.count(":)")
        frowns = text.count(":(")
        return (smiles - frowns) / (smiles + frowns + 1)

    scored = FunctionScorer(scorer or score_emoticons).score(_posts(spark, data_dir))
    return scored.select("post_id", col("sentiment_score").alias("custom_score"))


def sentiment_location_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts by sentiment label and the mean score per town and day."""
    return reports.summarize_daily_sentiment_by_location(_score_posts(spark, data_dir))


def sentiment_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's mean score with a trailing 24-hour baseline to detect shifts."""
    return reports.compute_hourly_trend(_score_posts(spark, data_dir))


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of human labels against lexicon-based labels."""
    labels = read_table(spark, data_dir, "post_labels")
    scorer = LexiconScorer(_read_lexicon(spark, data_dir))
    return reports.compute_confusion_matrix(_posts(spark, data_dir), labels, scorer)


def sentiment_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten positive and top ten negative terms by post count."""
    return reports.find_top_terms(
        _posts(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def post_frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent out-of-vocabulary words as candidates for extending the lexicon."""
    return reports.find_frequent_unknown_words(
        _posts(spark, data_dir), _read_lexicon(spark, data_dir)
    )


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each post's label with a model trained on human labels."""
    labels = read_table(spark, data_dir, "post_labels")
    predictions = classifier.classify_posts(_posts(spark, data_dir), labels)
    return predictions.select("post_id", "data_split", "predicted_label")


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def _score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return LexiconScorer(_read_lexicon(spark, data_dir)).score(_posts(spark, data_dir))
