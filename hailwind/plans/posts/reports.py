"""Reports on post sentiment and term frequency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    lower,
    nullif,
    sequence,
    timestamp_add,
    to_date,
    trim,
    try_divide,
    when,
    window,
    zeroifnull,
)

from hailwind.functions.text import lowercase_all, extract_words
from hailwind.functions.times import HOUR, floor_time
from hailwind.operators.joins import lookup_join
from hailwind.operators.ranking import top_n_per_group
from hailwind.operators.sketches import frequent_items
from hailwind.plans.posts.scoring import LABELS, Scorer, sentiment_label


def score_sum() -> Column:
    """Sum the scores as decimals, so the result does not depend on summation order."""
    return F.sum(col("sentiment_score").cast("decimal(28, 12)"))


def compute_window_totals(
    scored: DataFrame, window_duration: str = "10 seconds"
) -> DataFrame:
    """Return the post count and ``score_sum`` per tumbling event-time window."""
    return (
        scored.groupBy(window("tweet_timestamp", window_duration))
        .agg(count("*").alias("post_count"), score_sum().alias("score_sum"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "post_count",
            "score_sum",
        )
    )


def compute_window_averages(totals: DataFrame) -> DataFrame:
    """Compute mean scores from the output of :func:`compute_window_totals`."""
    mean = col("score_sum").cast("double") / col("post_count")
    return totals.withColumn("avg_sentiment", mean).drop("score_sum")


def summarize_daily_sentiment_by_location(scored: DataFrame) -> DataFrame:
    """Return post counts by label and the mean score per day and trimmed, lowercased town."""
    town = nullif(lower(trim("user_location")), lit(""))
    label = sentiment_label(col("sentiment_score"))
    return scored.groupBy(town.alias("town"), _post_date()).agg(
        count("*").alias("post_count"),
        *(count_if(label == name).alias(f"{name}_posts") for name in LABELS),
        avg("sentiment_score").alias("avg_sentiment"),
    )


def compute_hourly_trend(scored: DataFrame, baseline_hours: int = 24) -> DataFrame:
    """Return each hour's mean score alongside the mean over the preceding ``baseline_hours``.

    Each hour's totals are exploded onto the following hours to avoid an unpartitioned window.
    """
    hourly_totals = scored.groupBy(
        floor_time(col("tweet_timestamp"), HOUR).alias("hour")
    ).agg(count("*").alias("posts"), F.sum("sentiment_score").alias("total"))
    is_current_hour = col("ahead") == 0

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column_name)).otherwise(0))

    def mean_score_if(condition: Column) -> Column:
        return try_divide(sum_if("total", condition), sum_if("posts", condition))

    return (
        hourly_totals.filter(col("hour").isNotNull())
        .withColumn("ahead", explode(sequence(lit(0), lit(baseline_hours))))
        .groupBy(timestamp_add("HOUR", "ahead", "hour").alias("post_hour"))
        .agg(
            sum_if("posts", is_current_hour).alias("post_count"),
            mean_score_if(is_current_hour).alias("avg_sentiment"),
            sum_if("posts", ~is_current_hour).alias("baseline_posts"),
            mean_score_if(~is_current_hour).alias("baseline_sentiment"),
        )
        .filter(col("post_count") > 0)
    )


def compute_confusion_matrix(
    posts: DataFrame, labels: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return the confusion matrix of human labels against the scorer's labels."""
    labelled_posts = posts.join(
        labels.filter(col("human_label").isin(*LABELS)), "post_id"
    )
    rule_label = sentiment_label(col("sentiment_score")).alias("rule_label")
    label_total = F.sum("post_count").over(Window.partitionBy("human_label"))
    return (
        scorer.score(labelled_posts)
        .groupBy("human_label", rule_label)
        .agg(count("*").alias("post_count"))
        .withColumn("share_of_label", col("post_count") / label_total)
    )


def find_top_terms(posts: DataFrame, lexicon: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top terms per day and polarity, ranked by the number of posts containing them."""
    term_polarities = lexicon.filter(
        (col("term_kind") == "valence") & (col("valence") != 0)
    ).select(
        "term",
        when(col("valence") > 0, "positive").otherwise("negative").alias("polarity"),
    )
    post_terms = posts.filter(col("tweet_timestamp").isNotNull()).select(
        _post_date(), explode(array_distinct(_lowercase_tokens())).alias("term")
    )
    group_keys = ["post_date", "polarity"]
    counts = (
        lookup_join(post_terms, term_polarities, "term", "inner")
        .groupBy(*group_keys, "term")
        .agg(count("*").alias("post_count"))
    )
    ranked = top_n_per_group(
        counts, group_keys, [desc("post_count"), "term"], top_n, "term_rank"
    )
    return ranked.select(*group_keys, "term_rank", "term", "post_count")


def find_frequent_unknown_words(
    posts: DataFrame, lexicon: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Estimate which out-of-vocabulary words make up at least ``min_support`` of all such words."""
    terms = posts.select(explode(_lowercase_tokens()).alias("term"))
    unknown_terms = lookup_join(terms, lexicon.select("term"), "term", "anti")
    return frequent_items(unknown_terms, "term", min_support).toDF(
        "word", "est_count", "total_words"
    )


def compute_daily_volume(posts: DataFrame) -> DataFrame:
    """Count posts, distinct users and text characters per day."""
    return posts.groupBy(_post_date()).agg(
        count("*").alias("post_count"),
        count_distinct("user_name").alias("user_count"),
        F.sum(zeroifnull(char_length("tweet_text"))).alias("text_chars"),
    )


def _post_date() -> Column:
    return to_date("tweet_timestamp").alias("post_date")


def _lowercase_tokens() -> Column:
    return lowercase_all(extract_words(col("tweet_text")))
