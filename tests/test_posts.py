"""Tests for post message parsing, sentiment scorers, the classifier and approximate reports."""

import json
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from hailwind.catalog import get_all_queries
from hailwind.plans.posts import classifier, queries, reports
from hailwind.plans.posts.messages import parse_messages
from hailwind.plans.posts.scoring import FunctionScorer, LexiconScorer, sentiment_label
from hailwind.plans.posts.symbols import SymbolAwareScorer, read_lexicon
from hailwind.session import session_setting
from hailwind.sources.parquet import read_table
from hailwind.sql_files import load_sql
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows_equal,
    column,
    in_parallel,
    make_messages,
    run_sql,
    table,
)

VALENCES = {
    "good": 2.0,
    "bad": -2.0,
    "meh": -0.1,
    "übel": -3.0,
    "plain": 0.0,
    "odd": None,
}
MODIFIERS = {
    "very": "booster",
    "slightly": "dampener",
    "not": "negation",
    "never": "negation",
}


@pytest.fixture
def lexicon(spark):
    rows = [(term, "valence", valence) for term, valence in VALENCES.items()]
    rows += [(term, kind, None) for term, kind in MODIFIERS.items()]
    return table(spark, "term string, term_kind string, valence double", rows)


def posts(spark, texts):
    return table(spark, "post_id long, tweet_text string", enumerate(texts))


def scores(spark, scorer, *texts):
    return column(scorer.score(posts(spark, texts)), "sentiment_score", order="post_id")


def squeezed(total):
    return round(total / math.sqrt(total * total + 15), 4)


def compute_reference_score(text):
    words = (
        word.strip(string.punctuation) for word in re.split(r"\s", text, flags=re.ASCII)
    )
    tokens = [word for word in words if word]
    terms = [token.lower() for token in tokens]
    total = 0.0
    for index, token in enumerate(tokens):
        valence = VALENCES.get(terms[index]) or 0.0
        sign = (valence > 0) - (valence < 0)
        valence += sign * 0.733 * (token.isupper() and any(map(str.islower, text)))
        modifiers = [MODIFIERS.get(term) for term in terms[:index][::-1][:3]]
        for modifier, weight in zip(modifiers, (1, 0.95, 0.9)):
            valence += (
                sign * 0.293 * weight * {"booster": 1, "dampener": -1}.get(modifier, 0)
            )
        valence *= (-0.74) ** modifiers.count("negation")
        if "but" in terms:
            valence *= 0.5 if index < terms.index("but") else 1.5
        total += valence
    emphasis = math.copysign(0.292 * min(4, text.count("!")), total)
    return 0.0 if abs(total) < 1e-9 else squeezed(total + emphasis)


def test_lexicon_scorer_applies_each_rule(spark, lexicon):
    totals = {
        None: 0,
        "": 0,
        "good bad!!": 0,
        "GOOD": 2,
        "a GOOD one": 2.733,
        "very slightly, bad": -2 + 0.293 - 0.293 * 0.95,
        "not a very good": 2.293 * -0.74,
        "not a b c good": 2,
        "good BUT bad but bad": 1 - 3 - 3,
        "good!!!!!!": 2 + 4 * 0.292,
    }
    assert scores(spark, LexiconScorer(lexicon), *totals) == [
        squeezed(t) for t in totals.values()
    ]


@pytest.mark.parametrize(
    "max_inline_terms", [100, 0], ids=["list in plan", "list joined"]
)
def test_random_text_scores_match_reference_implementation(
    spark, lexicon, max_inline_terms
):
    rng = random.Random(7)
    vocabulary = [*VALENCES, *MODIFIERS, "but", "ride", "--", "🚕"]

    def generate_word():
        text = rng.choice([str.lower, str.upper, str.title])(rng.choice(vocabulary))
        return text + rng.choice([" ", " ", " ", "! ", ",\t(", "\n", " ", "'"])

    texts = [
        "".join(generate_word() for _ in range(rng.randrange(9))) for _ in range(600)
    ]
    texts.append("ride " * 20_000 + "not good")
    scorer = LexiconScorer(lexicon, max_inline_terms=max_inline_terms)
    assert scores(spark, scorer, *texts) == [
        compute_reference_score(text) for text in texts
    ]


def test_symbol_aware_scorer_handles_symbols_idioms_and_question_marks(spark, lexicon):
    totals = {
        None: 0,
        "not very good": 2.293 * -0.74,
        "a ride :)": 2,
        "see http://a.b/:d1": 0,
        "good👍🏽😠": 2 + 2 - 2.5,
        "Yeah right.": -1.5,
        "kind of good": 2 - 0.293,
        "never so good": 2.293,
        "at least good": 2 - 0.293,
        "the least good": 2 * -0.74,
        "VERY good": 2.293 + 0.733,
        "good?": 2,
        "bad???": -2.54,
        "good?????!": 2 + 0.96 + 0.292,
    }
    actual = scores(spark, SymbolAwareScorer(lexicon), *totals)
    assert actual == list(map(squeezed, totals.values()))


def test_lexicon_file_overrides_builtin_terms(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text(
        ':)\t1.0\t0.5\t[1, 1]\n(-:\t3.0\t0.5\t[3, 3]\nOK\t1.5\t0\t[]\n"\t0.0\t0\t[]\n'
    )
    scorer = SymbolAwareScorer(read_lexicon(spark, str(path)))
    assert scores(spark, scorer, ":)", "(-: ok") == [squeezed(1.0), squeezed(4.5)]


def test_function_scorer_skips_null_and_empty_text(spark):
    scorer = FunctionScorer(lambda text: 1 / len(text))
    assert scores(spark, scorer, None, "", " ", "a\n\0é") == [0.0, 0.0, 1.0, 0.25]


def test_scorer_supports_large_lexicon_with_phrases(spark, lexicon):
    term_expr = "IF(id < 6000, concat('top of list', id), concat('word', id))"
    extra_terms_df = spark.range(60_000).selectExpr(
        term_expr, "'valence'", "id / 20000"
    )
    texts = ["Top of list5000, top of", "not word50000 :)", None]
    actual = scores(spark, SymbolAwareScorer(lexicon.union(extra_terms_df)), *texts)
    assert actual == [squeezed(0.25), squeezed(-0.74 * 4.5), 0]


def test_sentiment_queries_support_lexicon_too_large_to_inline(
    spark, data_root, tmp_path
):
    sample_dir = data_root / "sf0.001"
    for name in ("posts", "post_topic", "post_labels"):
        (tmp_path / f"{name}.parquet").symlink_to(sample_dir / f"{name}.parquet")
    term_expr = "IF(id < 6000, concat('top of list', id), concat('word', id))"
    unused_terms_df = spark.range(60_000).selectExpr(term_expr, "'valence'", "1D")
    lexicon = read_table(spark, str(sample_dir), "sentiment_lexicon").union(
        unused_terms_df
    )
    lexicon.write.parquet(f"{tmp_path}/sentiment_lexicon.parquet")

    def compare(name):
        results = (
            get_all_queries()[name](spark, str(path)) for path in (tmp_path, sample_dir)
        )
        assert_rows_equal(*(result.drop("processed_at") for result in results))

    # Skip the classifier (no lexicon) and the cadence summary (waits on wall-clock time).
    names = {name for name in get_all_queries() if re.search("sentiment|symbol", name)}
    names -= {"sentiment_classifier", "sentiment_cadence_summary"}
    with in_parallel(compare, names) as futures:
        for future in futures.values():
            future.result()


def test_scorer_factory_runs_once_per_task(spark, tmp_path):
    def factory():
        with (tmp_path / "runs").open("a") as call_log:
            call_log.write("x")
        return len

    texts_df = spark.range(0, 60, 1, 3).selectExpr("repeat('a', id) AS tweet_text")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        actual = column(
            FunctionScorer(factory=factory).score(texts_df), "sentiment_score"
        )
    assert (actual, (tmp_path / "runs").read_text()) == (list(range(60)), "xxx")


def test_classifier_learns_rare_words_in_large_vocabulary(spark):
    noise_df = spark.range(600).select(
        expr(
            "array_join(transform(sequence(1, 1000), n -> concat('w', id div 2, 'x', n)), ' ')"
        ),
        lit("neutral"),
    )
    rare_rows = [("zonky", "positive"), ("", "neutral"), ("blargh", "negative")]
    train_df = table(spark, "tweet_text string, human_label string", rare_rows).union(
        noise_df
    )
    model = classifier.train(train_df)
    predictions_df = classifier.predict(model, posts(spark, ["zonky", "blargh"]))
    assert column(predictions_df, "predicted_label", order="post_id") == [
        "positive",
        "negative",
    ]


def test_sentiment_label_thresholds_are_inclusive(spark):
    scores_df = table(spark, "score double", [(0.05,), (0.0499,), (-0.05,)])
    labels_df = scores_df.select(sentiment_label(col("score")).alias("label"))
    assert column(labels_df, "label") == ["positive", "neutral", "negative"]


def test_malformed_messages_are_retained_with_raw_payload(spark):
    # Synthetic messages, deliberately corrupted for this test.
    payloads = [
        b'{"user": 7, "text": "caf\xe9", "Location": "x", "timestamp": "2024-02-01T13:00+01:00"}',
        b'{"text": "", "timestamp": "noon"}',
        b'{"user": "ann", text: oops}',
        None,
    ]
    expected = [
        (0, 0, "7", "caf�", None, NOON, False, None),
        (0, 1, None, "", None, None, False, None),
        (0, 2, None, None, None, None, True, '{"user": "ann", text: oops}'),
        (0, 3, None, None, None, None, True, ""),
    ]
    assert_rows_equal(parse_messages(make_messages(spark, payloads)), expected)


def test_published_posts_round_trip_through_json(spark, data_dir):
    expected = {
        post_id: (*texts, timestamp and timestamp.isoformat())
        for post_id, *texts, timestamp in read_table(spark, data_dir, "posts").collect()
    }
    published = queries.post_publish_json(spark, data_dir).collect()
    assert sorted(row.post_id for row in published) == sorted(expected)
    for post_id, key, payload, *fields in published:
        assert key is None and tuple(fields) == expected[post_id]
        field_names = ("user", "text", "location", "timestamp")
        assert list(json.loads(payload).items()) == list(zip(field_names, fields))


def test_daily_volume(spark, data_dir):
    result = reports.compute_daily_volume(read_table(spark, data_dir, "posts"))
    assert_matches_sql(result, load_sql("daily_post_volume"), data_dir)


def assert_frequent_words(result, counts):
    total = sum(counts.values())
    reported = {
        word: (estimate, total_words)
        for word, estimate, total_words in result.collect()
    }
    assert {
        word for word, count in counts.items() if count >= 0.002 * total
    } <= reported.keys()
    for word, (estimate, total_words) in reported.items():
        assert total_words == total and counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_frequent_unknown_words(spark, data_dir):
    counts = dict(run_sql(load_sql("exact_unknown_words"), data_dir)[1])
    assert_frequent_words(queries.post_frequent_words_approx(spark, data_dir), counts)


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, lexicon):
    unknown_words = (
        [f"rare{n}" for n in range(100_000)] + ["often"] * 205 + ["seldom"] * 95
    )
    random.Random(8).shuffle(unknown_words)
    texts = [
        None,
        "Good " * 500,
        *(" ".join(unknown_words[n::50]).upper() for n in range(50)),
    ]
    result = reports.find_frequent_unknown_words(
        posts(spark, texts).repartition(2), lexicon
    )
    assert_frequent_words(result, Counter(unknown_words))


@pytest.mark.parametrize(("scale", "lead"), [("sf0.01", 0.10), ("sf0.1", 0.25)])
def test_classifier_beats_majority_class_baseline(spark, data_root, scale, lead):
    data_dir = str(data_root / scale)
    labels = dict(read_table(spark, data_dir, "post_labels").collect())
    predictions = queries.sentiment_classifier(spark, data_dir).collect()
    assert len(predictions) == read_table(spark, data_dir, "posts").count()
    test_set = [
        (labels[post_id], pred)
        for post_id, split, pred in predictions
        if split == "test"
    ]
    baseline = max(Counter(label for label, _ in test_set).values())
    assert sum(label == pred for label, pred in test_set) >= baseline + lead * len(
        test_set
    )


def test_classifier_fits_on_training_split_only(spark):
    posts_df = posts(spark, ["wicked", "wicked", "lame", None, "", "lame"])

    def classify(human_labels):
        labels_df = table(
            spark, "post_id long, human_label string", human_labels.items()
        )
        return classifier.classify_posts(posts_df, labels_df)

    result = classify(
        {0: "negative", 1: "positive", 2: "negative", 3: "Positive", 5: "positive"}
    )
    splits = ["test", "train", "train", "unlabelled", "unlabelled", "test"]
    assert column(result, "data_split", order="post_id") == splits
    labels = column(result, "predicted_label", order="post_id")
    assert labels == [
        "positive",
        "positive",
        "negative",
        labels[4],
        labels[3],
        "negative",
    ]
    assert set(column(classify({0: "positive"}), "predicted_label")) == {"neutral"}
    assert set(column(classify({1: "positive"}), "predicted_label")) == {"positive"}
