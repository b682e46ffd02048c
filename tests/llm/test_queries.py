"""Test the built-in queries and the corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hailwind.llm import queries
from hailwind.llm.__main__ import get_corpus_queries, main
from hailwind.llm.documents import checkpoint_stage
from hailwind.llm.token_cache import read_tokenizer
from hailwind.sql_files import load_sql
from tests.llm.corpora import (
    to_multiset,
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_secret_scan import find_base_spans
from tests.support import in_parallel, table

QUERIES = [*get_corpus_queries().values(), corpus_pipeline.run]


@pytest.fixture(scope="module")
def samples(data_root):
    """Return the sample data directory, preferring the copy with nulls if it exists."""
    return str(next(p for p in (data_root / "odd", data_root / "sf0.01") if p.exists()))


def read_sorted_rows(data_dir, table_name):
    return (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id").to_pylist()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.host_quality_rules, "document_measures"),
        (queries.jaccard_groups, "jaccard_groups"),
        (queries.repeated_passage_removal, "repeated_passage_removal"),
    ],
)
def test_query_matches_reference_sql(spark, samples, query, statement):
    conn = duckdb.connect()
    conn.read_parquet(f"{samples}/documents.parquet").create_view("documents")
    expected = conn.sql(load_sql(statement))
    assert to_multiset(query(spark, samples).select(expected.columns)) == to_multiset(
        expected.fetchall()
    )


def test_token_digests_match_reference_tokenizer(spark, samples):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    digests = []
    index_rows = []
    offset = 0
    for row in read_sorted_rows(samples, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests.append(
            (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
        index_rows.append(
            (
                row["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert to_multiset(queries.bpe_round_trip(spark, samples)) == to_multiset(digests)
    assert to_multiset(queries.token_file_index(spark, samples)) == to_multiset(
        index_rows
    )


def test_secret_digests_match_brute_force(spark, samples):
    results = queries.secret_ownership(spark, samples).orderBy("doc_id").collect()
    for row, document in zip(
        results, read_sorted_rows(samples, "documents"), strict=True
    ):
        spans = find_base_spans(document["text"], whole_matches=True)
        serialized = [":".join(map(str, s)) for s in spans]
        counts = Counter(s[0] for s in spans)
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(serialized))
        assert set(serialized) <= set(row.spans.split(","))


def test_secret_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake credentials for testing.
    expected = {
        "😀 PassWord: abcdef": "assign:2:18",
        f'"api_key" = "{"0a" * 12}"': "assign:1:37,hex:13:37",
        f"token=AKIA{'Q7' * 8}": "assign:0:26,access:6:26",
        "password = abcde": "",
        None: "",
    }
    rows = [(n, text, "web") for n, text in enumerate(expected)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results = queries.secret_ownership(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in results] == list(expected.values())
    assert [row.base_sha256 for row in results] == list(map(sha256, expected.values()))


def test_source_mix_approximately_preserves_total_word_count(spark, samples, tmp_path):
    main(["pareto_source_mix", "--data", samples, "--output", f"{tmp_path}/mix"], spark)
    rows = spark.read.parquet(f"{tmp_path}/mix").collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.02
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_quality_is_predicted_for_held_out_documents(spark, samples):
    scores = {
        row.doc_id: row
        for row in queries.attention_quality_scores(spark, samples).collect()
    }
    assert all(
        r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in scores.items()
    )
    labelled = [
        (scores[row["doc_id"]], row["quality"])
        for row in read_sorted_rows(samples, "labels")
    ]
    for label in (0, 1):
        is_correct = [
            r.predicted == label
            for r, y_true in labelled
            if r.held_out and y_true == label
        ]
        assert np.mean(is_correct) >= 0.9


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_input(spark, tmp_path, query):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result_df = query(spark, str(tmp_path))
    assert result_df.columns[0] == "doc_id"
    assert result_df.collect() == []


def test_queries_preserve_rows_when_all_texts_are_null_or_blank(spark, tmp_path):
    rows = [*[(None, None, None)] * 2, (1, None, None), (2, "", None), (3, " \n", None)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = table(
        spark, "doc_id long, quality int", [(None, 1), (1, 0), (2, None), (3, 1)]
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    def count_doc_ids(query):
        return Counter(row.doc_id for row in query(spark, str(tmp_path)).collect())

    with in_parallel(count_doc_ids, get_corpus_queries().values()) as futures:
        assert all(
            future.result() == {None: 2, 1: 1, 2: 1, 3: 1}
            for future in futures.values()
        )


def test_each_pipeline_stage_produces_expected_output(spark):
    sources = ["a", "b", "c"]
    pages = [
        (n, f"{generate_text(n, 150)}\nPage {n} of the archive", sources[n % 3])
        for n in range(60)
    ]
    duplicates = [
        (60, pages[7][1], "a"),
        (61, apply_random_edits(generate_text(8, 150), 1, 1), "b"),
    ]
    low_quality = [(70, "buy now " * 50, "a"), (71, None, "b"), (72, "too short", None)]
    docs = make_documents(spark, [*pages, *duplicates, *low_quality])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_stage(stage(spark, docs, ""))
        outputs[name] = docs.orderBy("doc_id").collect()

    assert [row.doc_id for row in outputs["quality_rules"]] == list(range(62))
    assert [row.doc_id for row in outputs["line_dedup"] if "archive" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert outputs["near_duplicates"] == outputs["line_dedup"][:60]
    assert Counter(row.source for row in outputs["source_mix"]) == {
        "a": 10,
        "b": 20,
        "c": 30,
    }
    tokenizer = Tokenizer.from_str(read_tokenizer())
    decoded = [tokenizer.decode(row.token_ids) for row in outputs["bpe_encoding"]]
    assert decoded == [row.text for row in outputs["source_mix"]]
    assert decoded == [row.decoded for row in outputs["bpe_encoding"]]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, stage):
    docs = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), (None, None, None)])
    )
    result_df = stage(spark, docs, "")
    assert 2000 in {row.doc_id for row in result_df.collect()}
    assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
