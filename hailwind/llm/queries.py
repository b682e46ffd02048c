"""Predefined corpus queries, each applying one operator to the full ``documents`` table.

They return counts and hashes instead of long texts and token lists, so results are cheap to
compare across runs or against another implementation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    sha2,
    size,
    transform,
)

from hailwind.llm.bpe import encode_documents
from hailwind.llm.documents import split_words
from hailwind.llm.fingerprints import sketch_to_hex, sketch_documents
from hailwind.llm.host_rules import evaluate_documents
from hailwind.llm.jaccard_join import (
    SimilarityConfig,
    cluster_with_link_counts,
    cluster_near_duplicates,
)
from hailwind.llm.line_templates import clean_lines
from hailwind.llm.mixing import MixConfig, allocate_copies, assign_cyclic_weights
from hailwind.llm.quality_classifier import fit_quality_model
from hailwind.llm.secret_scan import BASE_SECRET_KINDS, scan_secrets
from hailwind.llm.substring_dedup import remove_duplicate_substrings
from hailwind.llm.token_files import read_token_files, write_token_files
from hailwind.session import create_scratch_folder
from hailwind.sources.parquet import read_table

END_OF_DOCUMENT_ID = 2
MIN_QUALITY_SCORE = 0.7
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.9)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and a keep/drop decision per document, using ``source`` as host."""
    return evaluate_documents(_read_documents(spark, data_dir), host="source")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded bottom-k sketch and estimated shingle count."""
    fingerprint = sketch_to_hex(col("sketch")).alias("fingerprint")
    return sketch_documents(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "n_shingles"
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, using ``doc_id`` as repository and ``source`` as owner."""

    def filter_spans(field: str, values: list[str]) -> Column:
        return F.filter("spans", lambda span: span[field].isin(values))

    def count_spans(field: str, value: str) -> Column:
        return size(filter_spans(field, [value])).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    docs = _read_documents(spark, data_dir)
    return scan_secrets(
        docs, repository="doc_id", owner="source", whole_matches=True
    ).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in BASE_SECRET_KINDS),
        sha2(format_spans(filter_spans("kind", BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
        format_spans(filter_spans("verdict", ["live"])).alias("live_spans"),
    )


def pareto_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2 and 3 and return the sampled word count per document."""
    docs = _read_documents(spark, data_dir)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return allocate_copies(docs, MixConfig(assign_cyclic_weights(docs))).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "inclusion"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document and return hashes of its token ids and decoded text."""
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(_read_documents(spark, data_dir), with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark)
    write_token_files(_read_documents(spark, data_dir), output_dir, END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster as in :func:`jaccard_groups`, and also count each document's direct links."""
    return cluster_with_link_counts(
        _read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    )


def attention_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, then score every document."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_passages",
        "top_passage",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words and return a hash of the remaining words."""
    remaining_words = array_join(split_words(col("text")), " ")
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), window_words=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template appears in ten or more documents and return the cleaned texts."""
    return clean_lines(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
