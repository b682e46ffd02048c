"""Training corpus pipeline: filter, clean, deduplicate, mix and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns, regardless of column names. See :mod:`hailwind.llm`
for how null texts and ids, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, length, size, xxhash64

from hailwind.llm.bpe import encode_documents
from hailwind.llm.documents import checkpoint_stage
from hailwind.llm.host_rules import filter_documents
from hailwind.llm.jaccard_join import SimilarityConfig, one_of_each_group
from hailwind.llm.line_templates import remove_boilerplate
from hailwind.llm.mixing import MixConfig, assign_cyclic_weights, mix_documents
from hailwind.session import build_session
from hailwind.sources.files import AtomicJsonDocument, StoragePath
from hailwind.sources.parquet import read_table
from hailwind.sources.table_folder import TableFolder

log = logging.getLogger(__name__)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule (e.g. null or empty text) or come from a rejected source."""
    return filter_documents(docs, host="source")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop boilerplate lines and boilerplate-only documents; recompute ``n_chars`` if present."""
    cleaned = remove_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the smallest id per group."""
    return one_of_each_group(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with source weights cycling through 1, 2 and 3, up to three rows per document."""
    return mix_documents(docs, MixConfig(assign_cyclic_weights(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``decoded`` text and ``n_tokens``.

    Null text produces no tokens and decodes to an empty string.
    """
    encoded = encode_documents(docs, with_decoded=True)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_stage(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but persist stage outputs in ``work_dir`` and skip completed stages.

    An interrupted job loses only the stage in progress; partially written tables are never read.
    Raises ValueError if ``work_dir`` was built from different input files or the files have since
    changed. Use a new directory after changing the stages themselves.
    """
    docs = read_table(spark, data_dir, "documents")
    _bind_work_dir_to_input(StoragePath(spark, work_dir), docs)
    for name, stage in STAGES:
        table = TableFolder(spark, f"{work_dir}/{name}")
        if not (existing_state := table.state()):
            table.replace(stage(spark, docs, data_dir))
        docs = table.read()
        log.info(
            "%s %s: %d rows",
            "Reused" if existing_state else "Finished",
            name,
            docs.count(),
        )
    return docs


def _bind_work_dir_to_input(work_dir: StoragePath, docs: DataFrame) -> None:
    """Record or verify the work directory's fingerprint of input file paths, sizes and mtimes."""
    file_hash = xxhash64(
        *(f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time"))
    )
    (digest,) = (
        docs.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()
    )
    manifest_file = AtomicJsonDocument(work_dir, "input")
    if not (manifest := manifest_file.read()):
        manifest_file.write({"files": digest})
    elif manifest["files"] != digest:
        raise ValueError(
            f"{work_dir} holds the stages of other documents; take a new folder"
        )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the pipeline, creating a SparkSession if none is provided."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    parser.add_argument(
        "--work", help="a folder that keeps finished stages for a restart"
    )
    args = parser.parse_args(arguments)
    spark = spark or build_session("corpus-pipeline")
    result = (
        run_resumable(spark, args.data, args.work)
        if args.work
        else run(spark, args.data)
    )
    result.write.parquet(args.output)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    main()
