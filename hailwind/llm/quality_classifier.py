"""Scores document quality with attention-based multiple-instance learning.

Labels apply to whole documents but are often determined by a few passages. Each document is
therefore treated as a bag of passages: every passage is encoded, the network learns attention
weights from the document labels, and the weighted mean of the passages is scored.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from hailwind.llm.blocks import Columns, unflatten_lists, map_blocks, flatten_lists
from hailwind.llm.documents import checkpoint_stage, select_texts
from hailwind.llm.gated_attention import GatedAttention
from hailwind.llm.passages import N_FEATURES, extract_passage_features


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted quality classifier. It has a few thousand parameters and can be pickled."""

    network: GatedAttention
    passage_words: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``n_passages`` and ``top_passage`` for each input row.

        The score is the probability of label 1 and depends only on the full text. ``top_passage``
        is the zero-based index of the passage with the highest attention, taking the first on ties.

        A null or empty text is scored as one empty passage. Null ids and duplicate rows pass
        through, other columns are ignored, and empty input returns no rows. No shuffle is needed.
        """

        def score_block(block: pa.RecordBatch) -> Columns:
            features, offsets = extract_passage_features(
                block["text"], self.passage_words
            )
            # Round off floating-point noise that depends on the other texts in the block.
            scores, attention = (
                v.round(9) for v in self.network.predict(features, offsets)
            )
            top_passages = [
                attention[start:end].argmax()
                for start, end in itertools.pairwise(offsets)
            ]
            return {
                "score": scores,
                "n_passages": np.diff(offsets),
                "top_passage": top_passages,
            }

        schema = "doc_id long, score double, n_passages long, top_passage long"
        return map_blocks(select_texts(docs), score_block, schema)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    passage_words: int = 64,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on ``docs``, given a 0 or 1 ``label`` per ``doc_id`` in ``labels``.

    The network is fitted on a uniform sample of whole labelled documents, limited to
    ``max_documents`` documents and ``max_passages`` passages in total. This bounds the features
    collected to the driver, at 500 bytes per passage. Sampling is hash-based, so the model does not
    depend on partitioning.

    Null labels and null ids are ignored. Multiple labels for one id are averaged, and duplicate
    rows count once. With no training data, the model scores every text 0.5.
    """
    sampling_hash = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.select(col("doc_id").cast("long"), col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(sampling_hash)
        .limit(max_documents)
    )

    def encode_block(block: pa.RecordBatch) -> Columns:
        features, offsets = extract_passage_features(block["text"], passage_words)
        bags = unflatten_lists(features.ravel(), offsets * N_FEATURES)
        return {"n_passages": np.diff(offsets), "features": bags}

    training_docs = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    training_docs = training_docs.select(
        xxhash64(sampling_hash, "text").alias("bag"), "label", "text"
    )
    schema = "bag long, label double, n_passages long, features array<float>"
    bags = _collect_bags(
        checkpoint_stage(map_blocks(training_docs, encode_block, schema)),
        max_documents,
        max_passages,
    )

    features, offsets = flatten_lists(bags["features"].combine_chunks())
    features, offsets = features.reshape(-1, N_FEATURES), offsets // N_FEATURES
    network = GatedAttention.fit(
        features, offsets, bags["label"].to_numpy(), steps, seed
    )
    return QualityModel(network, passage_words)


def _collect_bags(bags: DataFrame, max_documents: int, max_passages: int) -> pa.Table:
    """Collect bags to the driver in hash order, up to the document and passage limits."""
    bags = bags.filter(col("n_passages") <= max_passages).dropDuplicates(["bag"])
    sizes = (
        bags.select("bag", "n_passages").orderBy("bag").limit(max_documents).toArrow()
    )
    selected_hashes = sizes["bag"].to_numpy()[
        np.cumsum(sizes["n_passages"].to_numpy()) <= max_passages
    ]
    within_limits = (
        col("bag") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    return bags.filter(within_limits).toArrow().sort_by("bag")
