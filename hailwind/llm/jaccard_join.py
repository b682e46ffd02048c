"""Clusters documents by the Jaccard similarity of their word shingles, with no false negatives.

1. **Prune.** A document with too many singleton shingles (found in no other text) cannot match
   another text. Corpus-wide counts over one range of shingle hashes rule out most documents.
2. **Deduplicate.** Documents with identical shingle sets are reduced to one set.
3. **Index.** Exact shingle frequencies are computed for the remaining sets, and each set gets its
   prefix signatures from :mod:`hailwind.llm.prefixes`.
4. **Verify.** :mod:`hailwind.llm.set_linking` computes the exact similarity of sets that share a
   signature, then counts the links or groups them into connected components.

Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from hailwind.llm.blocks import (
    Columns,
    sizes_to_offsets,
    unflatten_lists,
    map_blocks,
    offsets_to_segment_ids,
    flatten_lists,
)
from hailwind.llm.documents import (
    DOCUMENT_KEY,
    join_aggregate,
    select_keyed_texts,
    checkpoint_stage,
    text_or_empty,
)
from hailwind.llm.prefixes import PrefixScheme
from hailwind.llm.set_linking import BLOCK_TOKENS, count_links, link_sets, place_sets
from hailwind.llm.words import WordIndex

_PROFILE_SCHEMA = "doc_id long, order_id long, variant int, n_shingles long, digest binary, tokens array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The last two fields affect performance, never results."""

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = PrefixScheme.class_limits
    block_tokens: int = BLOCK_TOKENS

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be in (0, 1]"
            )

    @property
    def scheme(self) -> PrefixScheme:
        return PrefixScheme(
            Fraction(self.threshold).limit_denominator(10**6), self.class_limits
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the cluster's ``component_id`` for each input row.

    Each document is represented by its distinct shingles after ASCII lowercasing; a text shorter
    than one shingle counts as a single shingle. Two documents are linked if their similarity is at
    or above the threshold. ``component_id`` is the smallest id in the connected component.

    Null and blank texts have an empty set and no links. Duplicate rows get the same result. Rows
    with a null id are linked as usual, and ``component_id`` is null only if every id in the
    cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(_build_index(docs, config)).select(*_cluster_columns())


def cluster_with_link_counts(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like :func:`cluster_near_duplicates`, plus ``n_links``: each row's direct link count.

    Exact copies and duplicate rows are counted without being compared. Null and blank texts get 0.
    Distinct near-duplicates must be compared pairwise, so the cost is quadratic in cluster size.
    The work is split into tasks of bounded size, and the pairs are never materialized.
    """
    index = _build_index(docs, config)
    link_counts = count_links(index.open_sets, index.members, index.threshold)
    links_by_digest = index.sets.join(link_counts, "set_id", "left").select(
        "digest", (col("n_rows") - 1 + zeroifnull("n_linked")).alias("n_links")
    )
    rows = _assign_clusters(index).join(
        checkpoint_stage(links_by_digest), "digest", "left"
    )
    return rows.select(*_cluster_columns(), zeroifnull("n_links").alias("n_links"))


def one_of_each_group(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to the first row of each :func:`cluster_near_duplicates` cluster.

    All columns are preserved. Ties between duplicate rows are broken by a hash of the whole row.
    """
    representatives = _assign_clusters(_build_index(docs, config)).filter(
        col("first") == struct(*DOCUMENT_KEY, "doc_id")
    )
    rows = select_keyed_texts(docs, document=struct("*")).join(
        representatives.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    )
    canonical_doc = min_by("document", xxhash64(col("document").cast("string")))
    return (
        rows.groupBy(*DOCUMENT_KEY)
        .agg(canonical_doc.alias("document"))
        .select("document.*")
    )


class _SimilarityIndex(NamedTuple):
    """Inputs to the verification step: row profiles, distinct sets and their block assignments."""

    profiles: DataFrame
    sets: DataFrame
    open_sets: DataFrame
    members: DataFrame
    threshold: Fraction


def _build_index(docs: DataFrame, config: SimilarityConfig) -> _SimilarityIndex:
    rows = select_keyed_texts(docs, text_hash=xxhash64(text_or_empty()))
    profiles = _build_profiles(rows, _count_singleton_shingles(rows, config), config)
    set_id = F.min("row").alias("set_id")
    n_rows = count("*").alias("n_rows")
    sets = checkpoint_stage(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(set_id, n_rows, F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first"))
    )
    # Identical sets are either all candidates or all pruned, so both tables assign the same set_id.
    candidate_sets = checkpoint_stage(
        profiles.filter(size("tokens") > 0)
        .groupBy("digest")
        .agg(set_id, n_rows, first("tokens").alias("tokens"))
        .drop("digest")
    )
    members = place_sets(
        _build_postings(candidate_sets, config.scheme), config.block_tokens
    )
    return _SimilarityIndex(
        profiles, sets, candidate_sets, members, config.scheme.threshold
    )


def _assign_clusters(index: _SimilarityIndex) -> DataFrame:
    """Return each row's key, id, set digest, set size and cluster representative (``first``)."""
    roots = link_sets(index.open_sets, index.members, index.threshold)
    sets_with_root = index.sets.join(roots, "set_id", "left")
    sets_with_root = sets_with_root.withColumn("root", coalesce("root", "set_id"))
    representatives = sets_with_root.groupBy("root").agg(F.min("first").alias("first"))
    clusters_by_digest = join_aggregate(
        sets_with_root.select("digest", "root"), representatives, "root"
    )
    representative = coalesce("first", struct(*DOCUMENT_KEY, "doc_id")).alias("first")
    rows = index.profiles.join(clusters_by_digest, "digest", "left")
    return rows.select(*DOCUMENT_KEY, "doc_id", "digest", "n_shingles", representative)


def _cluster_columns() -> list[Column]:
    return [col("doc_id"), col("n_shingles"), col("first.doc_id").alias("component_id")]


def _count_singleton_shingles(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``n_lone`` per ``text_hash``: a lower bound on the shingles unique to that text.

    Only a fraction of the hash space is counted: twice the fraction of shingles a match may lack.
    This prunes texts that are more than half unique; all others continue to the next step.
    """
    sample_fraction = min(2 * (1 - config.scheme.threshold), 1)
    max_hash = -(2**63) + int(sample_fraction * (2**64 - 1))

    def sample_shingles(block: pa.RecordBatch) -> Columns:
        shingles, offsets = _build_shingle_sets(block["text"], config.shingle_words)
        is_sampled = shingles <= max_hash
        text_hashes = block["text_hash"].to_numpy()[
            offsets_to_segment_ids(offsets)[is_sampled]
        ]
        return {"shingle": shingles[is_sampled], "text_hash": text_hashes}

    return checkpoint_stage(
        map_blocks(
            rows.select("text_hash", "text"),
            sample_shingles,
            "shingle long, text_hash long",
        )
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("text_hash"), F.max("text_hash").alias("last_hash")
        )
        .filter(col("text_hash") == col("last_hash"))
        .groupBy("text_hash")
        .agg(count("*").alias("n_lone"))
    )


def _build_profiles(
    rows: DataFrame, singleton_counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's row id, set size and set digest, plus its shingles unless it was pruned."""
    scheme = config.scheme

    def profile_block(block: pa.RecordBatch) -> Columns:
        shingles, offsets = _build_shingle_sets(block["text"], config.shingle_words)
        sizes = np.diff(offsets)
        max_overlap = sizes - block["n_lone"].fill_null(0).to_numpy()
        is_candidate = (
            max_overlap * scheme.threshold.denominator
            >= sizes * scheme.threshold.numerator
        )
        spans = itertools.pairwise(offsets.tolist())
        return {
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end]) for start, end in spans
            ],
            "tokens": unflatten_lists(
                shingles[np.repeat(is_candidate, sizes)],
                sizes_to_offsets(sizes * is_candidate),
            ),
        }

    profiles = map_blocks(
        rows.join(singleton_counts, "text_hash", "left"), profile_block, _PROFILE_SCHEMA
    )
    # The generated row ids are stable because they are checkpointed before use.
    return checkpoint_stage(profiles.withColumn("row", monotonically_increasing_id()))


def _build_postings(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build an inverted index with one (``signature``, ``set_id``, ``size``) row per posting."""

    def compute_signatures(block: pa.RecordBatch) -> Columns:
        (tokens, offsets), (counts, _) = flatten_lists(block["tokens"]), flatten_lists(
            block["counts"]
        )
        spans = itertools.pairwise(offsets.tolist())
        signatures_per_set = [
            scheme.signatures(tokens[start:end], counts[start:end])
            for start, end in spans
        ]
        signatures, signature_offsets = flatten_lists(
            pa.array(signatures_per_set, pa.list_(pa.int64()))
        )
        set_indices = offsets_to_segment_ids(signature_offsets)
        set_ids = block["set_id"].take(set_indices)
        sizes = np.diff(offsets)[set_indices]
        return {"signature": signatures, "set_id": set_ids, "size": sizes}

    tokens = sets.select("set_id", explode("tokens").alias("token"))
    sets_with_counts = (
        join_aggregate(tokens, tokens.groupBy("token").count(), "token")
        # The join spreads a set's tokens across partitions, so map-side aggregation would not help.
        .repartition("set_id")
        .groupBy("set_id")
        .agg(collect_list(struct("token", "count")).alias("all"))
        .select(
            "set_id", col("all.token").alias("tokens"), col("all.count").alias("counts")
        )
    )
    return checkpoint_stage(
        map_blocks(
            sets_with_counts,
            compute_signatures,
            "signature long, set_id long, size long",
            by="tokens",
        )
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, with per-text offsets."""
    words = WordIndex(pc.ascii_lower(texts))
    shingle_starts = np.flatnonzero(
        (words.remaining >= shingle_words) | (words.position == 0)
    )
    shingles = words.window_hashes(shingle_starts, shingle_words)
    offsets = np.searchsorted(shingle_starts, words.bounds)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        shingles[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence)[offsets],
    )
