"""Detects credentials in text and classifies them as leaks or examples based on ownership.

A key shared by many unrelated owners was copied from documentation. A high-entropy key with a
single owner is probably live, however many repositories contain it. Candidates are hashed inside
the scan task, so no plaintext secret is written to shuffle files or results.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hailwind.functions.columns import record
from hailwind.llm.blocks import Columns, map_blocks
from hailwind.llm.documents import (
    as_column,
    join_aggregate,
    checkpoint_stage,
    select_texts,
)


class _Detector(NamedTuple):
    kind: str
    pattern: str
    group: int
    min_length: int


# Credential patterns. ``group`` is the capture group that contains the secret value.
_DETECTORS = (
    _Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    _Detector("access", r"AKIA[A-Z0-9]{16,}", group=0, min_length=20),
    _Detector("hex", r"[0-9a-f]{24,}", group=0, min_length=24),
    _Detector("opaque", r"[A-Za-z0-9+/_-]{24,}={0,2}", group=0, min_length=24),
)
SECRET_KINDS = [detector.kind for detector in _DETECTORS]
# Spans of these kinds are always reported. Opaque tokens are reported only if classified as live.
BASE_SECRET_KINDS = SECRET_KINDS[:-1]

_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|password|secret|your|xxxx|123456", re.I
)
_MIXED_ALPHANUMERIC_PATTERN = re.compile("(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])")
_MIN_ENTROPY_BITS = 3.0
_SCAN_SCHEMA = (
    "doc_id long, repository long, owner long, "
    "candidates array<struct<start int, kind_no int, end int, hash binary, looks_random boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan documents for secrets and return ``doc_id`` and ``spans`` for each input row.

    Spans are sorted by start offset, then in ``SECRET_KINDS`` order. Each has a ``kind``, the
    secret's ``start`` and exclusive ``end`` in code points, the corpus-wide ``n_repositories`` and
    ``n_owners`` with the same secret, and a ``verdict``:

    - ``example``: at least ``example_owners`` owners and ``example_repositories`` repositories;
    - ``live``: a single owner, high entropy and no placeholder text;
    - ``unclear``: anything else.

    With ``whole_matches``, an assignment's span starts at its key, such as ``password``, instead
    of its value. Ownership counts and verdicts always depend on the value alone.

    Null and empty texts have no spans. Null owners count as one owner, and an owner's null
    repositories count as one repository. Duplicate rows get the same spans and do not inflate the
    counts. Other columns are ignored, and empty input returns no rows.
    """
    ownership_cols = {"repository": as_column(repository), "owner": as_column(owner)}
    texts = select_texts(
        docs, **{name: xxhash64(col) for name, col in ownership_cols.items()}
    )
    # Checkpoint the generated row ids before use so that they stay stable.
    scanned = map_blocks(
        texts, lambda block: _scan_block(block, whole_matches), _SCAN_SCHEMA
    )
    scanned = checkpoint_stage(scanned.withColumn("row", monotonically_increasing_id()))
    candidates = scanned.select("row", "repository", "owner", inline("candidates"))

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_owners) & (n_repositories >= example_repositories),
            "example",
        )
        .when((n_owners == 1) & F.col("looks_random"), "live")
        .otherwise("unclear")
    )
    span = struct("kind", "start", "end", "n_repositories", "n_owners", "verdict")
    sortable_span = record(start=F.col("start"), kind_no=F.col("kind_no"), span=span)
    spans_by_row = (
        join_aggregate(candidates, _aggregate_ownership(candidates), "hash")
        .withColumns(
            {"kind": get(lit(SECRET_KINDS), F.col("kind_no")), "verdict": verdict}
        )
        .filter(F.col("kind").isin(BASE_SECRET_KINDS) | (F.col("verdict") == "live"))
        .groupBy("row")
        .agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    )
    all_rows = scanned.select("row", "doc_id").join(spans_by_row, "row", "left")
    return all_rows.select("doc_id", coalesce("spans", array()).alias("spans"))


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count repositories and owners per secret, aggregating in stages to avoid hot-key skew."""
    return (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .count()
        .groupBy("hash")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )


def _scan_block(block: pa.RecordBatch, whole_matches: bool) -> Columns:
    """Prefilter texts with Arrow's regex engine, then extract spans from the few that match."""
    raw_texts = block["text"].cast(pa.large_binary())
    has_match = np.column_stack(
        [
            pc.match_substring_regex(raw_texts, detector.pattern).to_numpy(
                zero_copy_only=False
            )
            for detector in _DETECTORS
        ]
    )
    candidates: list[list[tuple]] = [[] for _ in range(len(block))]
    for row in np.flatnonzero(has_match.any(axis=1)):
        text = raw_texts[row].as_py().decode(errors="replace")
        candidates[row] = list(
            _find_candidates(
                text, np.flatnonzero(has_match[row]).tolist(), whole_matches
            )
        )
    return {"candidates": candidates}


def _find_candidates(
    text: str, kind_indices: Sequence[int], whole_matches: bool
) -> Iterator[tuple]:
    is_covered = np.zeros(len(text), bool)
    for kind_index in kind_indices:
        detector = _DETECTORS[kind_index]
        for match in re.finditer(detector.pattern, text, re.ASCII):
            secret, (start, end) = match[detector.group], match.span(detector.group)
            is_new_token = (
                _MIXED_ALPHANUMERIC_PATTERN.match(secret)
                and not is_covered[start:end].any()
            )
            if len(secret) >= detector.min_length and (
                detector.kind in BASE_SECRET_KINDS or is_new_token
            ):
                is_covered[start:end] = True
                digest = hashlib.blake2b(secret.encode(), digest_size=16).digest()
                span_start = match.start() if whole_matches else start
                yield span_start, kind_index, end, digest, _looks_random(secret)


def _looks_random(secret: str) -> bool:
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS and not _PLACEHOLDER_PATTERN.search(secret)
