"""Prefix-filter signatures built from token combinations, for Jaccard set similarity joins.

All sets sort their tokens in one global order, rarest first. For a set of ``n`` tokens, at most
``n - ceil(threshold * n)`` can be missing from a matching set, so standard prefix filtering indexes
one more than that. Frequent tokens are not selective, however, so high-frequency classes are
indexed by combinations of ``k`` tokens. The prefix is extended to compensate: the first ``k - 1``
tokens of a group do not count towards its length. To limit the number of combinations, each class
is hash-partitioned into groups, and only tokens in the same group are combined.

There are no false negatives. Given two matching sets, take the one whose prefix ends first. If they
shared no signature, each group of that prefix would have at most ``k - 1`` tokens in the other set,
so more tokens would be missing than the threshold allows. (Based on Wang et al., "Local Similarity
Search for Unstructured Text", 2016.)
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures for a Jaccard similarity threshold.

    Tokens in at most ``class_limits[0]`` sets are indexed individually, those in at most
    ``class_limits[1]`` sets in pairs, and so on. Above the last limit, combinations grow by one.
    """

    threshold: Fraction
    class_limits: tuple[int, ...] = (16, 256)

    def spare_tokens(self, size: int) -> int:
        """Return the maximum number of a set's tokens that can be missing from a matching set."""
        return size - math.ceil(self.threshold * size)

    def signatures(self, tokens: np.ndarray, frequencies: np.ndarray) -> list[int]:
        """Return a set's distinct signatures, given the number of sets containing each token.

        The group count depends on the size band, which spans consecutive powers of two. Pairs match
        in the smaller set's band, so signatures cover every band that a smaller match could be in.
        """
        order = np.lexsort((tokens, frequencies))
        tokens = tokens[order]
        frequencies = frequencies[order]
        # Singleton tokens count towards the prefix length but cannot match another set.
        n_singletons = int(np.searchsorted(frequencies, 2))
        max_missing = self.spare_tokens(len(tokens))
        if n_singletons > max_missing:
            return []
        combination_sizes = 1 + np.searchsorted(
            self.class_limits, frequencies[n_singletons:]
        )
        tokens_and_sizes = (tokens[n_singletons:].tolist(), combination_sizes.tolist())
        bands = range(
            (len(tokens) - max_missing).bit_length(), len(tokens).bit_length() + 1
        )
        return list(
            {
                s
                for band in bands
                for s in self._sign(
                    *tokens_and_sizes, max_missing + 1 - n_singletons, band
                )
            }
        )

    def _sign(
        self,
        tokens: list[int],
        combination_sizes: list[int],
        n_remaining: int,
        band: int,
    ) -> Iterator[int]:
        n_groups = self._groups_per_class(smallest_size=2 ** (band - 1))
        groups: dict[tuple[int, int], list[int]] = defaultdict(list)
        for token, k in zip(tokens, combination_sizes):
            k, group = (k, token % n_groups) if n_groups else (1, 0)
            group_tokens = groups[k, group]
            for combination in combinations(group_tokens, k - 1) if k > 1 else [()]:
                yield (band + token + sum(combination)) % 2**63
            group_tokens.append(token)
            n_remaining -= len(group_tokens) >= k
            if not n_remaining:
                return

    def _groups_per_class(self, smallest_size: int) -> int:
        """Return the group count: about one per two prefix tokens, capped so prefixes fit the set.

        Returns 0 if the band's sets are too small for combinations and must index single tokens.
        """
        max_missing = self.spare_tokens(smallest_size)
        overhead_per_group = sum(range(len(self.class_limits) + 1))
        max_extension = smallest_size - max_missing - 1
        return min(max_missing // 2 + 1, max_extension // max(overhead_per_group, 1))
