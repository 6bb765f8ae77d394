"""Adaptive prefix filtering (Wang, Li and Feng, 2012) for token sets sorted rarest first.

Two sets with an overlap of `a` tokens share at least one among the first `size - a + 1` of each. If
both prefixes are extended by `k - 1` tokens, they must share `k`. Longer prefixes cost more to
probe but leave fewer candidate pairs to verify, so `k` is chosen per set.

Tokens unique to one set sort first. They count toward its size but are not stored.
"""

from dataclasses import dataclass

import numpy as np

from furlong.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from furlong.llm.shingle_ranks import estimated_frequencies

MAX_MATCHES = 4


@dataclass(frozen=True)
class JaccardThreshold:
    """The threshold `100 * intersection >= percent * union` and its integer overlap bounds."""

    percent: int

    def least_overlap(self, size):
        """Return the minimum overlap between a set of this size and any similar set."""
        return -(-self.percent * size // 100)

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def take_prefixes(tokens: Ragged, lengths: np.ndarray) -> Ragged:
    """Return each set's prefix, clipping `lengths` to the number of available tokens."""
    lengths = np.clip(lengths, 0, tokens.lengths)
    return Ragged(
        tokens.values[concat_ranges(tokens.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )


def base_prefix_lengths(
    tokens: Ragged, sizes: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return the number of stored tokens in each set's prefix for `k = 1`.

    A length below 1 means the set cannot be similar to any other.
    """
    return tokens.lengths - threshold.least_overlap(np.maximum(sizes, 1)) + 1


def choose_required_matches(
    tokens: Ragged, sizes: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Choose the number of required prefix matches that minimizes each set's estimated cost.

    Each prefix token costs one probe per other set that contains it. A candidate takes at least
    `matches` probes, so there are at most `probes / matches` candidates. Verifying each one costs
    a pass over the set.
    """
    base_lengths = base_prefix_lengths(tokens, sizes, threshold)
    costs = []
    for matches in range(1, MAX_MATCHES + 1):
        prefix = take_prefixes(tokens, base_lengths + matches - 1)
        probes = prefix.sums(estimated_frequencies(prefix.values) - 1, np.float64)
        is_feasible = matches <= threshold.least_overlap(sizes)
        costs.append(np.where(is_feasible, probes + probes / matches * sizes, np.inf))
    return np.argmin(costs, axis=0) + 1


class PrefixSearch:
    """In-memory set similarity search using an inverted index of maximum-length prefixes."""

    def __init__(
        self,
        tokens: Ragged,
        sizes: np.ndarray,
        matches: np.ndarray,
        threshold: JaccardThreshold,
    ):
        unique_tokens, dense_ids = np.unique(tokens.values, return_inverse=True)
        self._tokens = Ragged(dense_ids, tokens.offsets)
        self._sizes = sizes
        self._matches = matches
        self._rule = threshold
        self._base = base_prefix_lengths(tokens, sizes, threshold)
        self._marked = np.zeros(len(unique_tokens), bool)

        prefixes = take_prefixes(self._tokens, self._base + MAX_MATCHES - 1)
        order = np.argsort(prefixes.values, kind="stable")
        posting_counts = np.bincount(prefixes.values, minlength=len(unique_tokens))
        self._lists = Ragged(order, lengths_to_offsets(posting_counts))
        self._holder = prefixes.row_numbers()
        self._tokens_left = tokens.lengths[self._holder] - concat_ranges(
            0, prefixes.lengths
        )

    def candidates(self, row: int) -> np.ndarray:
        """Return the indices of sets before `row` that pass the prefix and positional filters."""
        matches = self._matches[row]
        postings = self._lists.take(
            self._tokens[row][: max(self._base[row] + matches - 1, 0)]
        )
        other_rows = self._holder[postings.values]
        lengths = self._tokens.lengths
        remaining = np.minimum(
            self._tokens_left[postings.values], lengths[row] - postings.row_numbers()
        )
        max_overlap = np.minimum(
            remaining + matches - 1, np.minimum(lengths[other_rows], lengths[row])
        )
        required_overlap = self._rule.needed_overlap(
            self._sizes[row], self._sizes[other_rows]
        )
        match_counts = np.bincount(
            other_rows[(other_rows < row) & (max_overlap >= required_overlap)]
        )
        return np.flatnonzero(match_counts >= matches)

    def verify(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates similar to set `row` and their exact intersection sizes."""
        candidate_tokens = self._tokens.take(candidates)
        self._marked[self._tokens[row]] = True
        overlaps = candidate_tokens.sums(self._marked[candidate_tokens.values])
        self._marked[self._tokens[row]] = False
        is_similar = overlaps >= self._rule.needed_overlap(
            self._sizes[row], self._sizes[candidates]
        )
        return candidates[is_similar], overlaps[is_similar]

    def links(self, labels: np.ndarray) -> np.ndarray:
        """Return similar pairs with different labels as a 3 x n array: both indices and overlap."""
        edges = [np.empty((3, 0), np.int64)]
        for row in range(1, len(labels)):
            candidates = self.candidates(row)
            neighbors, overlaps = self.verify(
                row, candidates[labels[candidates] != labels[row]]
            )
            edges.append(np.stack([np.full(len(neighbors), row), neighbors, overlaps]))
        return np.hstack(edges)

    def merge_labels(self, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component of similar sets its minimum label.

        Sets that share a label are treated as already connected. Candidates are verified in
        batches, because one match makes it unnecessary to verify the rest of that cluster.
        """
        labels = labels.copy()
        for row in range(1, len(labels)):
            candidates, batch_size = self.candidates(row), 4
            while len(candidates := candidates[labels[candidates] != labels[row]]):
                neighbors, _ = self.verify(row, candidates[:batch_size])
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                min_label, *other_labels = sorted({labels[row], *labels[neighbors]})
                for label in other_labels:
                    labels[labels == label] = min_label
        return labels
