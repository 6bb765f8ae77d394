"""Bin packing within a single task: best fit followed by local search."""

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

# Stop the search after this many consecutive rounds sample no improving exchange.
MAX_STALLED_ROUNDS = 12
_NO_ITEM = -1


def pack_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin index, from whichever of two searches uses fewer bins.

    Best-fit decreasing works well unless most items take about a third of a bin. It then pairs long
    items together and gets stuck in a local optimum, so a shuffled order is tried too.
    """
    orders = np.argsort(-lengths, kind="stable"), np.random.default_rng(0).permutation(
        len(lengths)
    )
    packings = (
        improve_packing(lengths, best_fit(lengths, capacity, order), capacity)
        for order in orders
    )
    return min(packings, key=np.max)


def best_fit(lengths: np.ndarray, capacity: int, order: np.ndarray) -> np.ndarray:
    """Assign each item, in `order`, to the fullest bin it fits in, and return the bin indices."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_gap = defaultdict(list)
    gaps = []
    num_bins = 0
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        gap_index = bisect_left(gaps, length)
        if gap_index == len(gaps):
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            gap = gaps[gap_index]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        bins[item] = bin_id
        if not bins_by_gap[gap - length]:
            insort(gaps, gap - length)
        bins_by_gap[gap - length].append(bin_id)
    return bins


def improve_packing(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange items between underfull bins while the sum of squared bin loads increases.

    An exchange is a move, a one-for-one swap or a two-for-one swap. It makes two bins' loads more
    uneven, concentrating free space in a few bins until they are empty. Each round applies many
    exchanges between disjoint pairs of bins. The remaining bins are renumbered from 0.
    """
    bins, rng = bins.copy(), np.random.default_rng(0)
    min_bins = -(-lengths.sum() // capacity)
    stalled_rounds = 0
    while stalled_rounds < MAX_STALLED_ROUNDS:
        bin_loads = np.bincount(bins, lengths).astype(np.int64)
        if np.count_nonzero(bin_loads) <= min_bins:
            break
        bundles = _sample_bundles(lengths, bins, bin_loads < capacity, rng)
        selected, partners = _choose_exchanges(bundles, bin_loads, capacity, rng)
        for source, target in ((selected, partners), (partners, selected)):
            for items in bundles.items[:, source]:
                has_item = items != _NO_ITEM
                bins[items[has_item]] = bundles.bins[target[has_item]]
        stalled_rounds = 0 if len(selected) else stalled_rounds + 1
    return np.unique(bins, return_inverse=True)[1]


@dataclass(frozen=True)
class _Bundles:
    """Groups of zero to two items that a bin can exchange. `items` has one column per bundle."""

    bins: np.ndarray
    items: np.ndarray
    lengths: np.ndarray


def _sample_bundles(
    lengths: np.ndarray,
    bins: np.ndarray,
    is_underfull: np.ndarray,
    rng: np.random.Generator,
) -> _Bundles:
    """Enumerate all bundles of underfull bins with up to four items; sample pairs in larger ones."""
    items = rng.permutation(np.flatnonzero(is_underfull[bins]))
    items = items[np.argsort(bins[items], kind="stable")]
    nonempty_bundles = [np.stack([items, np.full(len(items), _NO_ITEM)])]
    for offset in (1, 2, 3):
        pairs = np.stack([items[:-offset], items[offset:]])
        nonempty_bundles.append(pairs[:, bins[pairs[0]] == bins[pairs[1]]])
    nonempty_bundles = np.hstack(nonempty_bundles)
    open_bins = np.unique(bins[items])
    bundle_items = np.hstack([nonempty_bundles, np.full((2, len(open_bins)), _NO_ITEM)])
    bundle_lengths = np.where(bundle_items == _NO_ITEM, 0, lengths[bundle_items]).sum(
        axis=0
    )
    return _Bundles(
        np.concatenate([bins[nonempty_bundles[0]], open_bins]),
        bundle_items,
        bundle_lengths,
    )


def _choose_exchanges(
    bundles: _Bundles, bin_loads: np.ndarray, capacity: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select pairs of bundles to swap by descending gain, using each bin at most once."""
    load = bin_loads[bundles.bins]
    num_bundles = len(bundles.bins)

    # Pair each bundle with one of the longest bundles that would fit in its place.
    jittered_lengths = bundles.lengths + rng.random(num_bundles)
    order = np.argsort(jittered_lengths)
    target_lengths = bundles.lengths + capacity - load + rng.random(num_bundles)
    partner = order[np.searchsorted(jittered_lengths[order], target_lengths) - 1]

    load_delta = bundles.lengths[partner] - bundles.lengths
    gain = load_delta * (load + load_delta - load[partner])
    two_for_two = (bundles.items[1] != _NO_ITEM) & (
        bundles.items[1, partner] != _NO_ITEM
    )
    is_feasible = (
        (bundles.bins != bundles.bins[partner])
        & (load + load_delta <= capacity)
        & ~two_for_two
    )
    candidates = np.flatnonzero(is_feasible & (load_delta > 0) & (gain > 0))
    candidates = candidates[np.argsort(-gain[candidates], kind="stable")]

    selected, used_bins = [], set()
    bin_pairs = zip(
        bundles.bins[candidates].tolist(), bundles.bins[partner[candidates]].tolist()
    )
    for bundle, bin_pair in zip(candidates.tolist(), bin_pairs):
        if used_bins.isdisjoint(bin_pair):
            used_bins.update(bin_pair)
            selected.append(bundle)
    selected = np.array(selected, np.int64)
    return selected, partner[selected]
