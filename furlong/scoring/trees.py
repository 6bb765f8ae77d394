"""An additive decision tree ensemble, evaluated per Arrow batch of aligned features."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd

from furlong.runtime import register_pickle_by_value


@dataclass(frozen=True)
class Split:
    """A tree node that splits on one feature. Each child is another split or a leaf value."""

    feature: str
    threshold: float
    categories: tuple[str, ...]
    missing_left: bool
    left: "Split | float"
    right: "Split | float"

    def goes_left(self, values: np.ndarray, labels: pd.Index | None) -> np.ndarray:
        """Return a boolean mask of the values routed to the left child.

        Values are numeric, or category codes if `labels` is given. Code -1 means missing.
        """
        if labels is not None:
            left_by_code = [label in self.categories for label in labels] + [
                self.missing_left
            ]
            return np.array(left_by_code)[values]
        left_mask = values <= self.threshold
        return left_mask | np.isnan(values) if self.missing_left else left_mask


class _FeatureBatch:
    """Feature columns as NumPy arrays. An absent column is treated as missing in every row."""

    def __init__(self, features: pd.DataFrame):
        self._absent = (np.full(len(features), np.nan), None)
        self._columns = {
            name: (
                (column.cat.codes.to_numpy(), list(column.cat.categories))
                if isinstance(column.dtype, pd.CategoricalDtype)
                else (column.to_numpy(float), None)
            )
            for name, column in features.items()
        }

    def goes_left(
        self, split: Split, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        values, labels = self._columns.get(split.feature, self._absent)
        return split.goes_left(values[indices], labels)


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble that scores a row by summing its leaf value from each tree."""

    trees: tuple[Split | float, ...]

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        """Return the score for each row."""
        batch = _FeatureBatch(features)
        scores = np.zeros(len(features))
        stack = [(tree, np.arange(len(features))) for tree in reversed(self.trees)]
        while stack:
            node, indices = stack.pop()
            if not isinstance(node, Split):
                scores[indices] += node
            elif len(indices):
                left_mask = batch.goes_left(node, indices)
                stack += [
                    (node.left, indices.compress(left_mask)),
                    (node.right, indices.compress(~left_mask)),
                ]
        return scores

    def shapley_values(self, features: pd.DataFrame) -> np.ndarray:
        """Compute exact Shapley values per row and feature, relative to an all-missing baseline.

        Shapley values are additive over leaves. A row reaches a leaf when its required features are
        present and its blockers (features that would route it elsewhere) are masked as missing.
        The Shapley values of that coalition game have a closed form.
        """
        batch = _FeatureBatch(features)
        contributions = {name: np.zeros(len(features)) for name in features.columns}
        for tree in self.trees:
            for leaf_value, conditions in _iter_leaves(tree, batch, {}):
                required = [
                    matches
                    for matches, missing_matches in conditions.values()
                    if not missing_matches
                ]
                reachable = np.logical_and.reduce(
                    [np.ones(len(features), bool), *required]
                )
                num_blockers = sum(
                    ~matches
                    for matches, missing_matches in conditions.values()
                    if missing_matches
                )
                for name, (matches, missing_matches) in conditions.items():
                    if name in contributions:
                        weight = _shapley_weights(
                            len(required), len(conditions), missing_matches
                        )[num_blockers]
                        contributions[name] += (
                            leaf_value
                            * weight
                            * (reachable & (matches != missing_matches))
                        )
        return np.column_stack(list(contributions.values()))


def _iter_leaves(
    node: Split | float, batch: _FeatureBatch, conditions: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf value with the evaluated conditions on its path.

    The conditions map each feature on the path to a pair: a mask of the rows that satisfy its
    splits, and whether a missing value satisfies them.
    """
    if not isinstance(node, Split):
        yield node, conditions
        return
    matches, missing_matches = conditions.get(node.feature, (True, True))
    left_mask = batch.goes_left(node)
    for child, is_left in ((node.left, True), (node.right, False)):
        condition = (
            matches & (left_mask == is_left),
            missing_matches and node.missing_left == is_left,
        )
        yield from _iter_leaves(child, batch, conditions | {node.feature: condition})


def _shapley_weights(
    num_required: int, num_features: int, is_blocker: bool
) -> np.ndarray:
    """Return a feature's Shapley weights, indexed by number of blockers.

    Each weight is the signed probability that the feature is pivotal in a random permutation.
    """

    def compute_weight(num_blockers: int) -> float:
        if is_blocker:
            signed_permutations = (
                -factorial(num_required) * factorial(num_blockers - 1)
                if num_blockers
                else 0
            )
        else:
            signed_permutations = factorial(num_required - 1) * factorial(num_blockers)
        return signed_permutations / factorial(num_required + num_blockers)

    return np.array(
        [
            compute_weight(num_blockers)
            for num_blockers in range(num_features - num_required + 1)
        ]
    )


register_pickle_by_value(__name__)
