"""Weak supervision for text quality: heuristic labelling functions and a label model.

The model follows Dawid and Skene (1979), with one accuracy per labelling function. It needs no
ground truth: expectation-maximisation estimates the accuracies from agreements and conflicts
between the functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

GOOD, BAD = 1, -1

# Prior accuracy of each labelling function, and the prior's weight as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LabellingFunction:
    """Emits `vote` when the SQL `condition` on the text statistics is true; otherwise abstains."""

    name: str
    vote: int
    condition: str


LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_heavy", BAD, "n_symbols > 0.1 * n_words"),
    LabellingFunction("punctuation_heavy", BAD, "n_marks > 5 + 0.2 * word_chars"),
    LabellingFunction("separators", BAD, "n_mark_words > 0.2 * n_words"),
    LabellingFunction("shouting", BAD, "n_capitals > 20 + 0.4 * word_chars"),
    LabellingFunction("repeated_phrases", BAD, "n_repeat_words > 0.6 * n_words"),
    LabellingFunction("stuttering", BAD, "n_stutters > 2 + 0.2 * n_words"),
    LabellingFunction("repeated_lines", BAD, "n_dup_line_words > 0.4 * n_words"),
    LabellingFunction(
        "no_sentences", BAD, "n_words >= 80 AND n_sentence_ends < 0.005 * n_words"
    ),
    LabellingFunction("fragments", BAD, "n_sentence_ends > 5 + 0.4 * n_words"),
    LabellingFunction(
        "odd_word_length",
        BAD,
        "n_words >= 20 AND word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
    ),
    LabellingFunction(
        "plain_letters",
        GOOD,
        "n_marks + n_capitals < 0.12 * word_chars AND n_symbols < 0.02 * n_words"
        " AND n_repeat_words < 0.5 * n_words",
    ),
    LabellingFunction(
        "whole_sentences",
        GOOD,
        "n_sentence_ends BETWEEN 0.03 * n_words AND 1 + 0.2 * n_words"
        " AND n_symbols < 0.02 * n_words AND n_stutters + n_dup_line_words < 0.2 * n_words",
    ),
    LabellingFunction(
        "varied_wording",
        GOOD,
        "n_repeat_words < 0.2 * n_words AND n_marks < 2 + 0.3 * n_words AND n_symbols = 0",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated accuracy of each labelling function, excluding abstentions."""

    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: Sequence[int]) -> Self:
        """Fit the model to a vote matrix (1, -1, or 0 to abstain), weighting rows by `counts`.

        The class prior is fixed as uniform. Learning it would let the model fit a mostly clean
        corpus by treating every BAD vote as incorrect.
        """
        counts = np.asarray(counts, float)
        voted = votes != 0
        model = cls(np.full(votes.shape[1], PRIOR_ACCURACY))
        for _ in range(MAX_ITERATIONS):
            p_good = model.posterior(votes)[:, None]
            n_correct = counts @ (voted * np.where(votes == GOOD, p_good, 1 - p_good))
            accuracies = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
                counts @ voted + PRIOR_VOTES
            )
            previous_model = model
            model = cls(np.clip(accuracies, 0.5, 0.995))
            if np.allclose(
                model.accuracies, previous_model.accuracies, rtol=0, atol=1e-7
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of GOOD for each row of votes."""
        return sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2
