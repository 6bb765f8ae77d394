"""Language identification with a byte-level convolutional network trained on labelled documents."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from furlong.llm.byte_network import ByteNetwork
from furlong.llm.ragged import Ragged
from furlong.llm.words import lower_ascii
from furlong.llm.workers import map_texts, expand_struct

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
EXCERPT_BYTES = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: list[str]
    network: ByteNetwork

    def predict(self, texts: Ragged) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        probabilities = self.network.predict(lower_ascii(texts))
        as_strings = texts.to_binary().cast(pa.string(), safe=False)
        has_letter = pc.match_substring_regex(as_strings, r"\pL").to_numpy(
            zero_copy_only=False
        )
        top_languages = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        predictions = np.where(has_letter, top_languages, UNDETERMINED)
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 16_000,
    steps: int = 800,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
) -> LanguageModel:
    """Train a classifier on rows with a non-null `lang` and at least one letter in `text`.

    The network is fitted in NumPy on at most `max_examples` excerpts of `EXCERPT_BYTES` each,
    sampled evenly across languages from any offset in the texts. Duplicates count once, and the
    model is independent of row order. With no eligible rows, the model always predicts `und`.
    """
    examples = _sample_examples(labelled_docs, max_examples)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    network = ByteNetwork(max(len(languages), 1), widths, filters)
    if len(languages) > 1:
        network.fit(lower_ascii(Ragged.from_bytes(examples["excerpt"])), labels, steps)
    return LanguageModel(languages.tolist() or [UNDETERMINED], network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score`, using the full `text` and no other column.

    A text that is null or has no letters gets `und` and a score of 0. Ties between languages are
    broken alphabetically. No shuffle is needed. Existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    predictions = map_texts(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        result_type,
    )
    return expand_struct(docs, predictions)


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    # Stratified sampling: hash each text to a position within its language and keep the lowest.
    count_by_lang = create_map(
        *(lit(value) for row in lang_counts or [("", 0)] for value in row)
    )
    text_bytes = col("text").cast("binary")
    text_hash = xxhash64("text")
    start = (
        pmod(text_hash, greatest(length(text_bytes) - EXCERPT_BYTES, lit(0)) + 1) + 1
    )
    excerpts = valid_docs.select(
        ((text_hash / 2.0**64 + 0.5) * (count_by_lang[col("lang")] - 1)).alias("place"),
        "lang",
        substring(text_bytes, start.cast("int"), EXCERPT_BYTES).alias("excerpt"),
    )
    sampled = excerpts.filter(
        col("place") < max_examples / max(len(lang_counts), 1)
    ).distinct()
    return sampled.orderBy(*sampled.columns).limit(max_examples).toArrow()
