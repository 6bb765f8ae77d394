"""Small test corpora. All prose, low-quality text and language samples are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from furlong.llm.ragged import Ragged
from furlong.llm.words import WORD_PATTERN
from tests.builders import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly".split(),
    "de": "sch ung ei ch keit ver ü ß ge tz ber ach".split(),
    "fr": "eau oi é ment que ç aux ier ê tre elle ai".split(),
    "ru": "ст но ов ра ен ко пр ли ый да ть же".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "two words",
    "Two  WORDS\n",
    "12 345 ...",
    "it's we'll they'RE ''s 'sss",
    "nul\0inside \x1c\x1f no break line\u0085 　 end ",
    "é é İ ΟΔΟΣ 中文没有空格 🐎🐎 \U00010d4a",
    "<|endoftext|> and <|startoftext|>",
    "same\nsame\r\nsame\n \n \nsame",
    "x" * 30_000,
    "ab " * 20_000,
]


def generate_text(seed, num_words: int = 120, lang: str = "en") -> str:
    """Generate synthetic text from random syllables, with a few sentences per line."""
    rng = random.Random(f"{seed}{lang}")
    parts = []
    starts_sentence = True
    for remaining in reversed(range(num_words)):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        ends_sentence = not remaining or rng.random() < 0.09
        separator = "\n" if ends_sentence and rng.random() < 0.3 else " "
        parts.append(
            (word.capitalize() if starts_sentence else word)
            + "." * ends_sentence
            + separator
        )
        starts_sentence = ends_sentence
    return "".join(parts).rstrip()


def junk(seed: int) -> str:
    """Generate low-quality text with one of four defects, selected by the seed."""
    words = split_words(generate_text(f"junk{seed}"))
    return [
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def split_words(text: str | None) -> list[str]:
    """Split text into words using the reference regex."""
    return re.findall(WORD_PATTERN, text or "")


def batch(texts: list) -> Ragged:
    """Convert texts to the ragged byte array that workers process."""
    return Ragged.from_bytes(pa.array(texts, pa.string()))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame. Rows given as bare text use their index as `doc_id`."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_dataframe(spark, DOCUMENTS_SCHEMA, rows_with_ids)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal `mine`."""
    return df.withColumns(dict.fromkeys([*names, "odd.name here"], lit("mine")))
