"""Batch tokenization that encodes each distinct word only once."""

import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from furlong.llm.ragged import Ragged, lengths_to_offsets
from furlong.llm.slice_cache import TOKEN, SliceCache

# A larger step deduplicates more words, but needs about 20 times its size in memory.
ENCODING_STEP_BYTES = 2 * 2**20

# Letters below this code point (Latin, Greek and Cyrillic) never combine with each other.
_ALPHABETS_END = 0x530
_WHITE_SPACE, _PUNCTUATION = 1, 2
_PROBE_TEXT = "It's a Probe:  two spaces,\ta tab \n\nand  (well-made) lines.\r\n Él 12 345 'll ΟΔΟΣ x_y "


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


class DocumentTokenizer:
    """Encodes documents word by word with a `tokenizers` file, appending `end_id` to each.

    Texts are split where whitespace begins, and between a letter and ASCII punctuation. This leaves
    the ids unchanged if the tokenizer also splits there, as byte-level and word-level ones do. A
    tokenizer that fails this check on a probe text is rejected. Special token literals in the input
    are encoded as ordinary text. Broadcast an instance so that each worker reuses one cache across
    its tasks.
    """

    def __init__(self, path: str | Path, end_id: int):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self._cache = SliceCache()
        self._kind_of_byte, self._cut_before_kinds = _build_split_tables()
        self._spellings = _probe_pretokenized_forms(self._tokenizer)
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(Ragged.from_bytes(pa.array([_PROBE_TEXT]))).values.tolist() != [
            *expected_ids,
            end_id,
        ]:
            raise ValueError(
                f"{path} doesn't encode each word independently of its neighbours."
            )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, followed by `end_id`."""
        ids = self._cache.encode(texts, self._cuts(texts), self._encode_slices)
        values = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return Ragged(values, lengths_to_offsets(ids.lengths + 1))

    def _cuts(self, texts: Ragged) -> np.ndarray:
        data = texts.values
        byte_classes = self._kind_of_byte[data[2:]]
        candidates = np.flatnonzero(byte_classes > 0)
        preceding_pairs = data[candidates].astype(np.uint16) << 8 | data[1:][candidates]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[2:][candidates] = (
            self._cut_before_kinds.take(preceding_pairs) & byte_classes[candidates]
        )
        is_split[texts.offsets] = True
        return np.flatnonzero(is_split)

    def _encode_slices(self, slices: list[bytes]) -> list[bytes]:
        """Encode slices. A space followed by letters goes directly to the model (3x faster)."""
        # This flag does not survive pickling, so set it where the tokenizer is used.
        self._tokenizer.encode_special_tokens = True
        letters = "".join(filter(str.isalpha, map(chr, self._spellings)))
        is_plain_word = re.compile(f" [{letters}]+" if letters else "").fullmatch
        model_tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for utf8 in slices:
            text = utf8.decode(errors="replace")
            if is_plain_word(text):
                ids += [
                    token.id
                    for token in model_tokenize(text.translate(self._spellings))
                ]
            else:
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            offsets.append(len(ids))
        by_slice = Ragged(np.array(ids, TOKEN), np.array(offsets)).to_binary()
        return by_slice.to_numpy(zero_copy_only=False).tolist()


def _build_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookups for each byte's class and the classes that start a slice after a byte pair."""
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(string.whitespace.encode())] = _WHITE_SPACE
    byte_classes[list(string.punctuation.replace("'", "").encode())] = _PUNCTUATION
    split_masks = np.full((256, 256), _WHITE_SPACE, np.uint8)
    letters = dict.fromkeys(_case_stable_letters(), _WHITE_SPACE | _PUNCTUATION)
    whitespace = dict.fromkeys(filter(str.isspace, map(chr, range(2**16))), 0)
    for character, allowed_classes in (letters | whitespace).items():
        *leading, last = character.encode()
        split_masks[leading[-1] if leading else slice(None), last] = allowed_classes
    return byte_classes, split_masks


def _case_stable_letters() -> list[str]:
    """List letters that stay alphabetic when lowercased. Dotted capital I gains a combining mark."""
    return [
        letter for letter in map(chr, range(_ALPHABETS_END)) if letter.lower().isalpha()
    ]


def _probe_pretokenized_forms(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that doesn't split a word, to its pre-tokenized form."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or not all(
        token.special for token in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        text = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    space_prefix = pre_tokenize(" a")[0].removesuffix("a")
    translation_table = {ord(" "): space_prefix}
    for letter in _case_stable_letters():
        word, *extra_pieces = pre_tokenize(f" a{letter}a")
        if not extra_pieces:
            translation_table[ord(letter)] = word[len(space_prefix) + 1 : -1]
    return translation_table
