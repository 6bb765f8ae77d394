"""Name normalization for horses and people."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN = "UNKNOWN"

# Uppercase ligatures that normalize to two letters.
LIGATURES = {"Æ": "AE", "Œ": "OE"}

COMBINING_ACCENTS = r"(?<=\p{IsLatin})\p{Mn}+"
BRACKETS = r"\s*\([^)]*\)"


def _build_accent_map() -> dict[str, str]:
    """Map uppercase Latin letters with diacritics to their base letters, using Unicode names."""
    accent_map = {}
    for letter in map(chr, range(0xC0, 0x1F00)):
        name = unicodedata.name(letter, "")
        if match := re.match(
            "(LATIN CAPITAL LETTER (?:[A-Z]|AE)) WITH (?!SMALL)", name
        ):
            accent_map[letter] = unicodedata.lookup(match[1])
    return accent_map


ACCENT_MAP = _build_accent_map()


def _upper_without_accents(name: Column) -> Column:
    """Uppercase a name and strip precomposed Latin accents. Other scripts keep their accents."""
    accented = "".join(ACCENT_MAP)
    base_letters = "".join(ACCENT_MAP.values())
    unaccented = translate(upper(name), accented, base_letters)
    for ligature, letters in LIGATURES.items():
        unaccented = replace(unaccented, lit(ligature), lit(letters))
    return unaccented


def _is_simple_name(name: str, char_class: str) -> Column:
    """Check that a name is up to ten `char_class` words separated by single spaces or hyphens."""
    word_pattern = f"[{char_class}']++"
    return rlike(name, lit(rf"^{word_pattern}(?:[ -]{word_pattern}){{0,9}}\z"))


def horse_name(name: str) -> Column:
    """Uppercase a horse's name and strip accents, the bracketed country and extra whitespace.

    `" Brœli - Véda (VLD)"` gives `BROELI-VEDA`. A null or blank name gives `UNKNOWN`. Most names
    are already clean and skip the expensive replacements.
    """
    stripped = regexp_replace(
        coalesce(name, lit("")), f"{COMBINING_ACCENTS}|{BRACKETS}", ""
    )
    collapsed = regexp_replace(
        trim(regexp_replace(stripped, r"\s+", " ")), " ?- ?", "-"
    )
    name_or_unknown = regexp_replace(collapsed, r"^\z", UNKNOWN)
    cleaned = when(_is_simple_name(name, r"\p{L}"), col(name)).otherwise(
        name_or_unknown
    )
    return when(_is_simple_name(name, "A-Z"), col(name)).otherwise(
        _upper_without_accents(cleaned)
    )


def rebuild_horse_id(name: str, dam: Column | str, sire: Column | str) -> Column:
    """Build `NAME-DAM-SIRE` from a horse's name and normalized parents; null if it has no name."""
    return concat(expr(f"nullif(trim({name}), '')"), lit("-"), dam, lit("-"), sire)


def person_match_key(name: str) -> Column:
    """Uppercase a person's name and strip accents, whitespace, periods, hyphens and apostrophes."""
    return _upper_without_accents(
        regexp_replace(name, rf"{COMBINING_ACCENTS}|[\s.'-]+", "")
    )
