"""Column expressions for comparing and escaping free text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)


def fold(text: Column) -> Column:
    """Return a case- and accent-insensitive comparison key.

    Spark's accent-insensitive collation is not equivalent: it also treats a space and a no-break
    space as equal and ignores control characters.
    """
    lowercased = lower(text)
    unaccented = regexp_replace(
        translate(lowercased, *_build_accent_table()), r"\p{M}", ""
    )
    return when(octet_length(text) == length(text), lowercased).otherwise(unaccented)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"(?U)\S")


def default_if_empty(text: Column, default: str) -> Column:
    """Return the text, or ``default`` if the text is empty."""
    return when(text == "", default).otherwise(text)


def escape_line_breaks(text: Column) -> Column:
    """Escape line breaks to keep the text on one line and prevent log injection."""
    return _replace_all(text, {"\\x": "\\x5cx", "\n": "\\x0a", "\r": "\\x0d"})


def unescape_line_breaks(line: Column) -> Column:
    """Reverse :func:`escape_line_breaks`."""
    return _replace_all(line, {"\\x0a": "\n", "\\x0d": "\r", "\\x5c": "\\"})


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from lowercase accented characters to their base characters.

    Only characters that decompose into a base plus combining marks are included. Hangul syllables
    decompose into letters, so they are excluded.
    """
    base_by_char = {}
    for character in map(chr, range(0x80, 0x10000)):
        base, *rest = unicodedata.normalize("NFD", character)
        if (
            rest
            and character == character.lower()
            and all(map(_is_combining_mark, rest))
        ):
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")
