"""Column expressions for extracting links and words from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
)

# Anchor tag patterns; group 1 captures the link target. (?U) makes \d and \s Unicode-aware.
STRICT_LINK_PATTERN = r'(?U)<a HREF="(\d+\.html)"'
LENIENT_LINK_PATTERN = r'(?Ui)<a\s+HREF="(\d+\.html)"'
ANY_LINK_PATTERN = r'(?Ui)<a\s+href="([^"]*)"'

# The second alternative consumes all text after an unclosed '<' in one match. Without it, every
# subsequent '<' would rescan to the end of the page.
_HTML_TAG_PATTERN = r"<(?:[^>]++>|([^>]*+)\z)"


def extract_link_targets(html: Column, pattern: str) -> Column:
    """Extract the targets of all anchors matching ``pattern``, preserving order and duplicates."""
    return regexp_extract_all(coalesce(html, lit("")), lit(pattern), 1)


def words(html: Column) -> Column:
    """Tokenise HTML into runs of a-z after replacing tags with spaces and lowercasing the text."""
    text = regexp_replace(coalesce(html, lit("")), _HTML_TAG_PATTERN, " $1")
    return regexp_extract_all(lower(text), lit("[a-z]+"), 0)


def adjacent_pairs(items: Column) -> Column:
    """Pair each array element with the next, as structs with ``first`` and ``second`` fields."""
    num_pairs = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, num_pairs).alias("first"),
        F.slice(items, 2, num_pairs).alias("second"),
    )
