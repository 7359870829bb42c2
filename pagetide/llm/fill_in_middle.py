"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Moves the middle span of a text to the end and marks each segment with a sentinel token.

Texts are split at *unit* boundaries, where a unit is a run of ASCII letters or any other single
code point. Split points are sampled as unit indices and converted to code point offsets with a
skip list. Sampling is deterministic given the seed and document id, so task retries produce the
same rows. No shuffle is required.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from pagetide.llm.batches import to_byte_buffer
from pagetide.llm.skip_list import SkipList
from pagetide.llm.tables import text_or_empty


class SentinelTokens(NamedTuple):
    """Tokens that mark the start of the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject empty, duplicate or overlapping sentinels, which make boundaries ambiguous."""
        overlaps = (
            token[start:].startswith(other) or other.startswith(token[start:])
            for token in self
            for other in self
            for start in range(token == other, len(token))
        )
        if len(set(self) - {""}) < len(self) or any(overlaps):
            raise ValueError(
                f"sentinels must differ and must not overlap: {tuple(self)}"
            )


def apply_fim_transform(
    docs: DataFrame,
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
    sentinels: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply the FIM transformation to a deterministic sample of documents.

    Returns ``doc_id``, ``n`` (the unit count), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output`` for each input row.

    About ``percent`` percent of texts are split at two of their ``n + 1`` unit boundaries, which
    may coincide. Of those, ``suffix_first_percent`` percent use 'spm' (suffix-prefix-middle) and
    the rest use 'psm' (prefix-suffix-middle). Unsampled texts remain 'plain', with null lengths.
    So do texts that contain a sentinel, since they could not be restored, and null or empty texts,
    whose output is empty.

    Texts are never truncated, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows get the
    same result, and a null id is hashed as an empty string. Other columns are dropped, and empty
    input produces empty output.
    """
    sentinels.check()
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hashed = docs.select(
        "doc_id",
        make_valid_utf8(text_or_empty()).alias("text"),
        sha2(hash_key, 256).alias("hash"),
    )
    *split_draws, sample_draw, form_draw = (
        conv(substring("hash", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    text = col("text")
    is_plain = (text == "") | (sample_draw % 100 >= percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    form = when(is_plain, "plain").when(form_draw % 100 < suffix_first_percent, "spm")
    find_cuts_udf = arrow_udf(find_cuts, "n long, prefix int, middle int")
    with_splits = hashed.withColumns(
        {"form": form.otherwise("psm"), "cut": find_cuts_udf(text, *split_draws)}
    )

    prefix_len = col("cut.prefix")
    middle_len = col("cut.middle")
    is_fim = col("form") != "plain"
    prefix = lit(sentinels.prefix), left(text, prefix_len)
    middle = lit(sentinels.middle), substr(text, prefix_len + 1, middle_len)
    suffix = lit(sentinels.suffix), substr(text, prefix_len + middle_len + 1)
    output = (
        when(col("form") == "psm", concat(*prefix, *suffix, *middle))
        .when(col("form") == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    return with_splits.select(
        "doc_id",
        "cut.n",
        "form",
        when(is_fim, prefix_len.cast("long")).alias("prefix_chars"),
        when(is_fim, middle_len.cast("long")).alias("middle_chars"),
        output.alias("output"),
    )


def invert_fim_transform(
    output: Column, form: Column, sentinels: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from the ``output`` of :func:`apply_fim_transform`.

    Returns null if ``output`` or ``form`` is null.
    """

    def extract_between(start: str, end: str) -> Column:
        return substring_index(substring_index(output, end, 1), start, -1)

    p, s, m = sentinels
    middle = substring_index(output, m, -1)
    return (
        when(
            form == "psm", concat(extract_between(p, s), middle, extract_between(s, m))
        )
        .when(
            form == "spm", concat(extract_between(p, m), middle, extract_between(s, p))
        )
        .when(form == "plain", output)
    )


def find_cuts(texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array) -> pa.Array:
    """Return each text's unit count ``n`` and its ``prefix`` and ``middle`` lengths in code points.

    The units of all texts are concatenated into a single skip list.
    """
    widths, text_offsets = _compute_unit_widths(texts)
    counts = np.diff(text_offsets)
    split_points = np.sort(
        [draw.to_numpy() % (counts + 1) for draw in (first_draw, second_draw)], axis=0
    )
    unit_indices = text_offsets[:-1] + np.vstack([np.zeros_like(counts), split_points])
    lengths = np.diff(
        SkipList(widths).chars_before(unit_indices.ravel()).reshape(3, -1), axis=0
    )
    return pa.StructArray.from_arrays(
        [counts, *lengths.astype("i4")], ["n", "prefix", "middle"]
    )


def _compute_unit_widths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's width in code points and the text boundaries as unit offsets."""
    data, byte_offsets = to_byte_buffer(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    is_start = np.append(data & 0xC0 != 0x80, True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[byte_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    return np.where(is_letter[starts[:-1]], np.diff(starts), 1), np.searchsorted(
        starts, byte_offsets
    )
