"""Candidate extraction and feature engineering for secret detection."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from pagetide.schemas import INT, STRING, schema_of

CANDIDATE_LIST_TYPE = ArrayType(
    schema_of(
        start=INT,
        end=INT,
        **dict.fromkeys("value before after gap rest".split(), STRING),
    )
)
CONTEXT_CHARS = 48

# Deliberately permissive: the classifier filters out false positives. The named group captures the
# candidate, except for a URL's path and query, which are scanned component by component.
_MIXED_CHARS_LOOKAHEAD = r"(?=[A-Za-z_+/-]*+[0-9] | [A-Z_+/-]*+[a-z][a-z_+/-]*+[A-Z])"
CANDIDATE_PATTERN = re.compile(
    rf"""
      (?:KEY|CERTIFICATE)-----\s*+
      (?P<key_block> [A-Za-z0-9+/=]{{16,}}+ (?:\s++[A-Za-z0-9+/=]++)*+ )
    | ://[^\s:/@]{{0,64}}+: (?P<url_password> [^\s/@]{{4,256}}+ ) @
    | (?: ://[\w.-]{{0,256}}+ | \.[a-z]{{2,24}}+ ) (?::\d{{1,5}})? (?P<address> [/?][^\s"'<>]*+ )
    | [Pp] (?i: ass(?:word|wd|phrase) | wd ) ["']? [ \t]{{0,8}}+ [=:]>? [ \t]{{0,8}}+
      (?: " (?P<phrase> [^"\n]{{3,256}}+ ) " | ' (?P<other_phrase> [^'\n]{{3,256}}+ ) '
        | (?P<password> [^\s"'=,;&<>()]{{4,}}+ ={{0,2}} ) )
    | [=:]>?[ \t]{{0,8}}+ ["'] (?P<quoted> [^\s"']{{6,}}+ ) ["']
    | [=:][ \t]{{0,8}}+ (?!//) (?P<assigned> [^\s"'=:,;&<>()]{{8,}}+ (?!://) ={{0,2}} )
    | (?<![\w+/-]) (?=[A-Za-z0-9_+/-]{{16}}) {_MIXED_CHARS_LOOKAHEAD}
      (?P<bare> [A-Za-z0-9_+/-]++ (?:\.[A-Za-z0-9_-]{{16,}}+)*+ ={{0,2}} )
    """,
    re.VERBOSE,
)
URL_START_PATTERN = re.compile(r"[\w+:-]*://|[\w.-]*\.[a-z]{2,24}(?::\d{1,5})?/")
URL_PART_PATTERN = re.compile(r"(?<=/)[A-Za-z0-9_-]{16,}+|(?<==)[^&#=]{8,}+")
# Texts that fail this prefilter have no candidates and are not sent to the Python worker.
PREFILTER_PATTERN = r"[=:/0-9]|-----|[a-z][_+-]*+[A-Z]"

# Context keywords that precede credentials or benign random strings, or surround placeholders.
SECRET_CONTEXT_PATTERN = "token|secret|key|passw|pwd|credential|auth|bearer"
BENIGN_CONTEXT_PATTERN = (
    r"commit|sha-?\d|md5|checksum|digest|hash|etag|uuid|revision|integrity|fingerprint|public"
    r"|version|order|serial|(?<![a-z])id(?![a-z])"
)
PASSWORD_CONTEXT_PATTERN = "passw|pwd|passphrase"
PUBLIC_KEY_CONTEXT_PATTERN = (
    r"(ssh-(rsa|dss|ed25519)|ecdsa-sha2-\w+|(public key|certificate)-----)\s*$"
)
EXAMPLE_CONTEXT_PATTERN = (
    r"example(?!\.[a-z])|sample|dummy|fake|placeholder|replace|your"
)

# Path patterns for config files and for benign locations (tests, documentation and lock files).
CONFIG_PATH_PATTERN = r"\.env|config|settings|secret|credential|deploy|\.pem|\.ssh"
BENIGN_PATH_PATTERN = r"test|example|sample|fixture|mock|docs?/|readme|lock|\.sum"

# Words commonly used in identifiers and placeholders.
COMMON_WORDS = """
access account add address admin api app application auth base buffer build cache change check
class client code config connection content context controller count create data database date
default delete demo dev document dummy element enable enter env error event example factory fake
false field file filter find format from function get goes handler header here host http image
index info input insert instance item json key length line list load local login manager map max
message method min model module name new none not null number object option output page parse
password path placeholder port private process provider public query read real redacted replace
request required resource response result sample secret server service session set settings size
source start state status store stream string system table test text the this time todo token true
type undefined update url user util value version view with write your
""".split()


def find_candidates(text: Column, with_gaps: bool = False) -> Column:
    """Extract an array of secret candidates in one linear-time pass; empty for null text.

    Each candidate has ``start`` and ``end`` character offsets, its ``value``, and the context
    ``before`` and ``after`` it. ``with_gaps`` also populates ``gap`` (all text since the previous
    candidate) and ``rest`` (the text after the last one), so the input can be reconstructed.
    """

    def build_candidate_rows(doc_text: str) -> list[tuple]:
        candidates = list(iter_candidates(doc_text))
        if not with_gaps:
            return [(*candidate, None, None) for candidate in candidates]
        ends = [0, *(candidate[1] for candidate in candidates)]
        return [
            (
                *candidate,
                doc_text[ends[i] : candidate[0]],
                doc_text[candidate[1] :] if candidate is candidates[-1] else "",
            )
            for i, candidate in enumerate(candidates)
        ]

    @arrow_udf(CANDIDATE_LIST_TYPE)
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(build_candidate_rows, texts.to_pylist()),
            to_arrow_type(CANDIDATE_LIST_TYPE),
        )

    text = text.cast("string")
    return extract(
        when(text.rlike(PREFILTER_PATTERN), make_valid_utf8(text)).otherwise("")
    )


def iter_candidates(text: str) -> Iterator[tuple[int, int, str, str, str]]:
    for start, end in _iter_candidate_spans(text):
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, end, text[start:end], before, after


def _iter_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    pos = 0
    while match := CANDIDATE_PATTERN.search(text, pos):
        span, pos = match.span(match.lastgroup), match.end()
        if match.lastgroup == "address":
            yield from (part.span() for part in URL_PART_PATTERN.finditer(text, *span))
        elif match.lastgroup in ("quoted", "assigned") and URL_START_PATTERN.match(
            text, *span
        ):
            pos = span[0]
        else:
            yield span


def features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> dict[str, Column]:
    """Build numeric features from a ``value``/``before``/``after`` struct and its source ``path``."""
    value, before, after, path = (
        coalesce(column, lit(""))
        for column in (candidate.value, candidate.before, candidate.after, path)
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return (F.length(value) - F.length(regexp_replace(value, pattern, ""))) / length

    def has_match(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i){pattern}").cast("double")

    word_pattern = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    char_classes = ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")
    # Anchor a keyword to the end of the preceding context, allowing only punctuation or "is" after it.
    adjacent_suffix = r"\w*(\W+is)?\W*$"
    return {
        "length": log2(length),
        "kind_changes": match_ratio(
            "|".join(f"{char_class}(?!{char_class}|$)" for char_class in char_classes)
        ),
        "letter_digit_changes": match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "hex_digits": match_ratio("[0-9a-fA-F]"),
        "separators": match_ratio(r"[-_./{}]"),
        "spaces": match_ratio(" "),
        "dictionary_coverage": match_ratio(f"(?i){word_pattern}"),
        "settings_path": has_match(path, CONFIG_PATH_PATTERN),
        "harmless_path": has_match(path, BENIGN_PATH_PATTERN),
        "assigned": has_match(before, r"""[=:]>?\s*["']?$"""),
        "secret_word_adjoins": has_match(
            before, f"({SECRET_CONTEXT_PATTERN}){adjacent_suffix}"
        ),
        "password_word_adjoins": has_match(
            before, rf"({PASSWORD_CONTEXT_PATTERN}){adjacent_suffix}|://[^\s:/@]*:$"
        ),
        "public_key_adjoins": has_match(before, PUBLIC_KEY_CONTEXT_PATTERN),
        "in_path": has_match(before, "/$"),
        "in_webhook": has_match(before, r"hook\S*/$"),
        "secret_word_near": has_match(
            concat_ws(" ", before, after), SECRET_CONTEXT_PATTERN
        ),
        "harmless_word_adjoins": has_match(
            before, f"({BENIGN_CONTEXT_PATTERN}){adjacent_suffix}"
        ),
        "example_word_near": has_match(
            concat_ws(" ", before, value, after), EXAMPLE_CONTEXT_PATTERN
        ),
    }
