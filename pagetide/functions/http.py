"""Column expressions for parsing HTTP request headers, paths and URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)


def header_names(headers: Column) -> Column:
    """Return a request's header names in lowercase."""
    # Lowercase each name once; a collation would repeat the conversion for every comparison.
    return transform(headers["header_name"], lower)


def get_header(
    headers: Column, names: Column, name: str, default: Column | None = None
) -> Column:
    """Return the value of the first header called ``name``.

    ``names`` is the output of :func:`header_names`. A null value is returned as ''. A missing
    header returns ``default`` if provided, otherwise ''.
    """
    position = array_position(names, name.lower()).cast("int")
    value = coalesce(get(headers, position - 1)["header_value"], lit(""))
    return value if default is None else when(position > 0, value).otherwise(default)


def last_path_segment(path: Column) -> Column:
    """Return the substring after the last '/', or the whole string if there is no '/'."""
    return substring_index(path, "/", -1)


def path_file_name(path: Column) -> Column:
    """Trim outer slashes and return the last segment, without decoding or removing the query."""
    return last_path_segment(btrim(path, lit("/")))


def percent_decode(text: Column, *, plus_is_space: bool) -> Column:
    """Percent-decode as UTF-8. Malformed escapes are preserved and invalid bytes become U+FFFD."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    # Unicode recommends one U+FFFD per byte of an encoded surrogate; Java emits one in total.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    if not plus_is_space:
        escaped = replace(escaped, lit("+"), lit("%2B"))
    return when(text.contains("%") | text.contains("+"), url_decode(escaped)).otherwise(
        text
    )


def extract_decoded_path(target: Column) -> Column:
    """Return the decoded path of a request target (the part before the first '?')."""
    return percent_decode(substring_index(target, "?", 1), plus_is_space=False)


def get_query_parameter(target: Column, name: str) -> Column:
    """Return the decoded value of the first query parameter called ``name``, or null if missing."""

    def matches_name(parameter: Column) -> Column:
        return (
            percent_decode(substring_index(parameter, "=", 1), plus_is_space=True)
            == name
        )

    first_match = get(F.filter(split(_after(target, "?"), "&"), matches_name), 0)
    decoded_values = transform(
        array(_after(first_match, "=")),
        lambda raw: percent_decode(raw, plus_is_space=True),
    )
    return when(target.contains("?"), decoded_values[0])


def decoded_file_name(target: Column) -> Column:
    """Return the ``file`` query parameter if non-empty, otherwise the decoded path's file name."""
    file_param = nullif(get_query_parameter(target, "file"), lit(""))
    return coalesce(file_param, path_file_name(extract_decoded_path(target)))


def extract_url_authority(url: Column) -> Column:
    """Return the lowercased authority of a URL, or '' if the URL is null or has no scheme."""
    return lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def _after(text: Column, separator: str) -> Column:
    return regexp_extract(text, f"(?s)[{separator}](.*)", 1)
