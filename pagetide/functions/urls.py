"""URL normalisation and reference resolution according to RFC 3986."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from pagetide.functions.binding import bind_once

# Captures each URL component with its delimiter to distinguish empty components from missing ones.
URL_PARTS_PATTERN = r"\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
URL_PART_NAMES = ("scheme", "authority", "path", "query")
# Captures the userinfo, host and port.
AUTHORITY_PATTERN = r"(?s)\A//(.*@)?(\[[^\]]*\]|[^:]*)(.*)"
DEFAULT_PORTS = {"http:": ":80", "https:": ":443"}


def normalized(url: Column) -> Column:
    """Normalise a URL, lowercasing the scheme and host and defaulting an empty path to '/'.

    Removes the fragment, default port and dot segments; nothing is decoded or validated. Returns
    null unless the input is an HTTP or HTTPS URL with a host.
    """
    return bind_once(_parts(url), _build_url)


def resolve_urls(references: Column, base_url: Column) -> Column:
    """Resolve an array of references against a normalised base URL and normalise the results."""

    def resolve_reference(ref: Column, base: Column) -> Column:
        has_origin = (ref.scheme != "") | (ref.authority != "")
        base_dir = regexp_extract(base.path, r"(?s)\A.*/", 0)
        path = (
            when(has_origin | ref.path.startswith("/"), ref.path)
            .when(ref.path == "", base.path)
            .otherwise(concat(base_dir, ref.path))
        )
        is_same_page = ~has_origin & (ref.path == "") & (ref.query == "")
        return struct(
            when(ref.scheme != "", ref.scheme).otherwise(base.scheme).alias("scheme"),
            when(has_origin, ref.authority)
            .otherwise(base.authority)
            .alias("authority"),
            path.alias("path"),
            when(is_same_page, base.query).otherwise(ref.query).alias("query"),
        )

    def resolve_all(base: Column) -> Column:
        parsed = transform(references, _parts)
        return transform(
            transform(parsed, lambda ref: resolve_reference(ref, base)), _build_url
        )

    return bind_once(_parts(base_url), resolve_all)


def extract_host(url: Column) -> Column:
    """Return the host without userinfo or port, or '' if there is no host."""
    return regexp_extract(
        regexp_extract(url, URL_PARTS_PATTERN, 2), AUTHORITY_PATTERN, 2
    )


def is_fetchable(url: Column) -> Column:
    """Check that the port, if any, is numeric and that the host has no unclosed '['."""
    port = regexp_extract(
        regexp_extract(url, URL_PARTS_PATTERN, 2), AUTHORITY_PATTERN, 3
    )
    return port.rlike(r"\A(:[0-9]*)?\z") & ~extract_host(url).rlike(r"\[[^\]]*\z")


def _parts(reference: Column) -> Column:
    groups = enumerate(URL_PART_NAMES, start=1)
    return struct(
        *(
            regexp_extract(reference, URL_PARTS_PATTERN, idx).alias(name)
            for idx, name in groups
        )
    )


def _build_url(parts: Column) -> Column:
    scheme = lower(parts.scheme)
    userinfo, host, port = (
        regexp_extract(parts.authority, AUTHORITY_PATTERN, idx) for idx in (1, 2, 3)
    )
    is_default_port = concat(scheme, port).isin(*map("".join, DEFAULT_PORTS.items()))
    port_suffix = when(is_default_port, "").otherwise(port)
    origin = concat(scheme, lit("//"), userinfo, lower(host), port_suffix)
    url = concat(origin, _remove_dot_segments(parts.path), parts.query)
    return when(scheme.isin(*DEFAULT_PORTS) & (host != ""), url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve '.' and '..' segments in a path, which must be empty or start with '/'.

    A path that ends in a dot segment is treated as a directory.
    """

    def apply_segment(stack: Column, segment: Column) -> Column:
        popped = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        pushed = array_append(stack, segment)
        return (
            when(segment == "..", popped).when(segment == ".", stack).otherwise(pushed)
        )

    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    resolved_path = concat(lit("/"), array_join(resolved_segments, "/"))
    return when(path.contains("/.") | (path == ""), resolved_path).otherwise(path)
