"""Select a site's pages and files from an object store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    max_by,
    md5,
    octet_length,
    sha2,
    struct,
    substr,
    unix_micros,
    when,
)

from pagetide.functions.http import last_path_segment
from pagetide.operators.joins import skew_aware_join

SITE_PREFIX = "site"
PAGE_SUFFIX = ".html"


def normalize_prefix(prefix: str) -> str:
    """Ensure a trailing '/' so 'site' does not match 'site2/'. An empty prefix matches all."""
    return prefix if not prefix or prefix.endswith("/") else f"{prefix}/"


def filter_by_prefix(objects: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Return objects at any depth under ``prefix``, with the relative path as ``file_name``."""
    folder = normalize_prefix(prefix)
    name = col("object_name")
    filtered = objects.filter(name.startswith(folder) & (name != folder))
    return filtered.withColumn("file_name", substr(name, lit(len(folder) + 1)))


def html_objects(objects: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Return HTML objects at any depth under ``prefix``, with the base name as ``page``.

    Base names are not unique. To avoid shuffling HTML, extract what is needed from the bodies
    before calling :func:`deduplicate_pages`.
    """
    name = col("object_name")
    filtered = objects.filter(
        name.startswith(normalize_prefix(prefix)) & name.endswith(PAGE_SUFFIX)
    )
    return filtered.withColumn("page", last_path_segment(name))


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by ``page``, keeping the row with the greatest ``object_name``."""
    payload = struct(*[name for name in pages.columns if name != "page"])
    deduplicated = pages.groupBy("page").agg(
        max_by(payload, "object_name").alias("winner")
    )
    return deduplicated.select("page", "winner.*")


def is_numbered_page(name: Column, num_files: int | None = None) -> Column:
    """Check that ``name`` is ``N.html`` (ASCII digits, no leading zeros) with N < ``num_files``."""
    matches = name.rlike(r"\A(0|[1-9][0-9]*)\.html\z")
    if num_files is None:
        return matches
    # Compare as strings so that arbitrarily large numbers cannot overflow.
    end = f"{max(num_files, 0)}{PAGE_SUFFIX}"
    return matches & (
        (length(name) < len(end)) | ((length(name) == len(end)) & (name < end))
    )


def numbered_pages(
    objects: DataFrame, prefix: str = SITE_PREFIX, num_files: int | None = None
) -> DataFrame:
    """Return ``page`` and ``body`` for readable, non-empty ``<prefix>/N.html`` pages."""
    files = filter_by_prefix(objects, prefix).select(
        col("file_name").alias("page"), "body"
    )
    return files.filter(is_numbered_page(col("page"), num_files) & (col("body") != ""))


def catalog(
    objects: DataFrame, prefix: str = SITE_PREFIX, fetch_count: int = 100
) -> DataFrame:
    """List file names and sizes, flagging the first ``fetch_count`` for test clients to fetch."""
    files = filter_by_prefix(objects, prefix).select("file_name", "size_bytes")
    fetch_list = files.select("file_name").orderBy("file_name").limit(fetch_count)
    fetch_flags = broadcast(fetch_list.withColumn("in_fetch_list", lit(True)))
    return files.join(fetch_flags, "file_name", "left").fillna({"in_fetch_list": False})


def staged_objects(staged_files: DataFrame, prefix: str = SITE_PREFIX) -> DataFrame:
    """Build an object to upload for each top-level HTML file in the staging directory."""
    path = col("file_path")
    return staged_files.filter(~path.contains("/") & path.endswith(PAGE_SUFFIX)).select(
        concat(lit(normalize_prefix(prefix)), path).alias("object_name"),
        octet_length("body").cast("long").alias("size_bytes"),
        col("modified_at").alias("updated_at"),
        "body",
    )


def apply_uploads(objects: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return ``objects`` with ``uploads`` upserted by ``object_name``."""
    unchanged = skew_aware_join(
        objects, uploads.select("object_name"), "object_name", "left_anti"
    )
    return unchanged.unionByName(uploads)


def upload_outcomes(
    before: DataFrame, uploads: DataFrame, after: DataFrame
) -> DataFrame:
    """Return each object's post-upload size, MD5 and outcome ('added', 'replaced' or 'kept')."""
    existing = before.select("object_name", lit("replaced").alias("outcome"))
    uploaded = uploads.select("object_name").join(existing, "object_name", "left")
    return (
        fingerprint_pages(after)
        .join(uploaded.fillna({"outcome": "added"}), "object_name", "left")
        .fillna({"outcome": "kept"})
        .select("object_name", "outcome", "size_bytes", "body_md5")
    )


def content_changes(versions: DataFrame) -> DataFrame:
    """Return objects whose ``change`` is 'added', 'changed' or 'removed', with old and new sizes.

    The ``old`` and ``new`` columns give a version's precedence in each state of the store, or null
    if it is absent from that state. The version with the highest value is used for each state.

    Text objects are compared by SHA-256, which avoids shuffling bodies and ignores rewrites with
    identical content. Non-text objects are compared by size and modification time.
    """
    digest = coalesce(sha2("body", 256), unix_micros("updated_at").cast("string"))
    size = when(isnull("body"), col("size_bytes"))
    version = struct(concat_ws("+", digest, size).alias("mark"), "size_bytes").alias(
        "version"
    )
    states = (
        versions.select("object_name", "old", "new", version)
        .groupBy("object_name")
        .agg(*(max_by("version", state).alias(state) for state in ("old", "new")))
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return states.filter("old.mark IS DISTINCT FROM new.mark").select(
        "object_name",
        change.alias("change"),
        col("old.size_bytes").alias("old_bytes"),
        col("new.size_bytes").alias("new_bytes"),
    )


def fetch_outcomes(fetch_results: DataFrame) -> DataFrame:
    """Return each attempted page's size and outcome: its fault, 'not_text', 'empty' or 'read'."""
    body = col("body")
    status = when(body.isNull(), "not_text").when(body == "", "empty").otherwise("read")
    page = last_path_segment(col("object_name")).alias("page")
    return fetch_results.select(
        page, coalesce("fault", status).alias("outcome"), "size_bytes"
    )


def fingerprint_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with its character count and MD5 hash, for comparing copies of a site."""
    return pages.withColumns(
        {"char_count": length("body").cast("long"), "body_md5": md5("body")}
    ).drop("body")
