"""Queries that list, upload, publish, export and generate site objects."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagetide.operators import corpus, pages
from pagetide.plans.site import export_site_version, generate_site, upload
from pagetide.queries.shared_sql import UPLOADS_CTE
from pagetide.runtime.journal import VersionedOutput
from pagetide.runtime.scratch import Snapshot, create_scratch_folder
from pagetide.sources.files import read_html_files
from pagetide.sources.inputs import read_table
from pagetide.sources.releases import ReleaseStore
from pagetide.sources.stores import open_object_store


def list_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the site's files, flagging the first 100 as the test client's fetch list."""
    return pages.catalog(read_table(spark, data_dir, "site_objects"))


LIST_OBJECTS_SQL = """
SELECT substr(object_name, 6) AS file_name, size_bytes,
       row_number() OVER (ORDER BY object_name) <= 100 AS in_fetch_list
FROM site_objects WHERE starts_with(object_name, 'site/') AND object_name <> 'site/'"""


def upload_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged pages into a copy of the store and return each object's outcome."""
    objects = read_table(spark, data_dir, "site_objects")
    staged_files = read_table(spark, data_dir, "staged_files")
    store = open_object_store(spark, create_scratch_folder(spark).path)
    store.initialize(objects)
    upload(staged_files, store)
    return pages.upload_outcomes(
        objects, pages.staged_objects(staged_files), store.read()
    )


UPLOAD_CORPUS_SQL = f"""
WITH {UPLOADS_CTE}
SELECT object_name,
       CASE WHEN u.body IS NULL THEN 'kept' WHEN s.size_bytes IS NULL THEN 'added'
            ELSE 'replaced' END AS outcome,
       coalesce(strlen(u.body), s.size_bytes) AS size_bytes,
       md5(coalesce(u.body, s.body)) AS body_md5
FROM site_objects s FULL JOIN uploads u USING (object_name)"""


def export_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged pages as a static site and return each file's size and checksum."""
    output_dir = create_scratch_folder(spark)
    export_site_version(
        pages.staged_objects(read_table(spark, data_dir, "staged_files")), output_dir
    )
    export_path = VersionedOutput(output_dir).current().path
    fingerprints = pages.fingerprint_pages(
        read_html_files(spark, export_path, recursive=True)
    )
    return fingerprints.select("object_name", "size_bytes", "body_md5")


EXPORT_CORPUS_SQL = f"""
WITH {UPLOADS_CTE}
SELECT object_name, strlen(body) AS size_bytes, md5(body) AS body_md5 FROM uploads"""


def publish_to_object_store(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the site and then its staged pages, simulating an interrupted second release.

    Returns the objects visible to a new reader of ``location`` after each of the three stages.
    """
    location = location or create_scratch_folder(spark).path
    store = ReleaseStore(spark, location)
    snapshots = []
    uploads = pages.staged_objects(read_table(spark, data_dir, "staged_files"))

    def capture_snapshot(stage: str) -> None:
        fingerprints = pages.fingerprint_pages(ReleaseStore(spark, location).read())
        columns = lit(stage).alias("stage"), "object_name", "release_number", "body_md5"
        snapshots.append(Snapshot(fingerprints.select(*columns)).rows)

    store.publish(1, read_table(spark, data_dir, "site_objects"))
    capture_snapshot("published")
    if store.current_number() == 1:
        with suppress(InterruptedError), store.drafting(2) as draft:
            draft.put(uploads)
            raise InterruptedError("stopped after the data was written")
    capture_snapshot("interrupted")
    store.publish(2, uploads)
    capture_snapshot("resumed")
    return reduce(DataFrame.union, snapshots)


PUBLISH_TO_OBJECT_STORE_SQL = f"""
WITH {UPLOADS_CTE}
SELECT unnest(['published', 'interrupted']) AS stage, object_name, 1 AS release_number,
       md5(body) AS body_md5
FROM site_objects
UNION ALL
SELECT 'resumed', object_name, 2, md5(coalesce(u.body, s.body))
FROM site_objects s FULL JOIN uploads u USING (object_name)"""


def release_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the site and then its staged pages, and diff the releases for cache invalidation."""
    store = ReleaseStore(spark, create_scratch_folder(spark).path)
    store.publish(1, read_table(spark, data_dir, "site_objects"))
    store.publish(2, pages.staged_objects(read_table(spark, data_dir, "staged_files")))
    return store.differences(1, 2)


RELEASE_DIFFERENCES_SQL = f"""
WITH {UPLOADS_CTE}
SELECT object_name, if(s.size_bytes IS NULL, 'added', 'changed') AS change,
       s.size_bytes AS old_bytes, strlen(u.body) AS new_bytes
FROM uploads u LEFT JOIN site_objects s USING (object_name)
WHERE u.body IS DISTINCT FROM s.body"""


def generate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store a site with one page per existing object, and return link statistics."""
    store = open_object_store(spark, create_scratch_folder(spark).path)
    generate_site(store, read_table(spark, data_dir, "site_objects").count())
    return corpus.compute_link_statistics(pages.numbered_pages(store.read()))
