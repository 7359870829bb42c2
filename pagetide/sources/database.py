"""A log store whose tables are registered in the Spark catalog so they can be queried with SQL."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructField, StructType

from pagetide.operators.joins import NO_HOT_KEYS, skew_aware_join
from pagetide.schemas import ERROR_LOG, REQUEST_LOG, STRING
from pagetide.sources.loads import Part
from pagetide.sources.stores import LogStore, to_stored_log
from pagetide.sources.tables import NULL_PARTITION, TARGET_FILE_BYTES, AppendTable

LOG_TABLES = {"requests": REQUEST_LOG, "errors": ERROR_LOG}
# These tables are registered only after a migration has populated them.
MIGRATED_TABLES = ("requests_normalized", "ip_country")


class CatalogTable(AppendTable):
    """A table whose loads are registered as partitions of an external catalog table on write.

    The catalog cannot swap partitions atomically, so loads are never merged.
    """

    def __init__(self, name: str, *args, **options):
        super().__init__(*args, **options | {"merges": False})
        self.name = name

    def parts(self) -> list[Part]:
        """Return all parts, including one for any rows inserted via SQL, which have no load."""
        sql_part = Part(f"load={NULL_PARTITION}", "", files=0, bytes=0, siblings=1)
        return super().parts() + [sql_part] * (self.folder / sql_part.load).exists()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        raise ValueError(
            f"readers of {self.name} would see rows twice while it is compacted"
        )

    def register(self) -> None:
        """Create the catalog table if it does not exist and recover its partitions from storage."""
        self.folder.create()
        columns = ", ".join(map(_column_ddl, self.schema))
        partitions = "load string, log_date date" if self.dated_by else "load string"
        self._sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
            f"PARTITIONED BY ({partitions}) LOCATION {quoted(self.folder.qualified_path())}"
        )
        self._sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def _written(self, load: str) -> None:
        if not self.folder.spark.catalog.tableExists(self.name):
            self.register()
            return
        specs = [f"load = {quoted(load.removeprefix('load='))}"]
        if self.dated_by:
            log_dates = [
                name.partition("=")[2]
                for name in (self.folder / load).names("log_date=*")
            ]
            specs = [
                f"{specs[0]}, log_date = {quoted(log_date)}" for log_date in log_dates
            ]
        if specs:
            partitions = " ".join(f"PARTITION ({spec})" for spec in specs)
            self._sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _sql(self, statement: str) -> None:
        self.folder.spark.sql(statement)


class LogDatabase(LogStore):
    """A drop-in :class:`LogStore` that exposes the catalog tables ``<name>.requests``
    and ``<name>.errors``.

    Opening it creates the database and tables if missing, at ``location`` or in the warehouse
    directory. Existing data is preserved.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z_]\w*", name, re.ASCII):
            raise ValueError(f"not a database name: {name!r}")
        self.name = name
        location_clause = f" LOCATION {quoted(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{location_clause}")
        super().__init__(
            spark, location or unquote(spark.catalog.getDatabase(name).locationUri)
        )
        for table in (self.original_requests, self.errors):
            table.register()
        for table in (self.normalized_requests, self.ip_country):
            if table.load_count():
                table.register()

    def table(self, table_name: str) -> DataFrame:
        """Read the ``requests`` or ``errors`` log table through the catalog."""
        return self.spark.table(f"{self.name}.{table_name}").select(
            LOG_TABLES[table_name].names
        )

    def load(self, table_name: str, history_df: DataFrame) -> None:
        """Backfill rows with new ids, deduplicated by id. Run this before ingesting new traffic.

        Parquet does not enforce key or NOT NULL constraints, so the load does: nulls are replaced
        with the column default, and fail the load if the column has no default.
        """
        columns = []
        for column in LOG_TABLES[table_name]:
            default = (
                _column_default(column)
                or f"raise_error('{table_name}.{column.name} must not be null')"
            )
            columns.append(coalesce(column.name, expr(default)).alias(column.name))
        df = history_df.select(*columns)
        # Duplicates are rare, and shuffling only ids to check is far cheaper than shuffling rows.
        if not history_df.groupBy("id").count().filter("count > 1").isEmpty():
            df = df.dropDuplicates(["id"])
        target = self.original_requests if table_name == "requests" else self.errors
        new_df = skew_aware_join(
            df, target.read().select("id"), "id", "left_anti", hot=NO_HOT_KEYS
        )
        target.append(to_stored_log(new_df))

    def _table(
        self, name: str, schema: StructType, key: list[str], **options
    ) -> AppendTable:
        if name not in (*LOG_TABLES, *MIGRATED_TABLES):
            return super()._table(name, schema, key, **options)
        return CatalogTable(
            f"{self.name}.{name}", self.folder / name, schema, key, **options
        )


def _column_default(column: StructField) -> str | None:
    if column.dataType == STRING:
        return "''"
    return "0" if column.name == "is_banned" else None


def _column_ddl(column: StructField) -> str:
    default = _column_default(column)
    definition = f"{column.name} {column.dataType.simpleString()}"
    return f"{definition} DEFAULT {default}" if default else definition


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
