"""Dataset preparation, train/test splitting and feature engineering for the models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count_if,
    expr,
    inline,
    lit,
    md5,
    sort_array,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from pagetide.functions.text import is_blank
from pagetide.operators.addresses import with_country
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.quantiles import nth_smallest
from pagetide.operators.ranking import numbered
from pagetide.runtime.folders import Folder

SEED = 42
TEST_PERCENT = 20

MODEL_COLUMNS = (
    "id",
    "client_ip",
    "country",
    "gender",
    "age",
    "income",
    "is_banned",
    "time_of_day",
)
OCTET_COLUMNS = ("octet_1", "octet_2", "octet_3", "octet_4")
# The income model's categorical columns, mapped to the names of their encoded columns.
ENCODED_FEATURES = {
    "gender": "gender_code",
    "age": "age_code",
    "time_of_day": "time_code",
    "country": "country_code",
}
UNSEEN_CODE = -1


def model_rows(requests: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Select the rows with an IP address and a country from a log of either schema version."""
    return (
        with_country(requests, lookup)
        .filter(has_address_and_country())
        .select(*MODEL_COLUMNS)
    )


def has_address_and_country() -> Column:
    """Return whether a request has both an IP address and a country."""
    return (col("client_ip") != "") & (col("country") != "")


def with_income(rows: DataFrame) -> DataFrame:
    """Filter to rows with a non-blank income. Values are not trimmed."""
    return rows.filter(~is_blank(col("income")))


def is_held_out(
    key: str = "id", seed: int = SEED, percent: int = TEST_PERCENT
) -> Column:
    """Return whether a row is in the test set, which holds about ``percent`` percent of the keys.

    A key's assignment is stable as the log grows, so a later model is never tested on rows that an
    earlier one was trained on.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % 100 < percent


def exact_train_test_split(
    rows: DataFrame, seed: int = SEED, percent: int = TEST_PERCENT
) -> DataFrame:
    """Add ``is_test``, true for a random sample of exactly ``percent`` percent of rows, rounded up.

    The test rows are those with the smallest ``id`` hashes. The hash is collision-free, so the
    cutoff can be found by counting alone, without shuffling any rows.
    """
    count = rows.count()
    test_count = (count * percent + 99) // 100
    if not test_count:
        return rows.withColumn("is_test", lit(False))
    id_hash = xxhash64(lit(seed), "id")
    return rows.withColumn(
        "is_test", id_hash <= nth_smallest(rows, id_hash, test_count, count)
    )


def is_ipv4(address: Column) -> Column:
    """Check for four dot-separated numbers of 1 to 9 ASCII digits, without validating ranges."""
    return address.rlike(r"\A[0-9]{1,9}(\.[0-9]{1,9}){3}\z")


def with_octets(rows: DataFrame) -> DataFrame:
    """Add the four octets of ``client_ip``, using zeros for non-IPv4 addresses."""
    address = col("client_ip")
    parts = split(when(is_ipv4(address), address).otherwise("0.0.0.0"), r"\.")
    octets = {
        name: col("_parts")[index].cast("int")
        for index, name in enumerate(OCTET_COLUMNS)
    }
    return rows.withColumn("_parts", parts).withColumns(octets).drop("_parts")


def build_category_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's distinct values, in code-point order."""
    categories = rows.unpivot([], list(columns), "column_name", "value").distinct()
    ranked = numbered(categories, ["column_name"], ["value"])
    return ranked.select(
        "column_name", "value", (col("place") - 1).cast("int").alias("code")
    )


def save_category_codes(
    rows: DataFrame, columns: Sequence[str], folder: Folder
) -> DataFrame:
    """Write the result of :func:`build_category_codes` to a new folder for later reuse."""
    build_category_codes(rows, columns).write.parquet(folder.path)
    return load_category_codes(folder)


def load_category_codes(folder: Folder) -> DataFrame:
    schema = "column_name string, value string, code int"
    return folder.spark.read.schema(schema).parquet(folder.path)


def encode(
    rows: DataFrame, codes: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Ordinal-encode each column in ``column_mapping`` into its mapped output column."""
    for column, code_col in column_mapping.items():
        rows = skew_aware_join(
            rows, _get_column_codes(codes, column).toDF(column, code_col), column
        )
    return rows.fillna(UNSEEN_CODE, list(column_mapping.values()))


def decode(
    rows: DataFrame, codes: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Invert :func:`encode`, restoring each column in ``column_mapping`` from its code."""
    for column, code_col in column_mapping.items():
        rows = skew_aware_join(
            rows, _get_column_codes(codes, column).toDF(column, code_col), code_col
        )
    return rows


def profile_datasets(rows: DataFrame) -> DataFrame:
    """Compute row counts, distinct counts and class labels of both models' datasets in one scan."""
    datasets = {"country": lit(True), "income": ~is_blank(col("income"))}
    flags = {f"in_{name}": cond for name, cond in datasets.items()} | {
        "is_test": is_held_out()
    }
    value_counts = (
        rows.withColumns(flags)
        .unpivot(
            list(flags), ["client_ip", "country", "income"], "column_name", "value"
        )
        .groupBy("column_name", "value")
        .agg(
            *[count_if(f"in_{name}").alias(f"{name}_rows") for name in datasets],
            *[
                count_if(expr(f"in_{name} AND is_test")).alias(f"{name}_tests")
                for name in datasets
            ],
        )
    )

    def build_profile(name: str) -> Column:
        def get_field(column: str, field: str) -> Column:
            is_present = (col("column_name") == column) & (col(f"{name}_rows") > 0)
            return when(is_present, col(field))

        row_count, test_count = (
            coalesce(F.sum(get_field(name, f"{name}_{suffix}")), lit(0))
            for suffix in ("rows", "tests")
        )
        labels = array_join(sort_array(collect_list(get_field(name, "value"))), "|")
        return struct(
            lit(name).alias("data_set"),
            row_count.alias("row_count"),
            F.count(get_field("client_ip", "value")).alias("distinct_ips"),
            F.count(get_field("country", "value")).alias("distinct_countries"),
            F.count(get_field("income", "value")).alias("distinct_incomes"),
            (row_count - test_count).alias("train_rows"),
            test_count.alias("test_rows"),
            labels.alias("class_labels"),
        )

    return value_counts.select(inline(array(*map(build_profile, datasets))))


def _get_column_codes(codes: DataFrame, column: str) -> DataFrame:
    return codes.filter(col("column_name") == column).select("value", "code")
