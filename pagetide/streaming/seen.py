"""Streaming deduplication with unlimited retention, using about one bit of state per id.

Collectors assign nearly sequential ids, so seen ids are stored as a sparse bitmap: a table with
one row of 64 ``bits`` for each non-empty ``word``. Parquet compresses fully set words to almost
nothing, and scattered ids take no more space than a plain list of ids would.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    shiftright,
)
from pyspark.sql.streaming import StreamingQuery

from pagetide.operators.repeats import deduplicate
from pagetide.runtime.folders import Folder
from pagetide.runtime.scratch import Snapshot
from pagetide.schemas import LONG, schema_of
from pagetide.sources.tables import AppendTable
from pagetide.streaming.runner import Checkpoint, write_batches


class SeenIds(AppendTable):
    """An exact set of 64-bit ids. Batches append bitmap words; compaction merges them by index."""

    def __init__(self, folder: Folder):
        super().__init__(folder, schema_of(word=LONG, bits=LONG), ["word"], merges=True)

    def add(self, df: DataFrame, key: str, tag: str = "") -> None:
        self.append(
            _merge_bitmap_words(df.select(_word(key), _bit_mask(key).alias("bits"))),
            tag,
        )

    def unseen(self, snapshot: Snapshot, key: str) -> Snapshot:
        """Return the rows whose ``key`` is not in the set. Input rows must have unique ids."""
        if not (snapshot.count and self.load_count()):
            return snapshot
        words = snapshot.rows.select(_word(key))
        matched_words = (
            self.read()
            .filter(_build_pruning_filter(words))
            .join(words, "word", "left_semi")
        )
        seen_bitmap = _merge_bitmap_words(matched_words).toDF("_word", "_bits")
        joined = snapshot.rows.join(seen_bitmap, _word(key) == col("_word"), "left")
        is_new = coalesce("_bits", lit(0)).bitwiseAND(_bit_mask(key)) == 0
        return Snapshot(joined.filter(is_new).drop("_word", "_bits"))

    def stored_bytes(self) -> int:
        return sum(part.bytes for part in self.parts())

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("word")

    def _in_files(self, df: DataFrame, file_counts: dict[str, int]) -> DataFrame:
        return self._arranged(
            _merge_bitmap_words(df.repartitionByRange(file_counts[""], "word"))
        )


def write_deduplicated_batches(
    df: DataFrame,
    key: str,
    write_fn: Callable[[DataFrame, str], object],
    checkpoint: Checkpoint,
) -> StreamingQuery:
    """Like ``write_batches``, but deduplicate on ``key`` no matter how late a duplicate arrives.

    Ids must be non-null, and rows with the same id must be identical. A batch's ids are recorded
    last, so a replay before that point finds the same new rows and ``write_fn`` uses the tag to skip
    completed writes. If ``checkpoint.remember`` is set, Spark's own expiring state is used instead.
    """
    if checkpoint.remember:
        return write_batches(
            deduplicate(df, key, checkpoint.remember), write_fn, checkpoint
        )
    seen_ids = SeenIds(Folder(df.sparkSession, checkpoint.path) / "seen_ids")

    def write_unseen_rows(batch_df: DataFrame, tag: str) -> None:
        # distinct() deduplicates map-side first, so a heavily duplicated row causes no shuffle skew.
        if (
            not seen_ids.has_load(tag)
            and (unseen := seen_ids.unseen(Snapshot(batch_df.distinct()), key)).count
        ):
            write_fn(unseen.rows, tag)
            seen_ids.add(unseen.rows, key, tag)

    return write_batches(df, write_unseen_rows, checkpoint, snapshot=False)


def _word(key: str) -> Column:
    return shiftright(key, 6).alias("word")


def _bit_mask(key: str) -> Column:
    return expr(f"shiftleft(1L, int(`{key}` & 63))")


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(bit_or("bits").alias("bits"))


def _build_pruning_filter(words: DataFrame) -> Column:
    """Build a range predicate that covers all given words and lets a scan skip unrelated files.

    Words are bucketed by the log2 of their distance from the highest word, with one range per
    bucket, so a few late ids don't force a scan of everything between them and the rest.
    """
    max_word = words.agg(F.max("word")).first()[0]
    buckets = words.groupBy(floor(log2(max_word - col("word") + 1)))
    ranges = buckets.agg(F.min("word"), F.max("word")).collect()
    return reduce(
        lambda a, b: a | b, (col("word").between(*bounds) for _, *bounds in ranges)
    )
