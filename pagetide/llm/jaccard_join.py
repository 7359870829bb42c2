"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao et al., WWW 2008).

When all sets are sorted by ascending global shingle frequency, any two that meet the threshold
share a shingle in their short prefixes. Documents are joined on those shingles, the candidate
pairs are pruned by length, positional and suffix filters, and each remaining pair is verified once.

Finding connected components does not require every edge. The first pass verifies a few neighbours
of each document, which is enough to connect large clusters. The second pass verifies every
candidate pair that still spans two components, so the result is exact.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pagetide.llm.exact_dedup import mark_exact_duplicates
from pagetide.llm.shingle_sets import PARITY_WORDS, estimate_block_count, ordered_sets
from pagetide.llm.tables import TEXT_JOIN_BROADCAST_BYTES
from pagetide.operators.components import connected_components
from pagetide.operators.joins import NO_HOT_KEYS, KeyCounts, skew_aware_join
from pagetide.runtime.scratch import Snapshot

# Number of neighbours sampled per document in the first pass.
FIRST_PARTNERS = 3
# Approximate number of documents on each side of a tile when joining on a prefix shingle.
TILE_SIDE = 256


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The threshold is inclusive. A text with fewer than ``shingle_words`` words is a single shingle;
    a text that is null or has no words matches nothing. Texts are never truncated. Each id must
    identify a single text, and rows with a null id are excluded from matching. Other columns are
    ignored, and empty input produces empty results.
    """

    def __init__(self, docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
        self._members = Snapshot(
            mark_exact_duplicates(texts, F.min).select("doc_id", "keep_id")
        )
        deduped = _deduplicate_texts(texts, self._members.rows)
        sets = ordered_sets(
            deduped, estimate_block_count(texts), shingle_words, self._threshold
        )
        self._sets = Snapshot(sets).rows
        self._linkable = self._sets.filter(size("prefix") > 0)

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest id in the document's connected component. Duplicate rows
        get the same result.
        """
        sampled = Snapshot(self._neighbours())
        components = connected_components(self._verified(sampled.rows))
        unchecked = self._candidates(components.rows).join(
            sampled.rows, ["node", "other"], "left_anti"
        )
        with sampled, Snapshot(unchecked) as pairs, Snapshot(
            self._verified(pairs.rows)
        ) as edges:
            if edges.count:
                with components as first_pass:
                    known_edges = first_pass.rows.toDF("node", "other")
                    components = connected_components(
                        known_edges.union(edges.rows.drop("similarity"))
                    )

        labels = components.rows.withColumnRenamed("node", "doc_id")
        labelled_sets = self._sets.join(labels, "doc_id", "left").select(
            col("doc_id").alias("keep_id"), "size", "component"
        )
        component = when(col("size") > 0, coalesce("component", "keep_id"))
        return skew_aware_join(
            self._members.rows, Snapshot(labelled_sets), "keep_id"
        ).select(
            "doc_id",
            coalesce("size", lit(0)).alias("n_shingles"),
            coalesce(component, "doc_id").alias("component_id"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the rows with the smallest id in each component.

        All columns are preserved. Rows with a null id and duplicates of a retained row are kept.
        """
        return _exclude_documents(
            self._docs, self.groups().filter("doc_id != component_id")
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct texts: ``doc_id``, ``other_id``, ``similarity``.

        Each text is represented by its smallest id, and ``doc_id < other_id``. Unlike
        :meth:`groups`, the output is quadratic in the size of a near-duplicate cluster, so use it
        for auditing rather than deduplication.
        """
        with Snapshot(self._candidates(None)) as pairs:
            edges = Snapshot(self._verified(pairs.rows))
        return edges.rows.toDF("doc_id", "other_id", "similarity")

    def _neighbours(self) -> DataFrame:
        """Sample a few candidate pairs per document from adjacent postings of its prefix shingles.

        Random ordering finds edges in large clusters. Ordering by size finds edges in small
        clusters that share shingles with large ones.
        """
        postings = _build_prefix_postings(
            self._linkable.withColumns(_parity_columns(2)), "parity_0", "parity_1"
        )
        row_hash = xxhash64("doc_id", "shingle")
        hot_keys = KeyCounts(
            postings.groupBy("shingle").count().filter("count > 1")
        ).hot_keys("shingle")
        salted = hot_keys.salted(postings, ["shingle"], row_hash)
        posting = struct(*(name for name in postings.columns if name != "shingle"))
        window = Window.partitionBy("shingle", "_salt")
        previous = [
            lag(posting).over(window.orderBy(*order))
            for order in ([row_hash], ["size", row_hash])
        ]
        pairs = salted.select(posting.alias("a"), array(*previous).alias("previous"))
        candidates = pairs.select("a", explode("previous").alias("b")).filter(
            self._may_link(2)
        )
        # Each seeded hash independently samples one neighbour.
        hashes = [
            xxhash64(lit(seed), "a.doc_id", "b.doc_id")
            for seed in range(FIRST_PARTNERS)
        ]
        sampled_ids = array(
            *(min_by("b.doc_id", pair_hash) for pair_hash in hashes)
        ).alias("picks")
        neighbours = candidates.groupBy(col("a.doc_id").alias("own")).agg(sampled_ids)
        sampled_pairs = neighbours.select("own", explode("picks").alias("pick"))
        return _distinct_pairs(sampled_pairs, "own", "pick")

    def _candidates(self, components: DataFrame | None) -> DataFrame:
        """Return all cross-component pairs that share a prefix shingle and pass the filters.

        For each shingle, members of its largest component are never compared with each other.
        """
        postings = self._disputed_postings(components).rows
        # Each shingle has two tile grids. One joins early (short-prefix) postings in its largest
        # component to postings outside it. The other joins early postings outside it to all.
        in_largest = col("component") == col("largest.component")
        from_largest = col("grid")
        grids = when(in_largest, lit([False])).otherwise(lit([False, True]))
        smaller = postings.filter("is_early").withColumn("grid", in_largest)
        larger = postings.withColumn("grid", explode(grids))
        total_count = col("count")
        count_in_largest = col("largest.count")
        early_count = col("early")
        early_in_largest = col("largest.early")
        smaller_count = when(from_largest, early_in_largest).otherwise(
            early_count - early_in_largest
        )
        larger_count = when(from_largest, total_count - count_in_largest).otherwise(
            total_count
        )
        condition = (
            (col("a.component") != col("b.component"))
            & (struct("a.size", "a.doc_id") < struct("b.size", "b.doc_id"))
            & self._may_link(PARITY_WORDS)
        )
        pairs = _tiled_join(smaller, smaller_count, larger, larger_count, condition)
        return _distinct_pairs(pairs, "smaller", "larger")

    def _disputed_postings(self, components: DataFrame | None) -> Snapshot:
        """Return the postings of cross-component shingles, with counts and parity bits.

        The result is materialized so that each side of the self-join does not repeat these joins.
        Driver memory grows with the plan size multiplied by the number of tasks.
        """
        sets = self._linkable.withColumn("component", col("doc_id"))
        if components is not None:
            labelled_sets = sets.join(
                components.toDF("doc_id", "known"), "doc_id", "left"
            )
            sets = labelled_sets.withColumn("component", coalesce("known", "component"))
        # In the smaller set of a pair, the first common shingle must be in an even shorter prefix.
        is_early = self._allows(2 * col("position"), 2 * col("size"))
        postings = _build_prefix_postings(sets, "component").withColumn(
            "is_early", is_early
        )
        with KeyCounts(_find_cross_component_shingles(postings)) as shingle_counts:
            hot_keys = shingle_counts.hot_keys("shingle")
            joined = skew_aware_join(
                postings, shingle_counts, "shingle", "inner", hot=hot_keys
            )
            joined = joined.join(self._linkable.select("doc_id", "parity"), "doc_id")
            return Snapshot(
                joined.withColumns(_parity_columns(PARITY_WORDS)).drop("parity")
            )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's exact ``similarity`` and keep those that meet the threshold."""
        for id_col in ("node", "other"):
            sets = self._linkable.select(
                col("doc_id").alias(id_col),
                struct("size", "shared").alias(f"{id_col}_set"),
            )
            pairs = pairs.join(sets, id_col)
        overlap = size(array_intersect("node_set.shared", "other_set.shared"))
        total = col("node_set.size") + col("other_set.size")
        # The explode blocks predicate pushdown, which would compute the overlap twice.
        with_overlap = pairs.select(
            "node",
            "other",
            total.alias("total"),
            explode(array(overlap)).alias("overlap"),
        )
        total, overlap = col("total"), col("overlap")
        return with_overlap.filter(self._allows(total - 2 * overlap, total)).select(
            "node", "other", (overlap / (total - overlap)).alias("similarity")
        )

    def _may_link(self, parity_words: int) -> Column:
        """Check postings ``a`` and ``b`` against three lower bounds on their symmetric difference.

        Length: the difference in set sizes. Position: all shingles before the first common one,
        plus the difference in remaining lengths. Suffix: the private shingles, plus one for each
        bucket of the remaining shingles whose counts differ in parity.
        """
        a_size, b_size = col("a.size"), col("b.size")
        a_pos = col("a.position")
        b_pos = col("b.position")
        length_bound = F.abs(a_size - b_size)
        position_bound = a_pos + b_pos + F.abs((a_size - a_pos) - (b_size - b_pos))
        suffix_bound = col("a.private") + col("b.private")
        for word in range(parity_words):
            suffix_bound += expr(f"bit_count(a.parity_{word} ^ b.parity_{word})")
        bounds = (length_bound, position_bound, suffix_bound)
        return reduce(
            lambda x, y: x & y, (self._allows(n, a_size + b_size) for n in bounds)
        )

    def _allows(self, mismatches: Column, total_size: Column) -> Column:
        """Check in integer arithmetic if sets that differ by ``mismatches`` meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return mismatches * (denominator + numerator) <= total_size * (
            denominator - numerator
        )


def _deduplicate_texts(texts: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest id.

    Duplicate rows are aggregated map-side first, so a heavily repeated row cannot overload a block.
    """
    is_duplicate = col("doc_id") != col("keep_id")
    ids = id_mapping.groupBy("doc_id").agg(
        F.max("keep_id").alias("keep_id"), count("*").alias("n")
    )
    with Snapshot(
        ids.filter(is_duplicate | (col("n") > 1)), repeated=count_if(~is_duplicate)
    ) as duplicates:
        unique_rows = _exclude_documents(texts, duplicates.rows)
        if not duplicates.metrics["repeated"]:
            return unique_rows
        repeated_ids = Snapshot(duplicates.rows.filter(~is_duplicate).select("doc_id"))
    repeated_rows = skew_aware_join(texts, repeated_ids, "doc_id", "left_semi")
    return unique_rows.unionByName(
        repeated_rows.groupBy("doc_id").agg(F.max("text").alias("text"))
    )


def _build_prefix_postings(sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each prefix into one row per ``shingle``, with its ``position`` in the full set."""
    exploded = posexplode("prefix").alias("position", "shingle")
    postings = sets.select("doc_id", "size", "private", *extra_cols, exploded)
    return postings.withColumn("position", col("position") + col("private"))


def _parity_columns(num_words: int) -> dict[str, Column]:
    """XOR-fold the parity bits into ``num_words`` columns. Fewer words give coarser buckets."""
    return {
        f"parity_{word}": reduce(
            lambda x, y: x.bitwiseXOR(y),
            (get("parity", index) for index in range(word, PARITY_WORDS, num_words)),
        )
        for word in range(num_words)
    }


def _find_cross_component_shingles(postings: DataFrame) -> DataFrame:
    """Find shingles spanning components, with posting counts overall and in the ``largest`` one."""
    per_component = postings.groupBy("shingle", "component").agg(
        count("*").alias("count"), count_if("is_early").alias("early")
    )
    return (
        per_component.groupBy("shingle")
        .agg(
            F.max(struct("count", "early", "component")).alias("largest"),
            F.sum("count").alias("count"),
            F.sum("early").alias("early"),
        )
        .filter("count > largest.count AND early > 0")
    )


def _tiled_join(
    left: DataFrame,
    left_count: Column,
    right: DataFrame,
    right_count: Column,
    condition: Column,
) -> DataFrame:
    """Join postings ``a`` and ``b`` on ``shingle`` and ``grid``, in tiles sized by row counts."""

    def assign_tiles(
        df: DataFrame,
        tile_col: str,
        row_count: Column,
        other_tile_col: str,
        other_count: Column,
    ) -> DataFrame:
        tile = pmod(xxhash64("doc_id"), greatest(ceil(row_count / TILE_SIDE), lit(1)))
        other_tiles = explode(
            when(other_count > 0, sequence(lit(0), ceil(other_count / TILE_SIDE) - 1))
        )
        return df.withColumn(tile_col, tile).withColumn(other_tile_col, other_tiles)

    a = assign_tiles(left, "row", left_count, "column", right_count).alias("a")
    b = assign_tiles(right, "column", right_count, "row", left_count).alias("b")
    joined = a.join(b, ["shingle", "grid", "row", "column"]).filter(condition)
    return joined.select(
        col("a.doc_id").alias("smaller"), col("b.doc_id").alias("larger")
    )


def _distinct_pairs(pairs: DataFrame, *cols: str) -> DataFrame:
    return pairs.select(
        least(*cols).alias("node"), greatest(*cols).alias("other")
    ).distinct()


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", struct("*").alias("row"))
    ids = Snapshot(excluded.select("doc_id"))
    return skew_aware_join(
        rows,
        ids,
        "doc_id",
        "left_anti",
        hot=NO_HOT_KEYS,
        broadcast_bytes=TEXT_JOIN_BROADCAST_BYTES,
    ).select("row.*")
