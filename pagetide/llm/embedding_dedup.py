"""Embedding deduplication using learned binary codes, multi-index hashing and exact reranking.

The hash tables store only binary codes (Norouzi, Punjani and Fleet, CVPR 2012). Vectors with a
nearby code in the same bucket are grouped under a leader, one of the bucket's lowest ids, so a
group that collides in every table is fetched roughly once. Candidates are reranked in tiles of
bounded size, which emit a link count and one edge per vector rather than every matching pair.

Dense clusters of near-duplicates skip tiling. Vectors within half the threshold angle of a leader
form a clique (the ``ball`` column), so their links are counted without pairwise comparison.
"""

import math
import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from pagetide.llm.binary_codes import CodeBook, to_scaled_matrix
from pagetide.llm.tables import TEXT_JOIN_BROADCAST_BYTES
from pagetide.operators.components import connected_components
from pagetide.operators.joins import NO_HOT_KEYS, KeyCounts, skew_aware_join
from pagetide.runtime.scratch import Snapshot
from pagetide.runtime.sizes import get_shuffle_partitions

MIN_KEY_BITS = 10
# Keys are sized so that random collisions put at most this many vectors in a bucket, on average,
# for the largest label.
BUCKET_VECTORS = 4
# Buckets up to roughly this size are prefiltered by Hamming distance before fetching vectors.
SCREENED_BUCKET = 48
# Sample one in this many vectors to detect large buckets. Misclassifying a bucket does not change
# the resulting links.
COUNTED_PARTS = 8
TILE_SIDE = 256
# Approximate size in bytes of each codebook broadcast.
BOOK_BYTES = 32 << 20


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept`` for each input row.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` values is at least ``threshold``. There are no false positives, and
    identical vectors are always linked. Recall is approximately ``recall`` at the threshold and
    higher for more similar pairs. Each vector dimension has its own codebook, trained on at most
    ``sample_rows`` distinct vectors; every row is indexed using its full vector.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite element. Vectors of different dimensions are never linked. Each id
    must identify a single vector; duplicate rows count as additional copies and get the same
    result. Other columns are dropped, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    hashed = vectors.select(
        "vec_id",
        "embedding",
        _blocking_key().alias("space"),
        _vector_digest().alias("digest"),
    )
    distinct = KeyCounts(
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest", "space", "embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), count("*").alias("count"))
    )
    with (
        _fit_codebooks(distinct.rows, threshold, recall, sample_rows) as codebooks,
        Snapshot(_encode_vectors(distinct.rows, codebooks)) as encoded,
        Snapshot(
            _retrieve_candidates(
                encoded.rows, radius := codebooks.metrics["radius"] or 0
            )
        ) as candidates,
        _fetch_candidate_vectors(candidates.rows, encoded.rows) as candidate_vectors,
        Snapshot(
            _assign_leader_cliques(candidates.rows, candidate_vectors.rows, threshold)
        ) as cliques,
    ):
        tiles = _build_comparison_tiles(
            candidates.rows.join(cliques.rows.drop("count"), "node", "left"),
            candidate_vectors.rows,
        )
        reranked = _reranked(tiles, radius, threshold)
        edges = Snapshot(reranked.union(_build_clique_links(cliques.rows))).rows

    components = connected_components(edges.select("node", "other").distinct()).rows
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    assignments = (
        distinct.rows.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("count") - 1).alias("links"),
            coalesce("component", "node").alias("component"),
        )
    )
    digests = hashed.select("vec_id", "digest")
    valid_digests = digests.filter(col("digest").isNotNull())
    clustered = skew_aware_join(
        valid_digests, Snapshot(assignments), "digest", hot=distinct.hot_keys("digest")
    )
    clustered = clustered.unionByName(
        digests.filter(col("digest").isNull()), allowMissingColumns=True
    )
    component = coalesce("component", "vec_id")
    return clustered.select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _blocking_key() -> Column:
    """Hash the label and vector dimension into a key shared by comparable vectors."""
    return xxhash64("label", F.size("embedding"))


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is invalid for linking."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid_vector = is_finite & exists("embedding", lambda x: x != 0)
    hashes = (F.hex(xxhash64(lit(salt), "label", "embedding")) for salt in range(2))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return when(has_id_and_label & is_valid_vector, concat_ws("-", *hashes))


def _fit_codebooks(
    distinct_vectors: DataFrame, threshold: float, recall: float, sample_rows: int
) -> Snapshot:
    """Fit one codebook (``book``) per vector dimension (``width``) on the executors.

    Dimensions in which no two vectors share a label are skipped. The key length is sized for the
    label with the most vectors.
    """

    def fit(sample: pa.Table) -> pa.Table:
        num_buckets = sample["largest"][0].as_py() / BUCKET_VECTORS
        key_bits = max(MIN_KEY_BITS, math.ceil(math.log2(num_buckets)))
        vectors = sample.sort_by("draw")["embedding"][:sample_rows].combine_chunks()
        codebook = CodeBook.fit(vectors, key_bits, threshold, recall)
        fitted = {"radius": [codebook.radius], "book": [pickle.dumps(vars(codebook))]}
        return pa.table({"width": sample["width"][:1], **fitted})

    sample_key = (xxhash64("digest") / 2.0**64 + 0.5).alias("draw")
    vectors = distinct_vectors.select(
        F.size("embedding").alias("width"), sample_key, "space", "embedding"
    )
    block_stats = vectors.groupBy("width", "space").agg(
        count("*").alias("n"), F.min("draw").alias("least")
    )
    aggs = (
        F.sum("n").alias("count"),
        F.max("n").alias("largest"),
        F.min("least").alias("least"),
    )
    with KeyCounts(
        block_stats.groupBy("width").agg(*aggs).filter("largest > 1")
    ) as dim_stats:
        with_stats = skew_aware_join(
            vectors, dim_stats, "width", "inner", hot=dim_stats.hot_keys("width")
        )
        sample = with_stats.filter(
            col("draw") <= col("least") + sample_rows / col("count")
        )
        num_partitions = min(
            dim_stats.count + 1, get_shuffle_partitions(distinct_vectors.sparkSession)
        )
        grouped = sample.repartition(num_partitions, "width").groupBy("width")
        fitted = grouped.applyInArrow(fit, "width int, radius long, book binary")
        return Snapshot(fitted, radius=F.max("radius"))


def _encode_vectors(distinct_vectors: DataFrame, codebooks: Snapshot) -> DataFrame:
    """Return the vectors whose dimension has a codebook, with their ``sketch`` and ``keys``."""
    num_shards = codebooks.bytes // BOOK_BYTES + 1

    def encode_shard(shard_id: int) -> DataFrame:
        shard = codebooks.rows.filter(
            pmod(F.hash("width"), lit(num_shards)) == shard_id
        )
        pickled_codebooks = dict(shard.select("width", "book").collect())
        broadcast_codebooks = distinct_vectors.sparkSession.sparkContext.broadcast(
            pickled_codebooks
        )

        @arrow_udf("sketch long, keys array<long>")
        def encode(vectors: pa.Array) -> pa.Array:
            dims = vectors.value_lengths().to_numpy()
            chunks = []
            for dim in np.unique(dims):
                codebook = CodeBook(**pickle.loads(broadcast_codebooks.value[dim]))
                sketches, keys = codebook.encode(vectors.filter(dims == dim))
                offsets = np.arange(0, keys.size + 1, codebook.tables, dtype=np.int32)
                columns = [sketches, pa.ListArray.from_arrays(offsets, keys.ravel())]
                chunks.append(pa.StructArray.from_arrays(columns, ["sketch", "keys"]))
            return pa.concat_arrays(chunks).take(
                np.argsort(np.argsort(dims, kind="stable"))
            )

        shard_vectors = distinct_vectors.filter(
            F.size("embedding").isin(list(pickled_codebooks))
        )
        return shard_vectors.withColumn("code", encode("embedding"))

    encoded = reduce(DataFrame.union, map(encode_shard, range(num_shards)))
    return encoded.select("node", "space", "count", "embedding", "code.*")


def _retrieve_candidates(coded: DataFrame, radius: int) -> DataFrame:
    """Return each candidate ``node`` per ``leader``, with the hash ``tables`` that grouped them."""
    entries = coded.select(
        "node", "space", "sketch", posexplode("keys").alias("table", "key")
    )
    bucket = xxhash64("space", "table", "key").alias("bucket")
    entries = entries.select(bucket, "node", "table", "sketch")
    sampled = entries.filter(pmod(xxhash64("node"), lit(COUNTED_PARTS)) == 0)
    aggs = (count("*") * COUNTED_PARTS).alias("count"), F.min("node").alias("leader")
    bucket_sizes = sampled.groupBy("bucket").agg(*aggs)
    large_buckets = KeyCounts(bucket_sizes.filter(col("count") > SCREENED_BUCKET))
    hot_keys = large_buckets.hot_keys("bucket")
    broadcast_limit = TEXT_JOIN_BROADCAST_BYTES
    entries = skew_aware_join(
        entries, large_buckets, "bucket", hot=hot_keys, broadcast_bytes=broadcast_limit
    )

    def has_hamming_neighbor(member: Column) -> Column:
        return exists(
            "members",
            lambda other: (other.node != member.node)
            & (bit_count(other.sketch.bitwiseXOR(member.sketch)) <= radius),
        )

    prefiltered = (
        entries.filter(col("leader").isNull())
        .repartition("bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("node", "table", "sketch")).alias("members"))
        .select(F.filter("members", has_hamming_neighbor).alias("near"))
        .select(array_min("near.node").alias("leader"), inline("near"))
    )
    large_bucket_entries = entries.filter(col("leader").isNotNull()).select(
        prefiltered.columns
    )
    candidates = prefiltered.union(large_bucket_entries).groupBy("leader", "node")
    return candidates.agg(collect_list("table").alias("tables"))


def _fetch_candidate_vectors(candidates: DataFrame, coded: DataFrame) -> Snapshot:
    """Return the candidate vectors. Other vectors are not shuffled if the ids can be broadcast."""
    with Snapshot(candidates.select("node").distinct()) as candidate_ids:
        broadcast_limit = TEXT_JOIN_BROADCAST_BYTES
        return Snapshot(
            skew_aware_join(
                coded,
                candidate_ids,
                "node",
                "left_semi",
                hot=NO_HOT_KEYS,
                broadcast_bytes=broadcast_limit,
            )
        )


def _assign_leader_cliques(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Assign a clique to each ``node`` within half the threshold angle of a large group's leader.

    The ``ball`` column holds the smallest qualifying leader id.
    """

    @arrow_udf("double")
    def cosine(left: pa.Array, right: pa.Array) -> pa.Array:
        dim = left.value_lengths().to_numpy().max(initial=1)
        a = to_scaled_matrix(left, dim)
        b = to_scaled_matrix(right, dim)
        return pa.array(np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b)))

    group_sizes = candidates.groupBy("leader").count().filter(col("count") > TILE_SIDE)
    leaders = vectors.selectExpr("node AS leader", "space", "embedding AS centre")
    large_groups = KeyCounts(group_sizes.join(leaders, "leader"))
    members = skew_aware_join(
        candidates, large_groups, "leader", "inner", hot=large_groups.hot_keys("leader")
    )
    # The epsilon prevents false positives caused by floating-point rounding.
    is_close = cosine("embedding", "centre") >= math.sqrt((1 + threshold) / 2) + 1e-9
    flagged = (
        members.drop("count")
        .join(vectors, ["node", "space"])
        .withColumn("close", is_close)
    )
    clique_id = F.min(when(col("close"), col("leader"))).alias("ball")
    return (
        flagged.groupBy("node", "count").agg(clique_id).filter(col("ball").isNotNull())
    )


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each clique ``node``, its leader (``other``) and its intra-clique ``links`` count."""
    clique_sizes = KeyCounts(cliques.groupBy("ball").agg(F.sum("count").alias("count")))
    members = cliques.withColumnRenamed("count", "copies")
    with_sizes = skew_aware_join(
        members, clique_sizes, "ball", "inner", hot=clique_sizes.hot_keys("ball")
    )
    return with_sizes.selectExpr("node", "ball AS other", "count - copies AS links")


def _build_comparison_tiles(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    """Partition each leader's vectors and pair the partitions into (``row``, ``column``) tiles.

    The group's largest clique is assigned the last partitions, which are compared only with
    partitions outside that clique.
    """
    clique_sizes = candidates.groupBy("leader", "ball").count()
    largest_clique = F.max(
        when(col("ball").isNotNull(), struct("count", "ball"))
    ).alias("core")
    group_sizes = KeyCounts(
        clique_sizes.groupBy("leader").agg(
            F.sum("count").alias("count"), largest_clique
        )
    )
    with_sizes = skew_aware_join(
        candidates, group_sizes, "leader", "inner", hot=group_sizes.hot_keys("leader")
    )

    in_clique = col("ball") == col("core.ball")
    clique_size = coalesce("core.count", lit(0))
    other_parts, clique_parts = (
        ceil(size / TILE_SIDE) for size in (col("count") - clique_size, clique_size)
    )
    node_hash = xxhash64("node")
    part = when(in_clique, other_parts + pmod(node_hash, clique_parts)).otherwise(
        pmod(node_hash, other_parts)
    )
    num_tiles = when(in_clique, other_parts).otherwise(other_parts + clique_parts)
    partitioned = with_sizes.withColumns({"part": part, "meets": num_tiles}).drop(
        "count", "core"
    )
    tile_rows = partitioned.filter("meets > 0").join(vectors, "node")
    tile_rows = tile_rows.withColumn(
        "across", explode(sequence(lit(0), col("meets") - 1))
    )
    tile_coords = {"row": least("part", "across"), "column": greatest("part", "across")}
    return tile_rows.withColumns(tile_coords).drop("meets", "across")


def _reranked(tiles: DataFrame, radius: int, threshold: float) -> DataFrame:
    """Rerank the candidates in each tile by exact cosine similarity.

    Returns each linked ``node`` with its ``links`` count and component root (``other``) per tile.
    """

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank_tile(tile.sort_by("node"), radius, threshold)

    return tiles.groupBy("leader", "space", "row", "column").applyInArrow(
        rerank, "node long, other long, links long"
    )


def _rerank_tile(tile: pa.Table, radius: int, threshold: float) -> pa.Table:
    nodes, copy_counts, sketches, part = (
        tile[name].to_numpy() for name in ("node", "count", "sketch", "part")
    )
    row = tile["row"][0].as_py()
    column = tile["column"][0].as_py()
    left = np.flatnonzero(part == row)
    right = np.flatnonzero(part == column)
    keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    tables = tile["tables"].combine_chunks()
    maps_to_leader = np.zeros(keys.shape, bool)
    maps_to_leader[tables.value_parent_indices(), tables.flatten()] = True

    # Count each pair only under the leader of its first shared bucket to avoid double counting.
    key_matches = keys[left, None] == keys[None, right]
    is_candidate = (
        key_matches.any(axis=2)
        & maps_to_leader[left[:, None], key_matches.argmax(axis=2)]
    )
    distances = np.bitwise_count(
        (sketches[left, None] ^ sketches[right]).view(np.uint64)
    )
    is_candidate &= (distances <= radius) & ((left[:, None] < right) | (row != column))
    clique_ids = tile["ball"].fill_null(0).to_numpy()
    in_clique = tile["ball"].is_valid().to_numpy()
    is_candidate &= ~(
        (clique_ids[left, None] == clique_ids[right])
        & in_clique[left, None]
        & in_clique[right]
    )

    vectors = to_scaled_matrix(
        tile["embedding"].combine_chunks(), len(tile["embedding"][0])
    )
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
    a, b = np.nonzero(is_candidate & (similarities >= threshold))
    src = np.concatenate([left[a], right[b]])
    dst = np.concatenate([right[b], left[a]])

    link_counts = np.bincount(src, copy_counts[dst], len(tile)).astype(np.int64)
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
