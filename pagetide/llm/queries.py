"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    btrim,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
)

from pagetide.llm import byte_bpe, fill_in_middle, packing, sharding
from pagetide.llm.batches import configure_batch_sizes
from pagetide.llm.embedding_dedup import cluster_near_duplicate_vectors
from pagetide.llm.exact_dedup import mark_exact_duplicates
from pagetide.llm.jaccard_join import JaccardJoin
from pagetide.llm.language_id import LanguageModel
from pagetide.llm.lexical_search import SearchIndex
from pagetide.llm.license_rules import FAMILY_RULES, RULES
from pagetide.llm.license_scan import scan_licenses
from pagetide.llm.quality import QualityClassifier
from pagetide.llm.secret_examples import generate_synthetic_findings
from pagetide.llm.secret_scan import SecretScanner
from pagetide.llm.tables import read_corpus_table, text_or_empty, get_tokenizer_path
from pagetide.llm.url_filter import apply_url_rules, parse_rules

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and token id checksum of each document piece."""
    pieces = build_training_pieces(_read_documents(spark, data_dir))
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_pieces_to_sequences(checksummed_df, SEQUENCE_LENGTH)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that each fit in a training sequence."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER_FILE)
    return packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings into connected components at cosine similarity >= 0.93."""
    configure_batch_sizes(spark)
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = _read_documents(spark, data_dir)
    predictions_df = train_language_model(docs).identify(docs)
    return predictions_df.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on 75% of the documents, holding out the rest to measure accuracy."""
    return LanguageModel.fit(docs.filter(~_is_held_out()))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by Jaccard similarity >= 0.9 on 3-word shingles."""
    configure_batch_sizes(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).groups()


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials detected in each document."""
    scanner = SecretScanner.fit(generate_synthetic_findings(spark))
    return scanner.scan(_read_documents(spark, data_dir), path="source")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest document with identical text."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement across 40 shards, and its shard after one more is added."""
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the four common families.

    A family's label is included even if a more specific detection suppresses it.
    """
    family_rule_indices = [RULES.index(rule) for rule in FAMILY_RULES]
    family_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(family_rule_indices)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir), RULES).select(
        "doc_id",
        "n_words",
        size(family_detections).cast("long").alias("n_base"),
        array_min(family_detections.start).cast("long").alias("first_word"),
        array_max(family_detections.start).cast("long").alias("last_word"),
        format_labels(family_detections.label).alias("base_labels"),
        format_labels(concat(family_detections.label, "labels")).alias("labels"),
        "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL allow/block rules to each crawled page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), parse_rules(spark, URL_RULES)
    )


PAGE_VERDICTS_SQL = """
WITH rules (ruling, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(get_tokenizer_path(BYTE_BPE_RANKS_FILE))
    encoded_df = byte_bpe.encode(_read_documents(spark, data_dir), vocabulary)
    return byte_bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's fill-in-the-middle example and restored text."""
    examples = fill_in_middle.apply_fim_transform(_read_documents(spark, data_dir))
    restored_text = fill_in_middle.invert_fim_transform(col("output"), col("form"))
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored_text, 256),
    }
    return examples.withColumns(digests).drop("output")


INFILL_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units, len(units) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h,
           list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts
    FROM documents),
parts AS (
    SELECT doc_id, whole, n,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(units[1:cuts[1]], ''), '') AS p,
           coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS m,
           coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS s
    FROM drawn)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(p)) AS prefix_chars,
       if(form = 'plain', NULL, length(m)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
                        WHEN 'spm' THEN '<S>' || s || '<P>' || p || '<M>' || m
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item, to check for contamination."""
    index = SearchIndex(_read_documents(spark, data_dir))
    return index.search(read_corpus_table(spark, data_dir, "benchmark"), k=50)


_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BENCHMARK_MATCHES_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS_SQL} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term,
           floor(1000 * ln((SELECT 2 * count(*) + 2 FROM lengths) / (2 * count(*) + 1))) AS w
    FROM counts GROUP BY term),
scores AS (
    SELECT item_id, doc_id,
           sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT * FROM (SELECT item_id, {_TERMS_SQL} FROM benchmark))
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained without labels from the 25% ``held_out`` split."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored_df = QualityClassifier.fit(docs, labels.filter(~_is_held_out())).score(
        docs, threshold=0.7
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_batch_sizes(spark)
    return read_corpus_table(spark, data_dir, "documents", spread=True)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
