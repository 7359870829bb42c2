"""Secret detection and redaction using a permissive regex and a random forest classifier.

The classifier is trained on labelled findings. Its features include a candidate's length,
character class transitions, dictionary word coverage, source path and context keywords.

Extraction, scoring and redaction all happen per row, so texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    exists,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from pagetide.llm.inline_forest import InlineForest
from pagetide.llm.secret_candidates import COMMON_WORDS, features, find_candidates
from pagetide.runtime.scratch import Snapshot

REDACTION_MASK = "[REDACTED]"


@dataclass(frozen=True)
class SecretScanner:
    """Classifies a candidate as a secret when its random forest score is at least ``min_score``."""

    forest: InlineForest
    dictionary: Sequence[str]
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = COMMON_WORDS,
        max_findings: int = 100_000,
        num_trees: int = 40,
        max_depth: int = 10,
    ) -> "SecretScanner":
        """Train on findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        Samples up to ``max_findings`` labelled rows by hash. Both classes must be present.
        """
        sample_key = xxhash64("value", "before", "after", "path", "is_secret")
        sample_df = (
            findings.filter(col("is_secret").isNotNull())
            .orderBy(sample_key)
            .limit(max_findings)
        )
        training_df = sample_df.select(
            array_to_vector(_build_row_features(dictionary)).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
        with Snapshot(training_df, share=avg("label")) as snapshot:
            if not 0 < (snapshot.metrics["share"] or 0) < 1:
                raise ValueError(
                    "the findings must include both secrets and false positives"
                )
            classifier = RandomForestClassifier(
                numTrees=num_trees, maxDepth=max_depth, seed=0
            )
            model = classifier.fit(snapshot.rows)
        return cls(InlineForest.of(findings.sparkSession, model), dictionary)

    def scored(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1 to findings in the format used by :meth:`fit`.

        Null fields are treated as empty strings. All rows, including duplicates, and all columns
        are preserved, except that an existing ``score`` column is overwritten.
        """
        return findings.withColumn(
            "score", self.forest.probability(_build_row_features(self.dictionary))
        )

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return ``doc_id``, ``n_candidates``, ``n_secrets`` and ``secrets`` for each row.

        Secrets are listed in text order with their ``start`` and ``end`` character offsets and
        ``score``; their values are never included. ``path`` names the source path column, in
        which nulls are treated as empty strings. Texts are scanned in full, and null or empty
        texts have no candidates. Duplicate rows and null IDs are scanned normally. Other columns
        are dropped, and empty input produces empty output.
        """

        def score_span(candidate: Column) -> Column:
            span = (candidate[name].alias(name) for name in ("start", "end"))
            return struct(*span, self._score(candidate, path).alias("score"))

        spans = transform(find_candidates(col("text")), score_span)
        scored_df = docs.select("doc_id", spans.alias("spans"))
        secrets = F.filter("spans", lambda span: span.score >= self.min_score)
        return scored_df.select(
            "doc_id",
            size("spans").cast("long").alias("n_candidates"),
            size(secrets).cast("long").alias("n_secrets"),
            secrets.alias("secrets"),
        )

    def redact(
        self,
        docs: DataFrame,
        path: str | None = None,
        length: str | None = None,
        mask: str = REDACTION_MASK,
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

        ``length`` names a column to update with the redacted text's length. Rows without secrets,
        including those with null text, are unchanged. Runtime is linear in text length regardless
        of the number of secrets. Duplicate rows are preserved, no column names are reserved, and
        empty input produces empty output.
        """

        def nullify_secret(candidate: Column) -> Column:
            is_secret = self._score(candidate, path) >= self.min_score
            return candidate.withField("value", when(~is_secret, candidate.value))

        def render_segment(segment: Column) -> Column:
            return concat(segment.gap, coalesce(segment.value, lit(mask)), segment.rest)

        segments = transform(
            find_candidates(col("text"), with_gaps=True), nullify_secret
        )
        segmented_df = docs.select(struct("*").alias("row"), segments.alias("parts"))
        redacted_text = array_join(transform("parts", render_segment), "")
        redacted_row = col("row").withField("text", redacted_text)
        if length:
            redacted_row = redacted_row.withField(
                length, F.length(redacted_text).cast(docs.schema[length].dataType)
            )
        has_secret = exists("parts", lambda segment: segment.value.isNull())
        return segmented_df.select(
            inline(array(when(has_secret, redacted_row).otherwise(col("row"))))
        )

    def _score(self, candidate: Column, path: str | None) -> Column:
        source_path = col(path).cast("string") if path else lit("")
        return self.forest.probability(
            _build_feature_array(candidate, source_path, self.dictionary)
        )


def _build_feature_array(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    return array(*features(candidate, path, dictionary).values())


def _build_row_features(dictionary: Sequence[str]) -> Column:
    return _build_feature_array(
        struct("value", "before", "after"), col("path"), dictionary
    )
