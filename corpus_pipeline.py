"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns, including any extra ones, and all accept an empty
DataFrame. No stage truncates a text, regardless of its length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pagetide.llm import packing
from pagetide.llm.batches import configure_batch_sizes
from pagetide.llm.exact_dedup import drop_exact_duplicates
from pagetide.llm.jaccard_join import JaccardJoin
from pagetide.llm.language_id import LanguageModel
from pagetide.llm.queries import SEQUENCE_LENGTH, build_training_pieces
from pagetide.llm.secret_examples import generate_synthetic_findings
from pagetide.llm.secret_scan import SecretScanner
from pagetide.llm.tables import read_corpus_table
from pagetide.runtime.folders import Folder
from pagetide.runtime.scratch import create_scratch_folder, scratch_scope
from pagetide.runtime.session import build_session

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language in the labelled documents.

    A document does not need a label or id to be kept, and duplicate rows are kept or dropped
    together. If there are no labels to train on, every text containing a letter is kept.
    """
    configure_batch_sizes(spark)
    return LanguageModel.fit(docs).keep(docs, MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows with
    no words or no id are not clustered and are always kept.
    """
    configure_batch_sizes(spark)
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute ``n_chars`` for the redacted rows.

    No rows are dropped, and rows with no secrets or a null text are unchanged. The nullable
    ``source`` column is passed to the scanner as the text's path.
    """
    configure_batch_sizes(spark)
    return SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, path="source", length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence, with its token ``ids`` and source documents.

    Only texts longer than a sequence are split. A null or empty text becomes a single end token.
    """
    configure_batch_sizes(spark)
    return packing.pack_sequences(build_training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet for the next stage to read.

    Outputs go to scratch space by default. With ``out_dir``, they are written there instead, and
    a rerun resumes after the last completed stage.
    """
    output_folder = Folder(spark, out_dir) if out_dir else create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:

        def write_stage(staging_folder: Folder, stage=stage, docs=docs) -> None:
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_folder.path)

        output_folder.publish(name, write_stage)
        docs = spark.read.parquet((output_folder / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.out)


if __name__ == "__main__":
    main()
