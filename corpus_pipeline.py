"""Convert raw documents to packed training sequences using the `casewire.llm` operators.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data folder that also
contains the labels. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from casewire.llm import plans
from casewire.llm.corpus import read_documents, read_labels
from casewire.llm.packing import assemble_sequences, pack_documents
from casewire.llm.pii import pseudonymize
from casewire.llm.quality import drop_low_quality
from casewire.llm.simhash import drop_near_duplicates
from casewire.llm.toxicity import drop_toxic
from casewire.session import build_session
from casewire.workspace.folders import TemporaryFolder
from casewire.workspace.scratch import new_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic clauses, using a lexicon trained on the labels."""
    return drop_toxic(docs, plans.train_toxicity_lexicon(spark, docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or the certified thresholds for their language."""
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (SimHash Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII using the key configured for the session."""
    return pseudonymize(docs, plans.get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence."""
    return pack_documents(
        docs, plans.load_training_tokenizer(spark), plans.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents, writing each result as Parquet and reading it back.

    Each stage's output is stored in scratch space and deleted as soon as the next stage completes.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, new_scratch_folder(spark, name))
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(stage_dir.uri)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(result.schema).parquet(stage_dir.uri)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
