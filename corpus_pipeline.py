"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the
last return the columns of `documents`. Each stage handles nulls, ties, duplicate rows, empty tables
and extra columns as its underlying operator does; extra columns pass through the first four.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from cartwheel.llm.exact_dedup import drop_exact_duplicates
from cartwheel.llm.jaccard_join import drop_near_duplicates
from cartwheel.llm.language_id import fit_language_model, filter_by_language_score
from cartwheel.llm.mixing import apply_mix, mix_sources
from cartwheel.llm.queries import TRAINING_MIX, pack_documents, read_corpus
from cartwheel.scratch import ScratchFolder, scratch_scope
from cartwheel.session import open_session

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled text and drop documents unlikely to be in its languages.

    If there is no labelled text to train on, all documents are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return filter_by_language_score(
        docs.filter(isnotnull("doc_id")), model, MIN_LANGUAGE_SCORE
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to match the training mix, returning zero, one or two copies of each document."""
    return apply_mix(docs, mix_sources(docs, **TRAINING_MIX))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each chunk and its IDs into a sequence. A document sampled twice is packed twice."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, passing data between them as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = ScratchFolder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a dataset folder, and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    with scratch_scope():
        run(open_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
