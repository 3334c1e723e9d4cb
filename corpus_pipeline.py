"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact secrets and mix.

A stage takes ``(spark, docs, sf_dir)``, where the folder ``sf_dir`` holds ``documents``, ``labels`` and ``benchmark``.
Every stage processes the full text, treats null text as empty, accepts nulls in all other columns, passes extra
columns through, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from accesswatch.llm.decontamination import drop_contaminated
from accesswatch.llm.mixing import (
    mix_sources,
    plain_text_score,
    repeat_copies,
    word_count,
)
from accesswatch.llm.plans import (
    GOOD_QUALITY,
    SOURCE_WEIGHTS,
    learned_quality,
    read_corpus_table,
)
from accesswatch.llm.secret_scan import redact_secrets
from accesswatch.llm.simhash import drop_near_duplicates
from accesswatch.storage.files import Location
from accesswatch.storage.scratch import create_scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(learned_quality(training_docs, labels) >= GOOD_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest ID per group (nulls last)."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, duplicates included, that contain a word 10-gram of a benchmark item or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with ``[SECRET]`` and recompute ``n_chars`` where the text changed. No rows are dropped."""
    redacted = redact_secrets(col("text"))
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning one row per copy. Duplicate rows are sampled equally often.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``epoch``, overwriting existing columns with those names.
    """
    text = col("text")
    return repeat_copies(
        mix_sources(docs, SOURCE_WEIGHTS, word_count(text), plain_text_score(text))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is materialized in shared scratch space and read back, then deleted once the next is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    scratch_dir = Location(spark, create_scratch_folder(spark, "pipeline"))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_dir = scratch_dir.new_child(f"{name}-")
        result.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="new folder for the mix")
    args = parser.parse_args(argv)
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.data_dir
    ).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
