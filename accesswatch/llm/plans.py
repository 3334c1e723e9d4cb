"""Predefined pipelines over a data directory. Each takes ``(spark, data_dir)`` and returns one row per document.

The directory holds ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)`` and
``benchmark (item_id, text)`` as Parquet. Texts and long lists are reported as SHA-256 digests, so that two runs are
cheap to compare; the underlying operators return the full values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    floor,
    log2,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from accesswatch.llm import pii_candidates, secret_scan
from accesswatch.llm.decontamination import find_contamination
from accesswatch.llm.language_id import fit_language_model, identify_languages
from accesswatch.llm.mixing import mix_sources, plain_text_score, word_count
from accesswatch.llm.pii import fit_pii_model, pii_spans
from accesswatch.llm.pii_examples import generate_synthetic_examples
from accesswatch.llm.quality_classifier import fit_quality_model, quality_score
from accesswatch.llm.quality_rules import apply_quality_rules, fit_log_ratios
from accesswatch.llm.repeats import remove_repeats
from accesswatch.llm.simhash import near_duplicate_groups
from accesswatch.sources.tables import table_path
from accesswatch.storage.scratch import materialize

GOOD_QUALITY = 0.7
PASSAGE_WORDS = 51
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def learned_quality(docs_df: DataFrame, labels_df: DataFrame) -> Column:
    """Fit a classifier on 75% of the labels, with log2-bucketed ``n_chars`` as metadata, and return its score."""
    metadata = [floor(log2(col("n_chars").cast("double")))]
    model = fit_quality_model(docs_df, labels_df.filter(~_quality_holdout()), metadata)
    return quality_score(model, col("text"), metadata)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out of training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    score = learned_quality(docs_df, read_corpus_table(spark, data_dir, "labels"))
    scored_df = docs_df.select(
        "doc_id", _quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= GOOD_QUALITY).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of those flagged ``certain``."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs_df.select(
        "doc_id",
        pii_spans(fit_pii_model(generate_synthetic_examples(spark)), col("text")).alias(
            "spans"
        ),
    )
    return _span_report(
        spans_df, F.filter("spans", lambda span: span["certain"]), pii_candidates.KINDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus, flagging held-out rows."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, with a digest of the remainder.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, even those too short to be removed.
    """
    deduplicated_df = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), words=PASSAGE_WORDS
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest, "n_repeated_words"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and quality rule results, using documents labelled good as the trusted set."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_df = read_corpus_table(spark, data_dir, "labels").filter(
        col("quality") == 1
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results_df = apply_quality_rules(docs_df, fit_log_ratios(docs_df, trusted_df))
    return results_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling 5, 2, 1 and at most three epochs."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    text = col("text")
    sizes_df = docs_df.select(
        "doc_id",
        "source",
        word_count(text).alias("size"),
        plain_text_score(text).alias("quality"),
    )
    mixed_df = mix_sources(
        materialize(sizes_df, "sizes"), SOURCE_WEIGHTS, col("size"), col("quality")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all credential spans in each document, with counts and a digest of the pattern matches."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs_df.select(
        "doc_id", secret_scan.secret_spans(col("text")).alias("spans")
    )
    matches = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.PATTERN_KINDS)
    )
    return _span_report(spans_df, matches, secret_scan.PATTERN_KINDS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(array_sort(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _quality_holdout() -> Column:
    return _in_fold(2, 4)


def _span_report(
    spans_df: DataFrame, matches: Column, kinds: Sequence[str]
) -> DataFrame:
    """Summarise the ``spans`` column, where ``matches`` is the subset found by fixed patterns."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(serialize_spans(matches), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_matches, kinds),
        digest,
        serialize_spans(col("spans")).alias("spans"),
    )
