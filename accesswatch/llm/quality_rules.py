"""Quality rules based on heuristic text metrics and on similarity to trusted text relative to the raw corpus.

Similarity is the log-likelihood ratio of two multinomials over hashed n-grams, as in Xie et al., "Data Selection
for Language Models via Importance Resampling" (2023), here normalised by n-gram count and compared to a threshold.
"""

from collections.abc import Iterator
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from accesswatch.llm.rows import filter_by_keys, with_fields
from accesswatch.llm.texts import (
    NON_SPACE,
    TextBlock,
    TokenizedBlock,
    iter_block_slices,
    build_byte_class,
    map_text_blocks,
    segment_sums,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_REPEAT_WINDOW = 8
_SYMBOLS = build_byte_class(b"#*$%&|<>")
_PUNCTUATION = build_byte_class(punctuation.encode())
_STARTS_WORD_CHARACTER = build_byte_class(
    bytes(byte for byte in range(256) if NON_SPACE[byte] and byte >> 6 != 0b10)
)
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def fit_log_ratios(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 2**18,
    smoothing: float = 6.0,
) -> np.ndarray:
    """Compute each n-gram bucket's log probability ratio between the trusted documents and the full corpus.

    ``trusted_df`` selects the target documents by ``doc_id``; null and unknown ids are ignored. Every row is counted
    in full. Each bucket gets ``smoothing`` pseudocounts in the target and a proportional amount in the corpus, so that
    rare n-grams score about 0. If the trusted set has no words, all ratios are 0.
    """
    doc_id = col("doc_id").cast("long")
    trusted_docs_df = filter_by_keys(
        docs_df, trusted_df.select(doc_id.alias("key")).distinct(), "semi", doc_id
    )

    def count_by_bucket(df: DataFrame, bucket_offset: int) -> DataFrame:
        texts = df.select(col("text").cast("string"))
        counts_df = texts.mapInArrow(
            partial(_count_ngrams, buckets), "bucket long, count long"
        )
        return counts_df.select((bucket_offset + col("bucket")).alias("cell"), "count")

    totals = (
        count_by_bucket(docs_df, 0)
        .union(count_by_bucket(trusted_docs_df, buckets))
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    raw_counts, target_counts = np.bincount(*totals.columns, 2 * buckets).reshape(2, -1)
    return np.log(
        (target_counts + smoothing)
        / (raw_counts * (target_counts.sum() / max(1, raw_counts.sum())) + smoothing)
    )


def apply_quality_rules(
    docs_df: DataFrame, log_ratios: np.ndarray, threshold: float = -0.5
) -> DataFrame:
    """Add quality metrics and flags to each row, replacing any columns with the same names:

    - ``n_words`` (tokens split on ASCII whitespace), ``word_chars`` (code points in them) and ``n_symbols``;
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the number of words covered by an 8-word window that repeats within the text;
    - ``log_ratio``, the mean over the text's n-grams, in nats, or 0 if it has none;
    - ``base_failed``, true if the text has fewer than 20 words or over 30% repeated words;
    - ``kept``, true if ``base_failed`` is false and ``log_ratio`` is at least ``threshold``.

    Results depend only on the text, so duplicate rows get equal results. Text is never truncated, and null text is
    treated as empty and therefore fails.
    """
    metrics_df = with_fields(
        docs_df,
        map_text_blocks(
            _METRICS_SCHEMA, partial(_compute_metrics, log_ratios), col("text")
        ),
    )
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= threshold)}
    )


def _ngrams(
    texts: TextBlock, words: TokenizedBlock, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram, bigram and punctuation run.

    Punctuation is also hashed separately because words with attached markup are too rare to be informative, while
    the markup itself is frequent.
    """
    bigram_starts = words.gram_starts(2)
    punct_tokens = TokenizedBlock(texts, _PUNCTUATION)
    hashes = np.concatenate(
        [words.hashes, words.gram_hashes(2)[bigram_starts], punct_tokens.hashes]
    )
    return np.concatenate(
        [words.owner, words.owner[bigram_starts], punct_tokens.owner]
    ), (hashes % np.uint64(buckets)).view(np.int64)


def _count_ngrams(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            texts = TextBlock(batch["text"][block])
            np.add.at(counts, _ngrams(texts, TokenizedBlock(texts), buckets)[1], 1)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def _compute_metrics(log_ratios: np.ndarray, texts: TextBlock) -> dict:
    words = TokenizedBlock(texts)
    text_indices, bucket_ids = _ngrams(texts, words, len(log_ratios))
    n_ngrams = np.bincount(text_indices, minlength=len(texts))
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts.each
    )
    return {
        "n_words": words.counts,
        "word_chars": texts.count(_STARTS_WORD_CHARACTER),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
        "log_ratio": np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
        / np.maximum(1, n_ngrams),
    }


def _in_repeated_window(words: TokenizedBlock) -> np.ndarray:
    """Flag words covered by a window that repeats within its text. Prefix doubling gives collision-free window ids."""

    def encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (
            pa.array(first << 32 | second)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    window_ids = encode_pairs(words.owner, words.codes)
    width = 1
    while width < _REPEAT_WINDOW:
        window_ids = encode_pairs(window_ids[:-width], window_ids[width:])
        width = 2 * width
    starts = words.gram_starts(_REPEAT_WINDOW)
    starts = starts[np.bincount(window_ids[starts])[window_ids[starts]] > 1]
    covered = np.zeros(len(words.codes), np.bool_)
    for offset in range(_REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
