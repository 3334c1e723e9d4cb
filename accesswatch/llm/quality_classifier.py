"""A quality classifier: a factorisation machine (Rendle, 2010) over hashed words, structure and metadata.

Each feature has a weight and a latent factor vector, and a pairwise interaction is the dot product of two vectors.
The sum over all pairs is (squared sum - sum of squares) / 2, so scoring is linear in the text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from accesswatch.llm.boosting import sigmoid
from accesswatch.llm.texts import (
    NON_SPACE,
    TextBlock,
    TokenizedBlock,
    build_byte_class,
    owners,
    map_text_blocks,
    segment_sums,
)

HASHED_FEATURES = 2**16

_PROSE_MARKS = ".,;:'\"()-"
_MARKUP = "".join(char for char in punctuation if char not in f"{_PROSE_MARKS}!?")
_BYTE_SHARES = [
    build_byte_class(chars.encode())
    for chars in (ascii_uppercase, digits, _PROSE_MARKS, "!?", _MARKUP, "\n")
]
_STRUCTURE_FEATURES = len(_BYTE_SHARES) + 6
_STRUCTURE_SCALE = 4.0
_FEATURES_SCHEMA = "ids array<int>, values array<float>"

_BATCH_ROWS = 32
_LEARNING_RATE = 0.1
_INIT_SCALE = 0.02
_HASHED_PENALTY = 0.02
_STRUCTURE_PENALTY = 0.0002


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model. ``parameters`` has one row per feature: its linear weight followed by its latent factors."""

    bias: float
    parameters: np.ndarray

    def margins(
        self, ids: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute the log-odds of sparse rows in CSR format, where row i starts at ``offsets[i]``."""
        terms = self.parameters[ids] * values[:, None]
        sums = segment_sums(terms, offsets)
        squares = segment_sums(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), offsets
        )
        return (
            self.bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        )


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 10_000,
    rank: int = 4,
    steps: int = 1000,
) -> FactorisationMachine:
    """Fit a model on ``labels_df (doc_id, quality)``, where 1 is good and 0 is bad, with categorical ``metadata``.

    Training uses the ``max_examples`` labelled documents with the lowest id hashes, so it is deterministic. Null ids
    and null labels are dropped, and multiple labels for one id are averaged. With no training examples there is no
    evidence of low quality, so the model scores every text 1.
    """
    sample_key = xxhash64("doc_id")
    mean_labels_df = (
        labels_df.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_df = (
        mean_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    train_df = docs_df.select(
        "doc_id", "text", _metadata_ids(metadata).alias("metadata")
    ).join(broadcast(sample_df), "doc_id")
    # Deduplicate by id so that the training set stays within max_examples.
    train_df = train_df.groupBy("doc_id", "label").agg(
        F.min(struct("text", "metadata")).alias("row")
    )
    features = map_text_blocks(
        _FEATURES_SCHEMA, _feature_lists, col("row.text"), col("row.metadata")
    )
    examples_df = train_df.select(
        sample_key.alias("draw"), "label", features.alias("of")
    ).select("draw", "label", "of.*")
    return _train(examples_df.toArrow().sort_by("draw"), rank, steps)


def quality_score(
    model: FactorisationMachine, text: Column, metadata: Sequence[Column] = ()
) -> Column:
    """Return the probability that a text is high quality. ``metadata`` must match the columns used in training.

    The score depends on no other columns or rows. Null text is scored as empty, null metadata is a separate
    category, and long texts are never truncated.
    """

    def score_block(texts: TextBlock, metadata_ids: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": sigmoid(model.margins(*_extract_features(texts, metadata_ids)))
        }

    return map_text_blocks("score double", score_block, text, _metadata_ids(metadata))[
        "score"
    ]


def _metadata_ids(metadata: Sequence[Column]) -> Column:
    hashes = (
        xxhash64(lit(index), column.cast("string"))
        for index, column in enumerate(metadata)
    )
    return array(*(pmod(value, lit(HASHED_FEATURES)) for value in hashes)).cast(
        "array<long>"
    )


def _extract_features(
    texts: TextBlock, metadata_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build CSR feature rows. Word features are square roots of relative term frequencies, so have unit L2 norm."""
    words = TokenizedBlock(texts)
    word_buckets = (words.hashes % np.uint64(HASHED_FEATURES)).view(np.int64)
    flat_indices, counts = np.unique(
        words.owner * HASHED_FEATURES + word_buckets, return_counts=True
    )
    word_rows, word_ids = np.divmod(flat_indices, HASHED_FEATURES)
    term_freqs = counts / words.counts[word_rows]
    structure = _structure_features(texts, words, word_rows, term_freqs)
    structure_rows, structure_ids = np.indices(structure.shape).reshape(2, -1)
    flat_metadata_ids = metadata_ids.flatten().to_numpy()
    rows = np.concatenate(
        [word_rows, structure_rows, owners(metadata_ids.offsets.to_numpy())]
    )
    ids = np.concatenate([word_ids, HASHED_FEATURES + structure_ids, flat_metadata_ids])
    values = np.concatenate(
        [
            np.sqrt(term_freqs),
            _STRUCTURE_SCALE * structure.ravel(),
            np.ones(len(flat_metadata_ids)),
        ]
    )
    order = np.argsort(rows, kind="stable")
    return (
        ids[order],
        values[order].astype(np.float32),
        np.searchsorted(rows[order], np.arange(len(texts) + 1)),
    )


def _structure_features(
    texts: TextBlock,
    words: TokenizedBlock,
    word_rows: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Compute byte class ratios, text length, word length and four repetition metrics, scaled to roughly [0, 1]."""
    n_texts = len(texts)
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_words = np.maximum(words.counts, 1)
    bigram_starts = words.gram_starts(2)
    adjacent_repeats = bigram_starts[
        words.codes[bigram_starts] == words.codes[bigram_starts + 1]
    ]
    trigram_starts = words.gram_starts(3)
    trigram_keys = np.sort(
        words.owner[trigram_starts] << 40
        | (words.gram_hashes(3)[trigram_starts] >> np.uint64(24)).view(np.int64)
    )
    repeated_trigram_rows = (
        trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40
    )
    return np.column_stack(
        [
            *(
                np.sqrt(texts.count(byte_class) / n_bytes)
                for byte_class in _BYTE_SHARES
            ),
            1 / np.sqrt(n_words),
            np.tanh(texts.count(NON_SPACE) / n_words / 30),
            (words.counts - np.bincount(word_rows, minlength=n_texts))
            / n_words
            / np.log(n_words + 2),
            np.bincount(
                word_rows,
                term_freqs * (term_freqs - 1 / n_words[word_rows]),
                minlength=n_texts,
            ),
            np.bincount(words.owner[adjacent_repeats], minlength=n_texts) / n_words,
            np.bincount(repeated_trigram_rows, minlength=n_texts) / n_words,
        ]
    )


def _feature_lists(texts: TextBlock, metadata_ids: pa.Array) -> dict[str, list]:
    ids, values, offsets = _extract_features(texts, metadata_ids)
    return {
        "ids": np.split(ids.astype(np.int32), offsets[1:-1]),
        "values": np.split(values, offsets[1:-1]),
    }


def _train(examples: pa.Table, rank: int, steps: int) -> FactorisationMachine:
    """Minimise the logistic loss with mini-batch AdaGrad, using a dense matrix of each batch's active features."""
    shape = (HASHED_FEATURES + _STRUCTURE_FEATURES, 1 + rank)
    if not len(examples):
        return FactorisationMachine(np.inf, np.zeros(shape, np.float32))
    parameters = (
        np.random.default_rng(0).normal(0, _INIT_SCALE, shape).astype(np.float32)
    )
    penalty = np.where(
        np.arange(shape[0]) < HASHED_FEATURES, _HASHED_PENALTY, _STRUCTURE_PENALTY
    ).astype(np.float32)
    grad_sq_sum = np.full(shape, 1e-2, np.float32)
    bias = 0.0
    bias_grad_sq_sum = 1e-2
    batches = [
        _build_batch(examples.slice(start, _BATCH_ROWS))
        for start in range(0, len(examples), _BATCH_ROWS)
    ]
    for step in range(steps):
        active_ids, flat_indices, values, labels = batches[step % len(batches)]
        inputs = np.zeros((len(labels), len(active_ids)), np.float32)
        np.add.at(inputs.ravel(), flat_indices, values)
        active_params = parameters[active_ids]
        squared_inputs = np.square(inputs)
        sums = inputs @ active_params
        pairwise = np.square(sums[:, 1:]).sum(axis=1) - squared_inputs @ np.square(
            active_params[:, 1:]
        ).sum(axis=1)
        errors = (sigmoid(bias + sums[:, 0] + pairwise / 2) - labels) / _BATCH_ROWS
        sums[:, 0] = 1
        gradient = (
            inputs.T @ (errors[:, None] * sums)
            + penalty[active_ids, None] * active_params
        )
        gradient[:, 1:] -= (errors @ squared_inputs)[:, None] * active_params[:, 1:]
        grad_sq_sum[active_ids] += np.square(gradient)
        parameters[active_ids] = active_params - _LEARNING_RATE * gradient / np.sqrt(
            grad_sq_sum[active_ids]
        )
        bias_gradient = float(errors.sum())
        bias_grad_sq_sum += bias_gradient**2
        bias -= _LEARNING_RATE * bias_gradient / bias_grad_sq_sum**0.5
    return FactorisationMachine(bias, parameters)


def _build_batch(examples: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the active feature ids, each value's flat index in the dense batch matrix, the values and the labels."""
    ids, values = (examples[name].combine_chunks() for name in ("ids", "values"))
    active_ids, columns = np.unique(ids.flatten().to_numpy(), return_inverse=True)
    flat_indices = (owners(ids.offsets.to_numpy()) * len(active_ids) + columns).astype(
        np.int32
    )
    return (
        active_ids,
        flat_indices,
        values.flatten().to_numpy(),
        examples["label"].to_numpy().astype(np.float32),
    )
