"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, after an escape from each longer one. The predicted language is the one that encodes the text in the
fewest bits. Counts are frozen during encoding, so a text's code length is a sum over its byte n-grams.

Contexts are never pruned. Common contexts are sent to every task. Those that don't fit are stored in a table of code
length deltas relative to their shorter contexts, which is joined with the few n-grams that need them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    map_from_entries,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from accesswatch.llm.rows import filter_by_keys, row_key
from accesswatch.llm.texts import (
    GOLDEN_RATIO_64,
    TextBlock,
    iter_block_slices,
    map_text_blocks,
    segment_sums,
)
from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 6

_EMPTY_CONTEXT = 1
_BANDS_PER_OCTAVE = 8
_CACHE_BITS = 21


class ContextTree:
    """Context counts for one language. Each key packs a leading 1 bit, the context bytes and the next byte.

    Bytes observed in a context are excluded from the shorter contexts it escapes to, so the probabilities of all
    256 bytes sum to exactly 1 in any context.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.counts = keys, counts
        self.contexts, context_starts, self.escapes = np.unique(
            keys >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, context_starts) + self.escapes
        parent_counts = np.zeros_like(counts)
        for order in range(1, MAX_ORDER + 1):
            matches_order = keys >> 8 * (order + 1) == 1
            parent_counts[matches_order] = counts[
                np.searchsorted(keys, _context_key(keys[matches_order], order - 1))
            ]
        self.excluded = np.add.reduceat(parent_counts, context_starts)
        self.unseen_bytes = max(1, 256 - self.escapes[0])

    def code_lengths(self, grams: np.ndarray, max_order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        is_pending = np.ones(len(grams), np.bool_)
        for order in range(max_order, -1, -1):
            rows = np.flatnonzero(is_pending)
            keys = _context_key(grams[rows], order)
            nodes, context_found = _look_up(self.contexts, keys >> 8)
            rows = rows[context_found]
            nodes = nodes[context_found]
            entries, key_found = _look_up(self.keys, keys[context_found])
            weights = np.where(key_found, self.counts[entries], self.escapes[nodes])
            bits[rows] += np.log2((self.totals[nodes] - excluded[rows]) / weights)
            excluded[rows], is_pending[rows] = self.excluded[nodes], ~key_found
        return bits + is_pending * np.log2(self.unseen_bytes)


class Coder:
    """Computes code lengths in all languages. Frequent n-grams are cached, so few bytes require a tree traversal."""

    def __init__(self, trees: list[ContextTree], order: int):
        self.trees, self.order = trees, order
        keys, counts = np.hstack(
            [np.empty((2, 0), np.int64), *([tree.keys, tree.counts] for tree in trees)]
        )
        marker = 256 ** (order + 1)
        grams, gram_indices = np.unique(
            keys[keys >= marker] - marker, return_inverse=True
        )
        most_frequent = np.argsort(-np.bincount(gram_indices, counts[keys >= marker]))[
            : 2**_CACHE_BITS // max(1, len(trees))
        ]
        # Empty slots point to a sentinel at index 0 that never matches an n-gram.
        self.grams = np.append(-1, grams[most_frequent])
        self.slots = np.zeros(2**_CACHE_BITS, np.int32)
        occupied_slots, entries = np.unique(_cache_slot(self.grams), return_index=True)
        self.slots[occupied_slots] = entries
        sorted_grams, inverse = np.unique(self.grams, return_inverse=True)
        self.prices = [
            tree.code_lengths(sorted_grams, order)[inverse] for tree in trees
        ]

    def code(self, common_contexts: np.ndarray | None, texts: TextBlock) -> dict:
        """Return each text's code ``lengths`` per tree and its join ``terms`` for contexts not in ``common_contexts``."""
        grams = _grams(texts, self.order)
        entries = self.slots.take(_cache_slot(grams)).astype(np.int64)
        cache_misses = np.flatnonzero(self.grams.take(entries) != grams)
        uncached, inverse = np.unique(grams[cache_misses], return_inverse=True)
        lengths = np.zeros((len(texts), len(self.trees)))
        for lang_index, (tree, cached_bits) in enumerate(zip(self.trees, self.prices)):
            bits = cached_bits.take(entries)
            bits[cache_misses] = tree.code_lengths(uncached, self.order)[inverse]
            lengths[:, lang_index] = segment_sums(bits, texts.offsets)
        offsets = np.searchsorted(cache_misses, texts.offsets)
        terms = (
            [[]] * len(texts)
            if common_contexts is None
            else _rare_terms(uncached, inverse, offsets, self.order, common_contexts)
        )
        return {"lengths": lengths.tolist(), "terms": terms}


@dataclass(frozen=True)
class LanguageModel:
    """A tree of common contexts per language, in code point order, and an optional table of ``rare`` context deltas."""

    order: int
    trees: dict[str, ContextTree]
    rare: DataFrame | None


def fit_language_model(
    docs: DataFrame, order: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Count contexts of up to ``order`` bytes in the full ``text`` of every row with a ``lang``, including duplicates.

    The in-memory trees hold at most ``max_entries`` branches, excluding those of the root contexts. This limit only
    controls how much of the model is joined rather than sent to every task; it doesn't affect code lengths.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_grams, order), "lang string, gram long, count long"
    )
    gram_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    markers = (256 ** (context_order + 1) for context_order in range(order + 1))
    keys = gram_counts.withColumn(
        "key", explode(array(*(col("gram") % marker + marker for marker in markers)))
    )
    branches = materialize(
        keys.groupBy("lang", "key").agg(F.sum("count").alias("count")), "branches"
    )
    common, rare = (
        (branches, None)
        if branches.count() <= max_entries
        else _split_rare_contexts(branches, max_entries)
    )
    common_table = common.toArrow().sort_by("key")

    def build_tree(lang: str) -> ContextTree:
        lang_table = common_table.filter(pc.equal(common_table["lang"], lang))
        return ContextTree(lang_table["key"].to_numpy(), lang_table["count"].to_numpy())

    return LanguageModel(
        order,
        {
            lang: build_tree(lang)
            for lang in sorted(common_table["lang"].unique().to_pylist())
        },
        rare,
    )


def code_lengths(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``key``, ``has_letter`` and ``lengths`` (the text's code length in bits for each language)."""
    text = col("text")
    trees = list(model.trees.values())
    common_contexts = (
        None
        if model.rare is None
        else np.unique(np.concatenate([tree.contexts for tree in trees]))
    )
    encode = partial(Coder(trees, model.order).code, common_contexts)
    encoded = map_text_blocks("lengths array<double>, terms array<long>", encode, text)
    has_letter = text.rlike(r"\p{L}").eqNullSafe(True).alias("has_letter")
    scored = docs.select(
        row_key().alias("key"), has_letter, encoded.alias("of")
    ).select("key", "has_letter", "of.*")
    if model.rare is None:
        return scored.drop("terms")

    scored = materialize(scored, "lengths")
    doc_terms = (
        scored.filter(size("terms") > 0)
        .dropDuplicates(["key"])
        .select("key", explode("terms").alias("term"))
    )
    deltas = (
        doc_terms.join(model.rare, "term")
        .groupBy("key", "lang")
        .agg(F.sum("bits").cast("double").alias("bits"))
    )
    deltas_by_doc = deltas.groupBy("key").agg(
        map_from_entries(collect_list(struct("lang", "bits"))).alias("added")
    )
    lengths = zip_with(
        "lengths",
        lit(list(model.trees)),
        lambda bits, lang: bits + coalesce(col("added")[lang], lit(0.0)),
    )
    return null_safe_join(scored, deltas_by_doc, ["key"], "left").select(
        "key", "has_letter", lengths.alias("lengths")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each text's language ``lang_pred``, with its posterior ``score`` (uniform prior) and length in ``bits``.

    Returns these with ``doc_id`` and the row ``key`` for every input row, including duplicates and null ids. The
    prediction depends only on the text, which is never truncated. Ties go to the first language. A text that is null
    or has no letters is labelled ``und`` with score 0 and null bits, as is every text if the model has no languages.
    Empty input produces empty output.
    """
    scored = code_lengths(docs, model).withColumn(
        "bits", when(col("has_letter"), array_min("lengths"))
    )
    bits = col("bits")
    languages = lit(list(model.trees)).cast("array<string>")
    lang = coalesce(
        get(languages, (array_position("lengths", bits) - 1).cast("int")),
        lit(UNDETERMINED),
    )
    normalizer = aggregate(
        "lengths", lit(0.0), lambda acc, length: acc + F.pow(2.0, bits - length)
    )
    score = when(bits.isNotNull(), 1 / normalizer).otherwise(0.0)
    return scored.select(
        "key.doc_id", "key", lang.alias("lang_pred"), score.alias("score"), "bits"
    )


def keep_languages(docs: DataFrame, model: LanguageModel, *languages: str) -> DataFrame:
    """Return the rows that ``identify_languages`` labels as one of ``languages``, with all columns unchanged."""
    rejected = identify_languages(docs, model).filter(
        ~col("lang_pred").isin(*languages)
    )
    return filter_by_keys(
        docs, materialize(rejected.select("key").distinct(), "languages"), "anti"
    )


def _split_rare_contexts(
    branches: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame]:
    """Return the branches of the most frequent contexts and the code length deltas of the rest.

    A context is common in all languages or in none. It is never more frequent than its suffixes, so the common
    contexts form connected trees. Only the branch counts of a few hundred frequency bands are collected to the driver.
    """
    nodes = branches.withColumn("context", shiftright("key", 8))
    band = floor(
        log2(F.sum("count").over(Window.partitionBy("context"))) * _BANDS_PER_OCTAVE
    )
    node_window = Window.partitionBy("context", "lang")
    escapes = count("*").over(node_window)
    nodes = nodes.withColumns(
        {
            "band": band,
            "escapes": escapes,
            "total": F.sum("count").over(node_window) + escapes,
        }
    )
    nodes = materialize(nodes, "contexts")
    is_non_root = col("context") != _EMPTY_CONTEXT
    band_sizes = (
        nodes.filter(is_non_root)
        .groupBy("band")
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    rare_bands = band_sizes["band"].to_numpy()[
        np.cumsum(band_sizes["count"].to_numpy()) > max_entries
    ]
    is_rare = is_non_root & (col("band") <= int(rare_bands.max(initial=-1)))
    return nodes.filter(~is_rare).select(branches.columns), materialize(
        _code_length_deltas(nodes.filter(is_rare), nodes), "terms"
    )


def _code_length_deltas(rare_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(term, lang, bits)`` rows: the change in a byte's code length relative to the next shorter context.

    The term for a negated context adds the escape cost, minus the savings from exclusion, to every byte that follows
    the context. The term for a branch key cancels that cost and replaces the shorter context's probability with the
    branch's. Bits are stored as decimals so that sums don't depend on aggregation order.
    """
    key = col("key")
    markers = (256**order for order in range(MAX_ORDER, 0, -1))
    parent_key = coalesce(
        *(when(key >= 256 * marker, key % marker + marker) for marker in markers)
    )
    parents = nodes.select(
        "lang", key.alias("shorter"), struct("count", "total").alias("parent")
    )
    excluded = F.sum("parent.count").over(Window.partitionBy("context", "lang"))
    escape_bits = log2(
        col("total")
        / col("escapes")
        * ((col("parent.total") - excluded) / col("parent.total"))
    )
    gain = log2(
        col("count") / col("total") * (col("parent.total") / col("parent.count"))
    )
    with_escape = (
        rare_nodes.withColumn("shorter", parent_key)
        .join(parents, ["lang", "shorter"])
        .withColumn("escape", escape_bits)
    )
    context_terms = with_escape.select(
        (-col("context")).alias("term"), "lang", col("escape").alias("bits")
    ).distinct()
    terms = context_terms.union(with_escape.select(key, "lang", -gain - col("escape")))
    return terms.withColumn("bits", col("bits").cast("decimal(15, 12)"))


def _rare_terms(
    grams: np.ndarray,
    inverse: np.ndarray,
    offsets: np.ndarray,
    order: int,
    common_contexts: np.ndarray,
) -> list:
    """Return, per text, the branch and context terms for every occurrence of a rare context in ``grams[inverse]``."""
    keys = np.column_stack(
        [_context_key(grams, context_order) for context_order in range(order + 1)]
    )
    is_rare = ~_look_up(common_contexts, keys >> 8)[1]
    positions = np.flatnonzero(is_rare[:, -1][inverse])
    rows, context_orders = np.nonzero(is_rare[inverse[positions]])
    rare_keys = keys[inverse[positions[rows]], context_orders]
    return np.split(
        np.column_stack([rare_keys, -(rare_keys >> 8)]).ravel(),
        2 * np.searchsorted(positions[rows], offsets[1:-1]),
    )


def _context_key(grams: np.ndarray, order: int) -> np.ndarray:
    marker = 256 ** (order + 1)
    return grams & (marker - 1) | marker


def _cache_slot(grams: np.ndarray) -> np.ndarray:
    return (
        grams.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
    ).view(np.int64)


def _look_up(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries


def _grams(texts: TextBlock, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes before it into an integer, left-padding texts with 0xFF (unused in UTF-8)."""
    gram_mask = 256 ** (order + 1) - 1
    grams = (
        np.ndarray(len(texts.joined), ">i8", bytes(8) + texts.joined, 1, strides=1)
        & gram_mask
    )
    lengths = np.diff(texts.offsets)
    for position in range(order):
        grams[texts.offsets[:-1][lengths > position] + position] |= gram_mask - (
            256 ** (position + 1) - 1
        )
    return grams


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts within each batch, so only distinct n-grams are shuffled and there are no hot keys."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            block_counts = pa.concat_arrays(
                [
                    pc.value_counts(_grams(TextBlock(texts[block]), order))
                    for block in iter_block_slices(texts)
                ]
            )
            grams = block_counts.field("values").dictionary_encode()
            counts = np.bincount(grams.indices, block_counts.field("counts")).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": grams.dictionary,
                    "count": counts,
                }
            )
