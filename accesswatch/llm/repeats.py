"""Exact substring deduplication across a corpus, using a distributed merge sort of suffixes.

Each task sorts the suffixes that start at its texts' anchors (see ``anchors``) and shuffles them to their buckets as
front-coded runs. Each bucket merges its runs into one partition of the sparse suffix array. The merge also yields the
longest common prefix (LCP) of adjacent suffixes, from which the duplicates are derived.

As in Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020), hashes of the suffixes' first
bytes are exchanged beforehand, and suffixes with a unique hash are dropped before the shuffle. Hashes are only used
for filtering and partitioning. Every match is found by comparing bytes.

The same sort finds duplicate passages of a given word count: suffixes then start at word boundaries, and match lengths
are measured in words.
"""

import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from accesswatch.llm.anchors import CUTS, Anchoring, Segment, WordAnchoring
from accesswatch.llm.rows import (
    merge_spans,
    split_around_spans,
    unused_column_name,
    with_fields,
)
from accesswatch.llm.sorted_runs import (
    Entry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from accesswatch.llm.texts import TextBlock, iter_block_slices, map_text_blocks
from accesswatch.storage.scratch import materialize

SORT_BUFFER_BYTES = 24 * 2**20
BUCKET_BYTES = 32 * 2**20
MAX_HOT_CORES = 500_000

# Identifies a document by hashes of its id and text. Rows with the same key have the same duplicate spans.
DocKey = tuple[int, int]

_ROWS_PER_BATCH = 50_000
_SPAN_BYTES = 128
_POSITION_FORMAT = "<3q"
_POSITION_BYTES = struct.calcsize(_POSITION_FORMAT)
_SPAN_FORMAT = "<4q"
_RUNS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "run": pa.binary(), "repeats": pa.binary()}
)
_DOC_KEY = ("id_hash", "text_hash")
_SPANS_SCHEMA = pa.schema(dict.fromkeys((*_DOC_KEY, "start", "end"), pa.int64()))
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
_WORD_RESULT_SCHEMA = (
    "n_repeated_words long, repeated_words array<struct<start: long, end: long>>"
)


def remove_repeats(
    docs_df: DataFrame,
    length: int = 400,
    crowd: int = 1024,
    sample_one_in: int = 64,
    words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (merged spans, as half-open byte offsets) and ``kept`` (the remaining
    bytes, which may end mid-character) to each row, replacing columns with those names. Matches may overlap or occur
    within one text, but never cross text boundaries. All occurrences are removed, including those in duplicate rows.
    Null text is treated as empty, ids may be null or duplicated, texts may have any length, and empty input gives
    empty output.

    A passage of many short words can be under ``length`` bytes. If ``words`` is set, a second search reports, but
    doesn't remove, duplicate sequences of that many words, ignoring differences in the ASCII whitespace between
    them. It adds ``n_repeated_words`` and ``repeated_words`` (merged spans, as half-open word offsets).

    The other arguments only affect load balancing: one in ``sample_one_in`` documents is sampled to size the buckets
    and to detect hot cores, those shared by more than about ``crowd`` distinct segments.
    """
    searches = {unused_column_name(docs_df, "found"): Anchoring(length)}
    schema = _RESULT_SCHEMA
    result_fn = _remove_spans
    if words is not None:
        searches[unused_column_name(docs_df, "found_words")] = WordAnchoring(words)
        schema = f"{_RESULT_SCHEMA}, {_WORD_RESULT_SCHEMA}"
        result_fn = _remove_spans_and_count_words
    annotated_df = docs_df
    for spans_col, anchoring in searches.items():
        spans = _repeated_spans(docs_df, anchoring, crowd, sample_one_in)
        annotated_df = _join_aggregate(
            annotated_df, spans, collect_set(array("start", "end")).alias(spans_col)
        )
    return with_fields(
        annotated_df,
        map_text_blocks(schema, result_fn, col("text"), *map(col, searches)),
    ).drop(*searches)


def _repeated_spans(
    docs_df: DataFrame, anchoring: Anchoring, crowd: int, sample_one_in: int
) -> DataFrame:
    """Return spans with their document keys. Spans may overlap, and together cover exactly the duplicate windows."""
    texts = docs_df.select(*_doc_key_columns(), col("text").cast("string"))
    num_buckets, hot_cores = _estimate_load(texts, anchoring, crowd, sample_one_in)

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = _SortBuffer(anchoring, num_buckets, hot_cores)
        for owner, start, segment in _iter_segments(anchoring, batches):
            buffer.add(owner, start, segment)
            if buffer.size >= SORT_BUFFER_BYTES:
                yield buffer.drain()
        if buffer.size:
            yield buffer.drain()

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        suffixes = merge_runs([decode_run(run.as_py()) for run in bucket["run"]])
        spans = [
            span
            for group in _group_by_core(suffixes, anchoring)
            for span in _find_repeats(group, anchoring)
        ]
        spans += struct.iter_unpack(
            _SPAN_FORMAT, b"".join(bucket["repeats"].to_pylist())
        )
        return (
            pa.table(list(zip(*spans)), schema=_SPANS_SCHEMA)
            if spans
            else _SPANS_SCHEMA.empty_table()
        )

    unique_starts_col = unused_column_name(docs_df, "found")
    annotated_df = _join_aggregate(
        docs_df,
        _unique_segments(texts, anchoring),
        collect_list("start").alias(unique_starts_col),
    )
    annotated_df = annotated_df.select(
        *_doc_key_columns(),
        col("text").cast("string"),
        col(unique_starts_col).alias("unique"),
    )
    # Use a deterministic row order so that a retried task sends the same data to each bucket.
    runs_df = annotated_df.sortWithinPartitions(*_DOC_KEY).mapInArrow(
        sort_partition, "bucket long, run binary, repeats binary"
    )
    return runs_df.groupBy("bucket").applyInArrow(
        merge_bucket, ", ".join(f"{name} long" for name in _SPANS_SCHEMA.names)
    )


def _doc_key_columns() -> list[Column]:
    return [
        xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _DOC_KEY)
    ]


def _join_aggregate(
    docs_df: DataFrame, details_df: DataFrame, agg_expr: Column
) -> DataFrame:
    """Left join a per-document aggregate of ``details_df``. Two such joins can share one shuffle of the texts."""
    names = [unused_column_name(docs_df, name) for name in _DOC_KEY]
    aggregated_df = details_df.groupBy(
        *(col(old).alias(new) for old, new in zip(_DOC_KEY, names))
    ).agg(agg_expr)
    return docs_df.join(
        aggregated_df,
        [key == col(name) for key, name in zip(_doc_key_columns(), names)],
        "left",
    ).drop(*names)


def _iter_segments(
    anchoring: Anchoring, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[DocKey, int, Segment]]:
    """Yield each segment with its document key and start, skipping starts listed in the optional ``unique`` column."""
    for batch in batches:
        for rows in (batch[block] for block in iter_block_slices(batch["text"])):
            metadata = rows.drop_columns(["text"]).to_pylist()
            doc_keys = [(row["id_hash"], row["text_hash"]) for row in metadata]
            unique_starts = [set(row.get("unique") or ()) for row in metadata]
            for row_index, start, segment in anchoring.stretches(
                TextBlock(rows["text"])
            ):
                if start not in unique_starts[row_index]:
                    yield doc_keys[row_index], start, segment


def _map_segments(
    texts: DataFrame, anchoring: Anchoring, to_rows: Callable, *names: str
) -> DataFrame:
    """Flat-map ``to_rows(owner, start, segment)`` over all segments, producing the long columns ``names``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for entry in _iter_segments(anchoring, batches)
            for row in to_rows(*entry)
        )
        for chunk in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), names=names)

    return texts.mapInArrow(map_partition, ", ".join(f"{name} long" for name in names))


def _unique_segments(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the document key and ``start`` of each segment whose core occurs only once."""

    def to_rows(owner: DocKey, start: int, segment: Segment) -> list[tuple]:
        return [(anchoring.core(segment), *owner, start)]

    position_cols = (*_DOC_KEY, "start")
    by_core = _map_segments(texts, anchoring, to_rows, "core", *position_cols).groupBy(
        "core"
    )
    return by_core.agg(
        count("*").alias("count"), *(F.max(name).alias(name) for name in position_cols)
    ).filter("count = 1")


def _estimate_load(
    texts: DataFrame, anchoring: Anchoring, crowd: int, sample_one_in: int
) -> tuple[int, frozenset[int]]:
    """Estimate the bucket count and hottest cores. Like a sample sort's splitters, neither affects the result."""

    def expand_segment(segment: Segment, size: int) -> Iterator[tuple[int, int, int]]:
        data, anchor, reach = segment
        yield anchoring.core(segment), xxh3_64_intdigest(data, anchor) >> 1, size
        if reach > CUTS:
            for _, subsegment in anchoring.narrower(segment):
                yield from expand_segment(subsegment, 0)

    def to_rows(_owner: DocKey, _start: int, segment: Segment) -> Iterator[tuple]:
        """Return rows for the segment and its possible subsegments, which have size 0."""
        return expand_segment(segment, len(segment[0]))

    cores_df = _map_segments(
        texts.sample(1 / sample_one_in, seed=0),
        anchoring,
        to_rows,
        "core",
        "stretch",
        "size",
    )
    distinct_df = cores_df.groupBy("core", "stretch").agg(F.sum("size").alias("size"))
    load_df = materialize(
        distinct_df.groupBy("core").agg(
            count("*").alias("crowd"), F.sum("size").alias("size")
        ),
        "cores",
    )
    estimated_bytes = (load_df.agg(F.sum("size")).first()[0] or 0) * sample_one_in
    hot_cores_df = load_df.filter(col("crowd") > max(1, crowd / sample_one_in)).orderBy(
        desc("crowd"), "core"
    )
    min_buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_cores = (
        hot_cores_df.limit(MAX_HOT_CORES).select("core").toArrow()["core"].to_pylist()
    )
    return max(min_buckets, estimated_bytes // BUCKET_BYTES), frozenset(hot_cores)


class _SortBuffer:
    """Buffers segments for sorting. Identical segments are recorded as duplicates, and only the first is shuffled."""

    def __init__(
        self, anchoring: Anchoring, num_buckets: int, hot_cores: frozenset[int]
    ):
        self.anchoring = anchoring
        self.buckets = num_buckets
        self.crowded = hot_cores
        self.size = 0
        self.first_seen: dict[Segment, tuple[DocKey, int]] = {}
        self.outgoing: dict[int, list[Segment]] = defaultdict(list)
        self.repeats: dict[DocKey, set[tuple[int, int]]] = defaultdict(set)

    def add(self, owner: DocKey, start: int, segment: Segment) -> None:
        data, _, reach = segment
        if first_occurrence := self.first_seen.get(segment):
            for key, offset in (first_occurrence, (owner, start)):
                self.repeats[key].add(
                    (offset, offset + self.anchoring.units(data, len(data)))
                )
            self.size += _SPAN_BYTES
            return
        self.first_seen[segment] = owner, start
        self.size += len(data)
        core = self.anchoring.core(segment)
        if core in self.crowded and reach > 1:
            for shift, subsegment in self.anchoring.narrower(segment):
                self.add(owner, start + shift, subsegment)
        else:
            self.outgoing[core % self.buckets].append(segment)

    def drain(self) -> pa.RecordBatch:
        """Flush one sorted run per bucket, distributing locally found duplicate spans round-robin across the rows."""
        runs = [
            encode_run(sorted(map(self._suffix, segments)))
            for segments in self.outgoing.values()
        ]
        spans = [
            struct.pack(_SPAN_FORMAT, *owner, *span)
            for owner, doc_spans in self.repeats.items()
            for span in merge_spans(doc_spans)
        ]
        span_payloads = [b"".join(spans[row :: len(runs)]) for row in range(len(runs))]
        batch = pa.record_batch(
            [list(self.outgoing), runs, span_payloads], schema=_RUNS_SCHEMA
        )
        for buffer in (self.first_seen, self.outgoing, self.repeats):
            buffer.clear()
        self.size = 0
        return batch

    def _suffix(self, segment: Segment) -> tuple[bytes, bytes]:
        """Return the suffix starting at the anchor, and a payload of the anchor's position and the preceding bytes."""
        data, anchor, _ = segment
        owner, start = self.first_seen[segment]
        return (
            data[anchor:],
            struct.pack(
                _POSITION_FORMAT, *owner, start + self.anchoring.units(data, anchor)
            )
            + data[:anchor],
        )


def _group_by_core(
    suffixes: Iterable[Entry], anchoring: Anchoring
) -> Iterator[list[Entry]]:
    """Yield groups of two or more sorted suffixes that share a core, with LCP lengths in the anchoring's units."""
    group: list[Entry] = []
    min_lcp = anchoring.shortest_core
    for suffix, lcp_bytes, payload in suffixes:
        entry = suffix, anchoring.units(suffix, lcp_bytes), payload
        if entry[1] < min_lcp:
            if len(group) > 1:
                yield group
            group = []
        group.append(entry)
    if len(group) > 1:
        yield group


def _find_repeats(
    group: list[Entry], anchoring: Anchoring
) -> Iterator[tuple[int, ...]]:
    """Yield the span around each suffix's anchor that is covered by matches at least one window long.

    A match is the common prefix of two suffixes plus their shared left context. Adjacent suffix array intervals are
    merged in descending LCP order, each kept sorted by reversed left context. A suffix's best match in an interval
    is then adjacent to it, so no other pairs need to be compared.
    """
    max_left = [0] * len(group)
    max_right = [0] * len(group)
    members = [
        [(anchoring.backwards(payload[_POSITION_BYTES:]), index)]
        for index, (_, _, payload) in enumerate(group)
    ]
    other_end = list(range(len(group)))
    for boundary in sorted(range(1, len(group)), key=lambda index: -group[index][1]):
        right_len = group[boundary][1]
        first = other_end[boundary - 1]
        last = other_end[boundary]
        smaller, larger = sorted((members[first], members[boundary]), key=len)
        for member in smaller:
            insert_pos = bisect_left(larger, member)
            for context, neighbour in larger[max(0, insert_pos - 1) : insert_pos + 1]:
                left_len = anchoring.units(context, common_prefix(context, member[0]))
                if left_len + right_len >= anchoring.length:
                    for index in (member[1], neighbour):
                        max_left[index], max_right[index] = max(
                            max_left[index], left_len
                        ), max(max_right[index], right_len)
            larger.insert(insert_pos, member)
        members[first], other_end[first], other_end[last] = larger, last, first
    for (_, _, payload), left_len, right_len in zip(group, max_left, max_right):
        if right_len:
            *owner, anchor = struct.unpack_from(_POSITION_FORMAT, payload)
            yield *owner, anchor - left_len, anchor + right_len


def _remove_spans(texts: TextBlock, spans: pa.Array) -> dict[str, list]:
    removed = [merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
    return {
        "n_bytes": [len(text) for text in texts.each],
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in removed
        ],
        "removed": removed,
        "kept": [
            b"".join(split_around_spans(text, doc_spans))
            for text, doc_spans in zip(texts.each, removed)
        ],
    }


def _remove_spans_and_count_words(
    texts: TextBlock, spans: pa.Array, word_spans: pa.Array
) -> dict[str, list]:
    repeated = [merge_spans(doc_spans or ()) for doc_spans in word_spans.to_pylist()]
    counts = [sum(end - start for start, end in doc_spans) for doc_spans in repeated]
    return _remove_spans(texts, spans) | {
        "n_repeated_words": counts,
        "repeated_words": repeated,
    }
