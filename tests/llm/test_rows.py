"""Tests that filtering documents by key returns the same rows with and without broadcasting the keys."""

import pytest
from pyspark.sql.functions import expr, xxhash64

from accesswatch.llm.bitmaps import Bitmap
from accesswatch.llm.rows import filter_by_keys, row_key
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose
from tests.support import assert_rows_equal, collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS[:-1],
    *((doc_id, make_prose(doc_id, 3)) for doc_id in range(200)),
]


@pytest.mark.parametrize(
    ("broadcast_bytes", "bitmap_bits"), [(2**20, 20), (0, 20), (0, 6)]
)
def test_semi_and_anti_joins_return_matched_and_unmatched_rows(
    spark, monkeypatch, broadcast_bytes, bitmap_bits
):
    monkeypatch.setattr("accesswatch.llm.rows.MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("accesswatch.llm.rows.KEY_BITMAP_BITS", bitmap_bits)
    docs = documents(spark, ROWS, clashing=True)
    predicate = expr("doc_id IS NULL OR doc_id % 5 = 0")
    keys = docs.filter(predicate).select(row_key().alias("key"))
    assert_rows_equal(
        filter_by_keys(docs, keys, "semi"), collect_sorted_rows(docs.filter(predicate))
    )
    assert_rows_equal(
        filter_by_keys(docs, keys, "anti"), collect_sorted_rows(docs.filter(~predicate))
    )


def test_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    candidates = spark.range(100_000).filter(
        Bitmap(spark.range(1000), xxhash64("id"), 20).admits(xxhash64("id"))
    )
    assert candidates.filter("id < 1000").count() == 1000 and candidates.count() < 1200
