"""An exact set-overlap join that uses prefix filtering to limit pair explosion on frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize


def find_overlapping_sets(
    members: DataFrame,
    owner_col: str,
    item_col: str,
    min_shared: int = 2,
    tile: int = 256,
) -> DataFrame:
    """Find pairs of owners whose sets share at least ``min_shared`` (2 or more) items.

    ``members`` must have one row per non-null owner and item. Returns ``owner_a < owner_b``, the intersection size
    as ``shared``, and the sizes of the two sets as ``size_a`` and ``size_b``.

    Uses the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins" (2006). With items
    ordered by frequency, two sets that share two items also share one that is last in neither set. Each owner's
    most frequent item is therefore excluded from the self-join and checked only for candidate pairs, so an item
    present in every set generates no pairs. Other frequent items are salted into buckets of about ``tile`` owners.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; with 1 the result is every pair of every item"
        )
    members = materialize(
        members.select(col(owner_col).alias("owner"), col(item_col).alias("item")),
        "members",
    )
    with_frequency = null_safe_join(
        members, members.groupBy("item").agg(count("*").alias("owners")), ["item"]
    )
    set_stats = with_frequency.groupBy("owner").agg(
        count("*").alias("size"), F.max(struct("owners", "item")).alias("last")
    )
    prefixes = materialize(
        null_safe_join(with_frequency, set_stats, ["owner"]).filter(
            "item <> last.item"
        ),
        "prefixes",
    )

    # Of the two sets' last items, only the less frequent one can be in both sets.
    a_ends_first = col("a.last") < col("b.last")
    candidates = _count_shared_items(prefixes, tile).withColumns(
        {
            "item": least("a.last", "b.last")["item"],
            "owner": when(a_ends_first, col("b.owner")).otherwise(col("a.owner")),
        }
    )
    return (
        candidates.join(
            members.withColumn("last_shared", lit(1)), ["owner", "item"], "left"
        )
        .select(
            col("a.owner").alias("owner_a"),
            col("b.owner").alias("owner_b"),
            (col("shared") + coalesce("last_shared", lit(0))).alias("shared"),
            col("a.size").alias("size_a"),
            col("b.size").alias("size_b"),
        )
        .filter(col("shared") >= min_shared)
    )


def _count_shared_items(prefixes: DataFrame, tile: int) -> DataFrame:
    num_salts = ceil(col("owners") / tile)
    set_stats = struct("owner", "size", "last")
    left = prefixes.select(
        "item", pmod(xxhash64("owner"), num_salts).alias("tile"), set_stats.alias("a")
    )
    right = prefixes.select(
        "item",
        explode(sequence(lit(0), num_salts - 1)).alias("tile"),
        set_stats.alias("b"),
    )
    # The join output can be much larger than its input, so the partition count must not depend on input size.
    num_partitions = prefixes.sparkSession.sparkContext.defaultParallelism
    return (
        left.repartition(num_partitions, "item", "tile")
        .join(right.hint("merge"), ["item", "tile"])
        .filter(col("a.owner") < col("b.owner"))
        .groupBy("a", "b")
        .agg(count("*").alias("shared"))
    )
