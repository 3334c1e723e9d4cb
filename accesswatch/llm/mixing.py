"""Mixing sources to target weights, by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source first gives as many complete epochs as fit into its target. For the rest, each document draws an exponential
key divided by its quality weight, and documents are taken in the order of their keys until the budget is spent.
That order is never built in full: sizes are summed per narrow band of keys, and only the band in which the budget
ends is sorted. What comes out is one cut-off key for each source. Only built-in functions are used.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from accesswatch.llm.rows import broadcast_if_small, unused_column_name
from accesswatch.operators.joins import null_safe_join
from accesswatch.storage.scratch import materialize

Weights = Sequence[float] | Mapping[str | None, float]

_BANDS_PER_OCTAVE = 1024
_MIN_QUALITY = 1e-6


def word_count(text: Column) -> Column:
    """The number of runs between ASCII white space; 0 for null."""
    return coalesce(regexp_count(text.cast("string"), lit(r"\S+")), lit(0)).cast("long")


def plain_text_score(text: Column) -> Column:
    """A cheap quality weight: 1 for plain prose or null, and a half at one run of markup symbols in 100 bytes."""
    text = coalesce(text.cast("string"), lit(""))
    return 1 / (
        1
        + 100
        * regexp_count(text, lit(r"[!#$%&*<>|]+")).cast("double")
        / (octet_length(text) + 1)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    quality: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how often a mix that holds ``share`` of all sizes takes each document.

    ``weights`` maps sources to weights (others get none), or is repeated over the sources in code point order, null
    last. No target exceeds ``max_epochs`` times its source's size; the excess goes to the others by weight. Documents
    are taken whole, so a source misses its target by at most half of the document at which its budget ends.

    Adds ``size``, ``source_size``, ``target`` and ``copies`` to each row, replacing columns of those names. Null is a
    source of its own, a null size is 0, and a null or non-positive quality is drawn last. Rows that agree in id,
    size and quality, such as repeated rows, are drawn together as if they were one. No rows give no rows.
    """
    size = coalesce(size.cast("long"), lit(0))
    drawn = unused_column_name(docs, "drawn")
    plan = unused_column_name(docs, "plan")
    measured = docs.withColumn(
        drawn, struct(size.alias("size"), quality.cast("double").alias("quality"))
    )
    size = col(drawn)["size"]
    source = col("source").cast("string")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), col("doc_id"), size), 12) + 0.5
    ) / 2**52
    key = -log(uniform) / greatest(
        nanvl(col(drawn)["quality"], lit(0.0)), lit(_MIN_QUALITY)
    )

    keys = materialize(
        measured.select(source.alias("source"), size.alias("size"), key.alias("key")),
        "keys",
    )
    plans = materialize(_plan_sources(keys, weights, share, max_epochs), "mix")
    by_source = broadcast_if_small(plans.select(struct("*").alias(plan)))
    own = col(plan)
    copies = own["epochs"] + when(key <= own["cutoff"], 1).otherwise(0)
    added = {
        "size": size,
        "source_size": own["source_size"],
        "target": own["target"],
        "copies": copies.cast("int"),
    }
    return (
        measured.join(by_source, source.eqNullSafe(own["source"]))
        .withColumns(added)
        .drop(drawn, plan)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as it is taken, with its ``epoch`` from 1 on."""
    epochs = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return mixed.withColumn("epoch", explode(epochs))


def source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Add to one row ``(source, source_size)`` for each source its ``target``.

    Resharing the excess again and again ends at ``min(cap, level * weight)`` for one level. Sources reach their caps
    in the order of cap per weight, and the level is the highest that capping any first few of them leaves the rest.
    The windows here see one row for each source, never documents.
    """
    if isinstance(weights, Mapping):
        named = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        weight = coalesce(*named, lit(0.0))
    else:
        place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight = lit([float(weight) for weight in weights])[place % len(weights)]
    cap = col("source_size") * float(max_epochs)
    by_cap = Window.orderBy(try_divide(cap, col("weight")).asc_nulls_last(), "source")
    everything = by_cap.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    so_far = by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size_left = share * F.sum("source_size").over(everything) - (
        F.sum(cap).over(so_far) - cap
    )
    weight_left = F.sum("weight").over(everything) - (
        F.sum("weight").over(so_far) - col("weight")
    )
    levels = sizes.withColumn("weight", weight).withColumn(
        "level", try_divide(size_left, weight_left)
    )
    target = least(
        cap, coalesce(F.max("level").over(everything), lit(0.0)) * col("weight")
    )
    return levels.select("source", "source_size", target.alias("target"))


def _plan_sources(
    keys: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Each source's size, target, complete ``epochs`` and ``cutoff``, the last key that is taken once more, if any."""
    banded = keys.withColumn("band", floor(log2("key") * _BANDS_PER_OCTAVE))
    bands = banded.groupBy("source", "band").agg(F.sum("size").alias("size"))
    sizes = keys.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = source_targets(sizes, weights, share, max_epochs).withColumn(
        "epochs", epochs
    )
    targets = materialize(targets, "targets")
    budgets = targets.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("budget")
    )

    def budget_left(order: str) -> Column:
        return col("budget") - (
            F.sum("size").over(Window.partitionBy("source").orderBy(order))
            - col("size")
        )

    last_bands = null_safe_join(bands, budgets, ["source"]).withColumn(
        "budget", budget_left("band")
    )
    last_bands = last_bands.filter(
        (col("budget") > 0) & (col("budget") <= col("size"))
    ).drop("size")
    contenders = null_safe_join(banded, last_bands, ["source", "band"])
    contenders = contenders.groupBy("source", "band", "budget", "key").agg(
        F.sum("size").alias("size")
    )
    fits = contenders.withColumn("fits", col("size") / 2 <= budget_left("key"))
    last_that_fits = F.max(when(col("fits"), col("key")))
    just_below_band = F.min("key") * (1 - 2.0**-52)
    cutoffs = fits.groupBy("source").agg(
        coalesce(last_that_fits, just_below_band).alias("cutoff")
    )
    return null_safe_join(targets, cutoffs, ["source"], "left")
