"""Finding and redacting personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Generators propose overlapping spans with high recall. Those in a standard format that pass its check are certain.
Boosted trees score the others from format and context, and a threshold on the calibrated probability selects among
them. All of it is one built-in expression over the text, so a corpus is read once and nothing is shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    greatest,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from accesswatch.llm.arrays import let, prefix_scan
from accesswatch.llm.boosting import BoostedTrees, fit_trees, platt_scaling
from accesswatch.llm.pii_candidates import KINDS, candidates

# How many needless redactions are as bad as one value left in the text.
MISS_COSTS = {"email": 1.0, "ip": 1.0, "card": 2.0, "phone": 1.0}

_CALIBRATION_MODULUS = 4
_UTF32_BYTES = 4
_UTF32_BOM = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """Trees, and the line that calibrates their margins."""

    trees: BoostedTrees
    slope: float
    intercept: float

    def probability(self, features: Column) -> Column:
        return 1 / (
            1 + exp(-(self.slope * self.trees.margin(features) + self.intercept))
        )


def fit_pii_model(examples: DataFrame, max_candidates: int = 50_000) -> PiiModel:
    """Learn from rows of a ``text`` and its ``truth``, an array of ``(kind, start, end)``, which candidates are right.

    At most ``max_candidates`` labelled candidates are used, chosen by hash. Those of a quarter of the texts are held
    out of boosting and calibrate its margins. Raises ``ValueError`` if the texts have no candidate.
    """
    proposed = examples.select(
        xxhash64("text").alias("draw"), "truth", inline(candidates(col("text")))
    )
    kind = lit(list(KINDS))[col("kind")]
    start = col("start")
    end = col("end")
    right = exists(
        "truth",
        lambda span: (span["kind"] == kind)
        & (span["start"] == start)
        & (span["end"] == end),
    )
    labelled = proposed.select(
        "draw", right.eqNullSafe(True).alias("right"), "features"
    )
    rows = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    if not rows:
        raise ValueError("the examples hold nothing that could be personal data")
    draws, labels, features = map(np.array, zip(*rows))
    held_out = draws % _CALIBRATION_MODULUS == 0
    trees = fit_trees(features[~held_out], labels[~held_out])
    return PiiModel(
        trees, *platt_scaling(trees.margins(features[held_out]), labels[held_out])
    )


def pii_spans(
    model: PiiModel, text: Column, miss_costs: Mapping[str, float] = MISS_COSTS
) -> Column:
    """A text's personal data as structs ``(kind, start, end, certain, probability)``, by start and then by kind.

    Positions are code points and ends are exclusive. Certain spans always stay, overlapping or not. Another span is
    added if redacting it costs less than leaving it, that is from a probability of 1 / (1 + miss cost) on, unless it
    lies within a span that stays. Only the text counts: it is read whole, and null or empty gives no spans.
    """
    thresholds = lit([1 / (1 + miss_costs[kind]) for kind in KINDS])

    def scored(span: Column) -> Column:
        probability = when(span["certain"], 1.0).otherwise(
            model.probability(span["features"])
        )
        return span.dropFields("features").withField("probability", probability)

    def outermost(spans: Column) -> Column:
        def beyond(reach: Column) -> Column:
            return F.filter(
                spans,
                lambda span, number: span["certain"] | (span["end"] > reach[number]),
            )

        return let(_running_max_end(spans), beyond)

    proposed = transform(candidates(text), scored)
    likely = F.filter(
        proposed, lambda span: span["probability"] >= thresholds[span["kind"]]
    )
    selected = let(
        _sorted_by(
            likely, lambda span: (span["start"], -span["end"], ~span["certain"])
        ),
        outermost,
    )
    ordered = _sorted_by(selected, lambda span: (span["start"], span["kind"]))
    return transform(
        ordered, lambda span: span.withField("kind", lit(list(KINDS))[span["kind"]])
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with a tag such as ``[EMAIL]`` for each of the ordered spans. Overlapping ones share the first one's.

    A null text stays null. The text is cut as UTF-32, where finding a position doesn't take reading up to it.
    """

    def redacted(found: Column, reach: Column, wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = substr(
                wide,
                (start * _UTF32_BYTES + 1).cast("int"),
                ((end - start) * _UTF32_BYTES).cast("int"),
            )
            return decode(concat(lit(_UTF32_BOM), piece), "UTF-32")

        def tagged(span: Column, number: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= reach[number],
                concat(between(reach[number], span["start"]), tag),
            )

        return concat(
            array_join(transform(found, tagged), ""),
            between(element_at(reach, -1), length(text)),
        )

    def if_any(found: Column) -> Column:
        changed = let(
            _running_max_end(found),
            lambda reach: let(encoded, lambda wide: redacted(found, reach, wide)),
        )
        return when(size(found) > 0, changed).otherwise(text)

    encoded = encode(text, "UTF-32")
    return let(spans, if_any)


def _running_max_end(spans: Column) -> Column:
    """The furthest end before each span, and last that of all."""
    return prefix_scan(spans["end"], greatest)


def _sorted_by(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(struct(*key(span)), span.alias("span")))
    )["span"]
