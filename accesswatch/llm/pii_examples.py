"""Synthetic labelled sentences for training the PII model when no annotated text is available.

All values are fake: each is a template filled with random characters, after a prefix that may indicate its type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from accesswatch.llm.arrays import let
from accesswatch.llm.pii_candidates import passes_luhn

# Character set for each template placeholder. A trailing "!" is replaced with the Luhn check digit.
_PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "&": "0123456789abcdef",
}

_PHONE_PREFIXES = (
    "call |Call me on |phone: |Tel. |mobile number |fax |reach us at |WhatsApp "
)
_IDENTIFIER_PREFIXES = "order |Order no. |invoice #|tracking number |serial: |SKU |ticket |part number |ref "

# Each entry holds the PII kind (None for hard negatives), value templates and context prefixes, which may be empty.
_TEMPLATE_FAMILIES = (
    (
        "email",
        "????.##@????#.example|??é??@????.example|????? @ ????.example",
        "|email: |write to ",
    ),
    (
        "email",
        "???? [at] ????? [dot] org|???.??(at)?????.example|????? at ???? dot net",
        "|contact ",
    ),
    (
        "ip",
        "2001:db8:&&&&:&&&:&&:&&&&:&&&:&&&&|2001:db8::&&&&|fe80::&&&:&&&&|1##.%#.#.%#",
        "|IP |from ",
    ),
    (
        "card",
        "4##############!|5### #### #### ###!|4###.####.####.###!|37## ###### ####!",
        "|card ",
    ),
    (
        "card",
        "################|####-####-####-####|#### #### #### ####",
        "||Visa |card number: ",
    ),
    ("card", "4###########!|37############!", "credit card |paid with "),
    (
        "phone",
        "+1 (###) ###-####|(%##) ###-####|%##-###-####|%##.###.####|1-8##-###-####",
        f"||{_PHONE_PREFIXES}",
    ),
    (
        "phone",
        "+1 (###) ###-####|+%# ## #### ####|+%# ### ####|0# ## ## ## ##|0%# #### ####",
        "|tel ",
    ),
    (
        "phone",
        "%#########|0##########|%##-####|0%## / ######|0%### ######|%## ### ###",
        _PHONE_PREFIXES,
    ),
    (
        None,
        "################|#############|##########|########|%##-###-####|####-####-####-####",
        _IDENTIFIER_PREFIXES,
    ),
    (
        None,
        "##########|#######|#########|############|1############|%#################",
        "|id ",
    ),
    (
        None,
        "20##-0%-1#|1#.0%.19##|0%/2#/20##|20##-0%-2# 1#:3#:0#|19##-20##|20##0%1#1#3#0#",
        "|dated ",
    ),
    (None, "1#:2#:4#|&&:&&:&&:&&:&&:&&|0#:1#:3#|dead::beef", "|at |time |MAC "),
    (
        None,
        "978-#-###-#####-#|978##########|#-###-#####-#|%#.#.#####.###",
        "|ISBN |version |build ",
    ),
    (
        None,
        "% ### ###|%#.### ###|#.##########|%####.##|%#.###.###|#.###############",
        "|total ",
    ),
    (
        None,
        "1 2 3 4 5 6 7 8|%# %# %# %#|19## 19## 20## 20##|%# %## # %# %## %# %#",
        "|pages |years ",
    ),
    (None, "?????@#.#.#|????@%x.png|?????@#.##", "|install |logo "),
    (None, "???? at ??????.example|?????? at %.##", "|we "),
)
_OPENINGS = (
    "",
    "Here it is, ",
    "Notes follow.\n",
    "and so the ",
    "It was ",
    "(",
    "see*** ",
)
_SEPARATORS = (" ", " ", ", ", ". Then came ", "\n", " and also ", "; ", "!! ")
_CLOSINGS = ("", ".", " as before", ", she said", "\nNext line", ") and more", "### ")


def generate_synthetic_examples(spark: SparkSession, num_rows: int = 4000) -> DataFrame:
    """Generate ``num_rows`` examples, each a ``text`` containing two values, with its PII spans in ``truth``."""
    phrases_df = spark.range(num_rows).select(
        "id",
        _generate_phrase("first").alias("first"),
        _generate_phrase("second").alias("second"),
    )
    first, second = col("first"), col("second")
    text_through_first = concat(
        _random_choice(_OPENINGS, "opening"), first["lead"], first["value"]
    )
    text_through_second = concat(
        text_through_first,
        _random_choice(_SEPARATORS, "joint"),
        second["lead"],
        second["value"],
    )

    def build_span(phrase: Column, partial_text: Column) -> Column:
        start = length(partial_text) - length(phrase["value"])
        end = length(partial_text)
        return struct(
            phrase["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )

    spans = array(
        build_span(first, text_through_first), build_span(second, text_through_second)
    )
    text = concat(text_through_second, _random_choice(_CLOSINGS, "closing"))
    return phrases_df.select(
        text.alias("text"),
        F.filter(spans, lambda span: span["kind"].isNotNull()).alias("truth"),
    )


def _random_index(num_choices: Column | int, *salts: Column | str) -> Column:
    return pmod(xxhash64("id", *map(lit, salts)), lit(num_choices)).cast("int")


def _random_choice(options: Sequence[Column | str], salt: str) -> Column:
    return array(*map(lit, options))[_random_index(len(options), salt)]


def _generate_phrase(salt: str) -> Column:
    """Generate a struct holding a random value, its kind and its context prefix."""
    alphabets = create_map(
        *(lit(part) for entry in _PLACEHOLDERS.items() for part in entry)
    )

    def fill_placeholder(character: Column, position: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, character), character)
        return substr(
            alphabet, _random_index(length(alphabet), salt, position) + 1, lit(1)
        )

    def with_check_digit(value: Column) -> Column:
        candidates = transform(
            lit(list("0123456789")), lambda digit: replace(value, lit("!"), digit)
        )
        return when(
            value.endswith("!"),
            F.filter(candidates, lambda candidate: passes_luhn(candidate, 13))[0],
        ).otherwise(value)

    def build_phrase(family: Column) -> Column:
        template, prefix = (
            family[field][_random_index(size(family[field]), salt, field)]
            for field in ("formats", "leads")
        )
        value = let(
            array_join(transform(split(template, ""), fill_placeholder), ""),
            with_check_digit,
        )
        return struct(
            family["kind"].alias("kind"), prefix.alias("lead"), value.alias("value")
        )

    def build_family(kind: str | None, *alternatives: str) -> Column:
        templates, prefixes = (split(lit(options), r"\|") for options in alternatives)
        return struct(
            lit(kind).cast("string").alias("kind"),
            templates.alias("formats"),
            prefixes.alias("leads"),
        )

    return let(
        _random_choice([build_family(*family) for family in _TEMPLATE_FAMILIES], salt),
        build_phrase,
    )
