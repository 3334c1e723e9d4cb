"""Small test corpora. All texts, names, numbers and credentials in this directory are synthetic."""

import random
import re

import pyarrow.parquet as pq

from accesswatch.sources.tables import table_path
from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ein ung ver keit ü ß ach zu".split(),
    "ja": list("のにはをたがでてと"),
}
# Names that operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = "key row count fields owner spans drawn plan size fingerprint score group windows kept trusted label".split()


def make_prose(seed, num_words=60, lang="en"):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(num_words)
        )
        + "."
    )


def make_low_quality_text(seed, num_words=60):
    """Generate text with one of four quality defects, selected by the seed."""
    words = make_prose(seed, num_words).split()
    repetitive_text = " ".join(sorted(words[:3] * (num_words // 3)))
    return [
        "### ".join(words),
        " | ".join(words),
        "!! ".join(words).upper(),
        repetitive_text,
    ][seed % 4]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Null and duplicate IDs, duplicate rows, and texts that are null, empty, whitespace-only, non-ASCII or very long.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "É\u00a0é\u2003x\x00y \U0001f600\x1c\u0085 İK"),
    (None, make_prose("no id", 150)),
    (None, None),
    *[(-5, make_prose("repeated", 150))] * 2,
    (-5, make_prose("same id", 150)),
    (-(2**63), make_prose("long", 110_000)),
]


def documents(spark, rows, clashing=False):
    """Create a documents DataFrame. Rows may omit trailing columns; ``clashing`` adds ``CONFLICTING_COLUMNS``."""
    docs = make_df(spark, rows, SCHEMAS["documents"])
    return (
        docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else docs
    )


def write_corpus(folder, **tables):
    """Write the corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))
