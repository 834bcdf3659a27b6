"""Small synthetic text corpora for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from reelrank.sources.tables import create_small_df

SYLLABLES = "an be co di en fu ga hé ix jo ku lö ma ni or pu qui ra ß te".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id key label score piece length offset sequence_id component_id kept spans start end row hits "
    "findings sections item size draw digest signature count rank part"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int = 120) -> str:
    """Generate ``count`` words of text, with nine words per sentence and four sentences per line."""
    separators = [" "] * 8 + [". "]
    separators = separators * 3 + separators[:-1] + [".\n"]
    return "".join(
        word + separators[i % 36] for i, word in enumerate(words(seed, count))
    ).strip()


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words and return the text as a single line."""
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


LONG_TEXT = generate_text(1, 250_000)
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "Alone"),
    (-5, "ÉCOLE école İ ß 🎬\x00漢字  end"),
    (-6, "x" * 100_000),
    (-7, LONG_TEXT),
    (-8, generate_text(2)),
    (-8, generate_text(2)),
    (None, generate_text(3)),
    (None, None),
]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra, conflicting column names."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    extra_columns = {
        name: when(col("doc_id") % 2 == 0, lit(name))
        for name in CONFLICTING_COLUMN_NAMES
    }
    return df.withColumns(extra_columns)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unmerged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
