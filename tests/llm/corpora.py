"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "\x00 é 中 😀",
    "x" * 70_000,
    "ab " * 9_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row node shard block salt n_rows digest copy spans n_removed component_id kept keep_id score "
    "n_tokens token_ids statistics findings count group text_hash rejected a.b"
).split()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return ``text`` with up to ``n_edits`` words replaced at random."""
    words = text.split()
    positions = random.Random(str(seed)).sample(
        range(len(words)), min(n_edits, len(words))
    )
    for position, word in zip(positions, random_words(n_edits, ("edit", seed))):
        words[position] = word
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    df = create_literal_df(spark, list(rows), "doc_id long, text string").repartition(
        n_partitions
    )
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def compute_expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
