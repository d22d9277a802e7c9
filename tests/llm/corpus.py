"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

from cellferry.sources.inputs import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "two\twords\n",
    "no\u00a0break\u2003here \x1c nor\x00there \U0001f600 İß",
    "12345 67890 !!!",
    "the " * 200,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo be du fa go"
) -> str:
    """Generate sentences of synthetic words from randomly chosen syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 9 == 8 or i == n_words - 1) for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to texts and append edge cases, a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(991, 200_000)], start=1)
    )
    return [
        *rows,
        (9001, generate_text(992, 70)),
        (9001, generate_text(992, 70)),
        (1, generate_text(993, 70)),
        (None, generate_text(994, 70)),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus one that requires quoting."""
    internal_names = (
        "id",
        "key",
        "row",
        "digest",
        "node",
        "shard",
        "copies",
        "label",
        "a.b c",
    )
    return df.withColumns(
        {name: create_map(lit("k"), lit(1)) for name in (*internal_names, *names)}
    )
