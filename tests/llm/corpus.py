"""A small test corpus in two invented languages. All text, both clean and low-quality, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from basketflow.runtime import create_small_df

_SYLLABLES = {
    "aa": "ta ne ri so mu ka lo pi".split(),
    "bb": "gör zwi üch bex drau fyn jaß vel".split(),
}
_VOCABULARY = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in _SYLLABLES.items()
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
block candidates count digest host kept key label length mask offset row rule size spans start weight words
""".split()


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    """Generate sentences whose word frequencies follow Zipf's law."""
    rng = random.Random(f"{lang}{seed}")
    vocabulary = _VOCABULARY[lang]
    words = rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(len(vocabulary))], k=num_words
    )
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).rstrip()


LONG_TEXT = generate_text(20_000, seed=-1)
EDGE_CASE_ROWS = [
    (900, None, "aa", "web"),
    (901, "", "aa", "web"),
    (902, " \t\n\x0b\x0c\r", None, None),
    (903, LONG_TEXT, "aa", "web"),
    (904, generate_text(60, seed=-2), "aa", "web"),
    (904, generate_text(60, seed=-2), "aa", "web"),
    (905, generate_text(60, seed=-3), None, None),
    (None, generate_text(60, seed=-4), "aa", "web"),
]
# The same rows as seen by operators keyed on doc_id: deduplicated, with null ids dropped.
EDGE_CASE_ROWS_WITH_ID = [
    row for row in dict.fromkeys(EDGE_CASE_ROWS) if row[0] is not None
]


def rows(
    texts: Iterable[str | None],
    first_id: int = 0,
    lang: str = "aa",
    source: str = "web",
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first_id)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text, lang, source`` tuples, adding extra columns with conflicting names."""
    df = create_small_df(
        spark, records, "doc_id long, text string, lang string, source string"
    )
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    ).coalesce(2)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    collected = df.collect()
    assert len({row.doc_id for row in collected}) == len(collected)
    return {row.doc_id: row for row in collected}
