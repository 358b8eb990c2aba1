"""Helpers for building small test corpora. All text is synthetic."""

import random

import pandas as pd

from flowsieve.workspace import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "to", "mi", "mo", "na", "shi", "ro"],
    "bb": ["sch", "ung", "ein", "ber", "lich", "keit", "ach", "zu", "ä", "pf"],
    "cc": ["да", "ну", "ло", "ри", "ст", "во", "же", "бы", "ще", "ко"],
}


def words(seed, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed, count: int = 60, lang: str = "aa") -> str:
    """Generate text with up to twelve words per line, each line formatted as a sentence."""
    tokens = words(seed, count, lang)
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def junk(seed, count: int = 60) -> str:
    """Generate low-quality text: a navigation menu, symbol noise or all caps."""
    separator = [" | ", "### ", "!! "][seed % 3]
    lines = (
        separator.join(line.split())
        for line in prose(f"junk {seed}", count).split("\n")
    )
    return "\n".join(line.upper() if seed % 3 == 2 else line for line in lines)


# Null, empty and blank texts, unusual whitespace and characters, a tie, and one text longer than a block.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "two   words\n",
    "no\xa0break here \x1c\x85 \x00 İß 𝒳😀 é",
    "12345 !!!",
    "x" * 5000,
    prose("long", 50_000),
]


def create_texts_df(spark, texts):
    return create_small_dataframe(spark, enumerate(texts), "doc_id long, text string")


def create_labels_df(spark, column: str, rows):
    return create_small_dataframe(spark, rows, f"doc_id long, {column} int")


def to_pandas_by_doc_id(df) -> pd.DataFrame:
    return df.toPandas().sort_values("doc_id", kind="stable").set_index("doc_id")


def table(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()
