"""Small test corpora. All texts are synthetic, including the deliberately corrupted ones."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.operators.frames import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = {
    "en": "th he in er an re on at en nd ing sh wh ly".split(),
    "de": "sch ein ch ung ver ge be tz ü ä keit pf zu au".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть ще жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "12 345 !?",
    "one",
    "One  two",
    "a\0b \x1c c\x85 d\xa0e  f　 ",
    " it's  we'll \n\n\n 'd\r\n\tend  ",
    "naïve İstanbul ß 漢字かな 😀👍🏽 é",
    "x <|endoftext|> y<|endoftext|>",
    "a" * 3_000,
    "z" + " " * 3_000 + "z",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key node label bucket block cell part piece size number run page shard slot score kept distance ids total "
    "length offset peers vector license origin steps own count first owner angle n_words n_tokens decoded _slice _salt"
).split() + ["odd.name", "back`tick"]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate sentences and lines of random pseudo-words."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0] for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, optionally extended with lang and source."""
    return create_local_df(
        spark, [(*row, "en", "web")[:3] + (row[3:] or ("web",)) for row in rows], SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (100, generate_text(100, 80), "en", "web")
    return rows + [
        duplicate_row,
        duplicate_row,
        (100, generate_text(101, 80), "en", "web"),
        (None, generate_text(102, 80), None, None),
        (None, None, None, None),
        (-5, generate_text(103, 250_000), "en", None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMNS` that `df` does not already have."""
    return df.select(
        "*",
        *(
            lit("theirs").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_other_columns_unchanged(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that column names are unique and all conflicting columns except `output_columns` are preserved."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    first_row = result_df.first().asDict()
    assert {
        first_row[name] for name in CONFLICTING_COLUMNS if name not in output_columns
    } == {"theirs"}
