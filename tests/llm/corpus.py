"""Small test corpora. All texts, credentials and obfuscated insults here are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "ska vin tor eld hav ny berg ul".split(),
    "south": "la mo ri ca bel zo que pa".split(),
    "east": "ко на ви стр ло ми да жи".split(),
}

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity",
    "mix_plan",
    "mixed_source",
    "group",
    "key",
    "fingerprint",
    "row",
    "host",
    "a.b `c`",
)


def prose(rng: random.Random, num_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows whose first fields are `doc_id` and `text`."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, a very long text, a duplicate row and a duplicate ID."""
    rng = random.Random(9)
    duplicate_row = (5, prose(rng, 30), "north", "b")
    return [
        (1, None, "north", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b", "north", None),
        (4, prose(rng, 70_000), "north", "a"),
        duplicate_row,
        duplicate_row,
        (5, prose(rng, 25, "south"), "south", "b"),
        (None, prose(rng, 40, "south"), "south", None),
        (None, None, None, None),
        (-7, "😀 Ünï ÇODE 𐐀𐐨 \x00 <|endoftext|>", "south", "é"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_preserves_conflicting_columns(result: DataFrame) -> None:
    columns = result.toArrow().select(CONFLICTING_COLUMNS).to_pydict()
    assert {name: set(values) for name, values in columns.items()} == {
        name: {name} for name in CONFLICTING_COLUMNS
    }


def values(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(zip(*df.select(key, column).toArrow().to_pydict().values()))
