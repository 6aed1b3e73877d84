"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two WORDS",
    "two words",
    "ÉCOLE İstanbul \u212a ß",
    "école İstanbul \u212a ß",
    "no\xa0break\u3000wide\x85space \x00 nul \x1c",
    "日本語のテキストには空白がありません。" * 3,
    "\U0001f30d\U0001f468\u200d\U0001f469 e\u0301 \ufeff\ufffd",
    "12 345 !!! ---",
    "it's <|endoftext|> they'll  'VE  \n\n  end  ",
    "x" * 30_000,
]

# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = [
    *"digest salt salts kept keep_id text_hash count node size shard slot score fingerprint rank piece".split(),
    *["Length", "a.b", "odd `name`"],
]


def generate_words(seed: object, count: int) -> list[str]:
    """Generate random nine-letter words that are effectively unique within and across seeds."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(count)
    ]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones and return the joined text."""
    edited = list(words)
    for index, word in zip(
        random.Random(seed).sample(range(len(edited)), num_edits),
        generate_words(("edit", seed), num_edits),
    ):
        edited[index] = word
    return " ".join(edited)


def generate_templated_texts(count: int) -> list[str]:
    """Simulate generated web pages using a 200-word template with six slots of 30 possible values each."""
    rng = random.Random(count)
    template = generate_words("page", 200)
    slots = {index: generate_words(("slot", index), 30) for index in range(20, 200, 30)}
    choices = [slots.get(index, [word]) for index, word in enumerate(template)]
    return [" ".join(map(rng.choice, choices)) for _ in range(count)]


def generate_prose(
    seed: object,
    num_words: int,
    syllables: Sequence[str] = ("the", "an", "er", "ing", "on", "st", "ly"),
) -> str:
    """Generate sentences of up to ten words in a synthetic language built from ``syllables``."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions from rows whose values are in schema order."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name.lower() not in df.columns
        ),
    )


def write_rows(directory: Path, table: str, df: DataFrame) -> str:
    """Write a DataFrame as a Parquet input table and return its directory."""
    pq.write_table(df.toArrow(), directory / f"{table}.parquet")
    return str(directory)


def read_rows(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
