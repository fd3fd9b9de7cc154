"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df

SCHEMA = "doc_id long, text string, lang string, source string"
STOP_WORDS = ["the", "of", "and", "to", "in", "is", "it", "as"]
SYLLABLES = [
    "ba",
    "den",
    "ri",
    "sol",
    "mu",
    "tek",
    "lo",
    "van",
    "pi",
    "gor",
    "ne",
    "sha",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "size",
    "kept",
    "shard",
    "input_0",
    "node",
    "label",
    "count",
    "key",
    "leaks",
    "a.b",
]


def generate_text(seed: object, length: int) -> str:
    """Generate sentences in which about a third of the words are stop words."""
    rng, words = random.Random(str(seed)), []
    for i in range(length):
        is_stop_word = rng.random() < 0.35
        word = (
            rng.choice(STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return [
        (9001, None, "en", "a"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c ", "en", "a"),
        (9004, "one", "xx", None),
        (9005, "Ünï 😀 çödé x y\nÜnï 😀 çödé x y\n\n \n ", "en", "b"),
        (None, generate_text("no id", 70), "en", "b"),
        (None, None, None, None),
        (9006, generate_text("long", 80_000), "en", "a"),
        (9007, "x" * 100_000, "en", "b"),
        (9008, generate_text("twice", 60), "en", "b"),
        (9008, generate_text("twice", 60), "en", "b"),
        (9008, generate_text("same id", 60), None, "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose column name collisions."""
    docs = create_metadata_df(spark, rows, SCHEMA).repartition(partitions)
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "en", "a") for doc_id, text in enumerate(texts)]
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
