"""Helpers for building small test corpora. All words and texts are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.words import WORD_PATTERN
from stationcast.session import create_small_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "row",
    "key",
    "size",
    "copies",
    "score",
    "count",
    "host",
    "n_words",
    "matches",
    "a.`b",
)


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 11)))
        for _ in range(num_words)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def words_of(content: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, content or "")


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_df(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})
