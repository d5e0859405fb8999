"""Small corpora that the tests of the text operators build."""

import random

from pyspark.sql import types as T

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, place int"


def words(n: int, seed: int) -> list[str]:
    """Random words of three syllables."""
    draw = random.Random(seed)
    return ["".join(draw.choice("bcdfglmnprst") + draw.choice("aeiou") for _ in range(3)) for _ in range(n)]


def rows(texts, first: int = 0):
    """Rows of a documents table with two more columns, whose names some operators use too."""
    return [(i + first, t, "en", f"s{i % 3}", None if t is None else len(t), "x", 7) for i, t in enumerate(texts)]


def documents(spark, found, schema: str = SCHEMA):
    return spark.createDataFrame(found, T.StructType.fromDDL(schema))


ODD = [(None, "a text without an id", None, None, None, None, None), (None, None, None, None, None, None, None),
       (900, None, "en", "s1", None, None, None), (901, "", "en", None, 0, None, 1), (902, " \n\t ", None, "s1", 4, None, 1),
       (903, "same row", "en", "s1", 8, "y", 1), (903, "same row", "en", "s1", 8, "y", 1), (904, "ÀÉ 中文 \U0001f600", "fr", "s2", 6, None, 1),
       (905, "long " * 60_000, "en", "s1", 300_000, None, 1)]
