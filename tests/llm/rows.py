"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# The last columns have names that operators use inside.
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int, kept boolean, size int, hash int, content int, path int, id int"


def words(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(n))


def odd_texts() -> list[tuple[int, str | None]]:
    """Texts of all kinds: NULL, empty, blank, repeated, periodic, shared passages, other scripts."""
    base, passage = words(200, 1), words(90, 2)
    near = base.split(" ")
    near[100] = "changed"
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, base), (6, base), (7, f"  {base}\n"), (8, " ".join(near)),
        (9, f"{words(40, 3)}\n{passage}\n{words(40, 4)}"), (10, f"{words(50, 5)} {passage} {words(30, 6)}"),
        (11, "ab " * 700), (12, "x" * 3000), (13, "it's 12½ é́ß 👍🏽 <|endoftext|> 文字列　です " * 40), (14, words(3000, 7)), (15, words(120, 8)),
        (15, words(120, 8)),
    ]


def documents(spark: SparkSession, texts: list[tuple[int, str | None]]) -> DataFrame:
    rows = [(i, t, ("en", None, "de")[i % 3], ("a", "b", None)[i % 3], None if i % 2 else 5, False, 1, 2, 3, 4, 5) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)
