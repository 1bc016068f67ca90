"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es of".split(),
    "bb": "sch ung ein keit ber ü ach tz pf ver ie ö".split(),
    "cc": "eau é oi ment que elle aux ier ç tre ou è".split(),
}

# Texts that tend to break byte-level code.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12345 !!!",
    "naïve é \U0001f600\U0001f600 中文 İstanbul nbsp   wide\x00nul",
    "a  b\n\nc \n d\r\ne\x0bf\x0cg\n",
    "don't 'tis it's <|endoftext|> x'll",
    "z" * 3000,
]

# Column names that the operators also use, to test for name collisions.
_CLASHING_COLUMNS = "version row score count length ids spans matches language digest salt stratum kept _draw _salt".split()


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace up to `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng.random(), 1) + "q"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("the caller's own") for name in _CLASHING_COLUMNS}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_cols: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text and string `extra_cols`, plus the clashing columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ["text", *extra_cols.split()]),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def awkward(texts: Iterable[str | None]) -> list[tuple[int | None, str | None]]:
    """Number the texts from 0 and append edge cases, a very long text, a duplicate of row 0 and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(-1, 120_000)]))
    return [*rows, rows[0], (None, "a row that has no id at all")]


def drop_null_ids(rows: Iterable[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]
