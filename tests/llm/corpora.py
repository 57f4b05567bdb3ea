"""Small test corpora. All text here, including the garbled text, is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardwarden.llm.corpus import DOCUMENTS

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "score",
    "kept",
    "host",
    "rank",
    "count",
    "fingerprint",
    "words",
    "tie",
    "_place",
    "a.b",
)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples. Omitted trailing columns are null."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)


def documents(spark, rows):
    return create_df(spark, DOCUMENTS.ddl, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'given' AS `{name}`" for name in CONFLICTING_COLUMNS))


def pad_with_conflicting_columns(rows):
    """Pad the tuples to match the rows of ``with_conflicting_columns(documents(spark, rows))``."""
    return [
        (
            *row,
            *[None] * (len(DOCUMENTS.columns) - len(row)),
            *["given"] * len(CONFLICTING_COLUMNS),
        )
        for row in rows
    ]


def generate_text(
    seed,
    n_words,
    syllables=(
        "ka",
        "to",
        "mer",
        "un",
        "sha",
        "re",
        "vo",
        "den",
        "pa",
        "zu",
        "wen",
        "go",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two WORDS"),
    (
        6,
        "ÉCOLE école    x\u0085\ny \x00 it's ΟΔΟΣ. İ 日本語 \U0001f600\U0001f600, <|endoftext|> 12.5,x",
    ),
    (7, generate_text(7, 60_000)),
    (8, "x" * 20_000),
    (-9, generate_text(9, 80)),
    (-9, generate_text(9, 80)),
    (10, generate_text(10, 70)),
    (10, generate_text(11, 70)),
    (None, generate_text(12, 90)),
    (None, None),
    (2**62, "a \n\n b\n\n"),
]
