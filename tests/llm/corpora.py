"""Small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "1234 ... 5678",
    "Ünïcödé ΣΊΣΥΦΟΣ 漢字かな\u3000交じり 🙂\u00a0 e\u0301 İ\u2028 \x85 \x00\x1c end ",
    "z" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row spans score group ids class_id fingerprint part version word x label content left"


def vocabulary(rng: Random, syllables: str, size: int = 400) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    ]


_WORDS = vocabulary(Random(0), "ta re mi so lu an er in ko ba de fo")


def words(rng: Random, num_words: int, vocab: list[str] = _WORDS) -> list[str]:
    return rng.choices(vocab, k=num_words)


def generate_text(rng: Random, num_words: int, vocab: list[str] = _WORDS) -> str:
    """Generate `num_words` words of random text, split into sentences and lines."""
    parts, is_sentence_start = [], True
    for word in words(rng, num_words, vocab):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame in up to three partitions, with extra columns to test name collisions."""
    column_names = [field.split()[0] for field in schema.split(",")]
    arrow_types = [
        pa.int64() if "long" in field else pa.string() for field in schema.split(",")
    ]
    rows = [dict(zip(column_names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(zip(column_names, arrow_types)))
    )
    extra_cols = (
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMN_NAMES.split(), "dotted.name"]
    )
    return df.coalesce(3).selectExpr("*", *extra_cols)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")
