"""Small test corpora. All texts, IDs and credentials are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = "ka lo mi ren tus ab ek or un is pel dra".split()

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = """row key hash word bits salt rank content digest count size slot spans meets
    score label fingerprint mask value length start offset ids block shard Data a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text with a skewed word distribution, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "Two  WORDS"),
    (6, "ÉCOLE école 𝒳 😀 no-break\x00nul em"),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(8, 40)),
    (-9, generate_text(9, 40)),
    (2**62 + 1, generate_text(9, 40)),
    (None, generate_text(9, 40)),
    (None, generate_text(10, 40)),
    (None, None),
    (11, generate_text(11, 60_000)),
    (12, "x" * 100_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows, with extra columns that operators must tolerate."""
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "source": lit(None).cast("string"),
        "notes": create_map(lit("k"), lit(1)),
    }
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of `(doc_id, label)` rows."""
    records = [{"doc_id": doc_id, "label": label} for doc_id, label in rows]
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in `columns`."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def split_ascii_words(text: str | None) -> list[bytes]:
    """Lowercase and split text as bytes, so only ASCII case and whitespace rules apply."""
    return (text or "").encode().lower().split()


def null_last(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending, with nulls last."""
    return doc_id is None, doc_id or 0
