"""Small, fully synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_COLUMNS = (
    "key bucket slot lane count size label line start length ids words term position shard kept "
    "digest paths removed id host declared votes score row dropped_id n_tokens"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  padded \x0b\x0c with  space\r\n",
    "Ünï ÇÖDÉ İ ſ ΟΔΟΣ 世界 🙂 a b  c\u0085 d\x00e ▁ mark",
    "specials <|endoftext|> a  <|startoftext|> <s> </s> it's 3.14, e.g., ...",
]


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words. With a large vocabulary, different seeds share no passages."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_edge_case_rows(long_words: int = 60_000) -> list[Row]:
    """Build rows with repeated edge-case and long texts, duplicate rows and IDs, and extreme IDs."""
    long_text = " ".join(generate_words(900, long_words))
    shared_text = " ".join(generate_words(901, 40))
    return [
        *enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text, long_text + " end"], 9000
        ),
        *[(9100, shared_text)] * 2,
        (9101, "first version"),
        (9101, "second version"),
        (None, shared_text),
        (-(2**63), shared_text),
        (2**63 - 1, shared_text),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        3
    )
    return docs_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def documents(rows: Iterable[Row]) -> dict[int, str]:
    """Map each non-null document ID to its text, ordered by ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
