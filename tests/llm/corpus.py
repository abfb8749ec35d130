"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ké lo mü ña po ra si tu va ze".split()


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words varied enough that different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(n_words)
    ]


def edge_case_documents() -> list[Document]:
    """Return nulls, blanks, very long texts and words, unusual whitespace, duplicate rows/ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "solo"),
        (9005, "no\u00a0break\u2003em\x1cfile\x85next \x00nul 😀 汉字 e\u0301"),
        (9006, " ".join(random_words(9006, 200_000))),
        (9007, "x" * 100_000),
        (9008, " ".join(random_words(9008, 60))),
        (9008, " ".join(random_words(9008, 60))),
        (9008, " ".join(random_words(9009, 60))),
        (None, " ".join(random_words(9010, 60))),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], extra_columns: str = ""
) -> DataFrame:
    """Build a documents DataFrame with three partitions and a column name that needs escaping.

    Also adds the space-separated `extra_columns` to test for column name collisions.
    """
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    literal_cols = {
        name: lit("extra") for name in ["odd.`name", *extra_columns.split()]
    }
    return spark.createDataFrame(table).repartition(3).withColumns(literal_cols)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
