"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the previous stage's output and the directory containing the `documents`,
`labels` and `benchmark` tables. All stages except the last preserve their input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from touchline.llm.bpe import encode_texts
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.frames import materialize, sanitize_text
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.pii import redact_pii
from touchline.llm.quality_rules import NgramModel, drop_low_quality
from touchline.llm.queries import load_bpe_vocabulary, read_table
from touchline.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The classifier is trained on the labelled documents in `sf_dir`, independently of `docs`.
    """
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_low_quality(docs, NgramModel.train(*training_dfs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Blank texts are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. Null texts are kept with a null count."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the tokens decode back to the text).

    Null text is treated as empty and produces no tokens.
    """
    encoded_df = encode_texts(docs, load_bpe_vocabulary(), round_trip=True)
    return encoded_df.withColumn("lossless", col("decoded") == sanitize_text()).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder of documents, labels and benchmark as <table>.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
