"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query returns a compact audit of the operator's output (counts, filter decisions and SHA-256
digests) for comparison across runs or systems.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from touchline.llm.bpe import BytePairVocabulary, encode_texts
from touchline.llm.chat import ChatTemplate, format_conversations
from touchline.llm.compression_quality import CompressionModel, score_quality
from touchline.llm.decontamination import find_contamination
from touchline.llm.frames import join_lookup, materialize
from touchline.llm.jaccard import near_duplicate_groups
from touchline.llm.pii import PII_TYPES, detect_pii
from touchline.llm.quality_rules import NgramModel, evaluate_quality
from touchline.llm.substring_dedup import remove_repeated_passages
from touchline.llm.token_counts import UnigramModel, count_tokens
from touchline.llm.url_filter import filter_urls
from touchline.operators.partitioning import ensure_min_partitions

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of `name` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> BytePairVocabulary:
    return BytePairVocabulary.from_file(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = _texts(spark, data_dir)
    model = NgramModel.train(docs, read_table(spark, data_dir, "labels"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(ensure_min_partitions(docs), model)
    return evaluated_df.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of unobfuscated PII spans, plus all spans as kind:start:end."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(pii_type: str) -> Column:
        return size(F.filter(unobfuscated, lambda span: span["kind"] == pii_type)).cast(
            "long"
        )

    pii_spans = col("personal_data")
    unobfuscated = F.filter(pii_spans, lambda span: ~span["disguised"])
    return detect_pii(ensure_min_partitions(_texts(spark, data_dir))).select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        sha2(serialize_spans(unobfuscated), 256).alias("base_sha256"),
        serialize_spans(pii_spans).alias("spans"),
        (size(pii_spans) - size(unobfuscated)).cast("long").alias("n_disguised"),
    )


def conversation_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format chat records and return digests of the parsed turns and the text included in the loss.

    Each part is parsed without being shuffled. SHA-256 digests of parts cannot be combined, so
    unlike the formatter, this audit collects each multipart conversation into a single row.
    """
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    part_counts = format_conversations(records, template).groupBy("conv_id").count()
    multipart_df = materialize(part_counts.where("count > 1"), "long-conversations")

    def format_and_parse(how: str) -> DataFrame:
        parts = format_conversations(
            join_lookup(records, multipart_df, ["conv_id"], how), template
        )
        return parts.withColumn("turns", template.parse(col("formatted"))).select(
            "conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            length("formatted").cast("long").alias("formatted_chars"),
            array_join(lines, "").alias("listed"),
            array_join(transform(loss_texts, template.unescape), "").alias("learned"),
        )

    def concat_parts(col_name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", col_name)))[col_name], ""
        )

    sum_aggs = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    text_aggs = [concat_parts(name).alias(name) for name in ("listed", "learned")]
    reassembled_df = (
        format_and_parse("left_semi").groupBy("conv_id").agg(*sum_aggs, *text_aggs)
    )
    conversations = (
        format_and_parse("left_anti").drop("part").unionByName(reassembled_df)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("listed", 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component in the near-duplicate graph."""
    components = near_duplicate_groups(ensure_min_partitions(_texts(spark, data_dir)))
    return components.select("doc_id", "n_shingles", "component_id")


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% of documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = _texts(spark, data_dir)
    model = CompressionModel.train(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = score_quality(ensure_min_partitions(docs), model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's BPE token ids and decoded text."""
    docs = ensure_min_partitions(_texts(spark, data_dir))
    return encode_texts(docs, load_bpe_vocabulary(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block decision and the matching rule from `URL_RULES`."""
    rows = array([struct(*map(lit, rule)) for rule in URL_RULES])
    rules = spark.range(1, numPartitions=1).select(
        inline(rows).alias("verdict", "host", "path")
    )
    evaluated_df = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed word count and a digest of its deduplicated text."""
    return remove_repeated_passages(
        ensure_min_partitions(_texts(spark, data_dir))
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, if any."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(ensure_min_partitions(_texts(spark, data_dir)), benchmark)


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece vocabulary."""
    model = UnigramModel.from_file(tokenizer_file("piece_bpe_32k.model"))
    token_counts = count_tokens(ensure_min_partitions(_texts(spark, data_dir)), model)
    return token_counts.select("doc_id", "n_tokens", "log_probability")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
