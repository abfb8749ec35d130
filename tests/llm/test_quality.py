"""Tests for both quality classifiers and their shared sampling and calibration code."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_words,
    collect_row_counts,
)
from touchline.llm.compression_quality import CompressionModel, score_quality
from touchline.llm.quality_rules import NgramModel, drop_low_quality, evaluate_quality
from touchline.llm.queries import compression_scores, quality_verdicts, read_table
from touchline.llm.training import Calibration, SampleLimits, labelled_sample, sigmoid

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_metrics(text: str | None) -> tuple:
    words = WORD.findall(text := text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeats = len(
        {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    )
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 20 or 100 * n_repeats > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


@pytest.fixture(scope="module")
def labelled(large):
    return tuple(
        read_table(large.spark, large.folder, name) for name in ("documents", "labels")
    )


@pytest.fixture(scope="module")
def ngram_model(labelled) -> NgramModel:
    docs, labels = labelled
    return NgramModel.train(docs, labels.where("doc_id % 2 = 0"))


def test_metrics_match_reference(spark, ngram_model):
    ngram = random_words(1, 8)
    texts = ["a\nb\na\n\n\n \n \na\r\na", "#*$%&|<>!? é", " ".join(["go"] * 9)]
    texts += [" ".join(random_words(2, n)) for n in (19, 20)]
    texts += [
        " ".join(ngram + ["x"] + ngram + ["y"] + ngram + random_words(3, n))
        for n in (53, 54)
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result_df = evaluate_quality(
        documents(spark, rows, "n_words kept P_GOOD"), ngram_model
    )
    assert collect_row_counts(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (i, *expected_metrics(t)) for i, t in rows
    )
    assert result_df.where(
        "kept AND base_failed OR NOT p_good BETWEEN 0 AND 1"
    ).isEmpty()


def test_ngram_model_is_accurate_and_calibrated_on_held_out_rows(labelled, ngram_model):
    docs, labels = labelled
    held_out_df = evaluate_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), ngram_model
    )
    scored_pdf = held_out_df.select(
        "quality", "kept", "base_failed", "p_good"
    ).toPandas()
    assert scored_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.995
    assert scored_pdf.query("quality == 0").kept.mean() < 0.02
    assert scored_pdf.p_good.mean() == pytest.approx(
        scored_pdf.quality.mean(), abs=0.02
    )


def test_quality_filter_preserves_input_columns(spark, labelled, ngram_model):
    docs, labels = labelled
    good_text = (
        docs.join(labels, "doc_id").where("quality = 1 AND n_chars > 2000").first().text
    )
    input_df = documents(spark, [(1, good_text), (1, good_text), (2, None)], "kept row")
    filtered_df = drop_low_quality(input_df, ngram_model)
    assert collect_row_counts(filtered_df, "*") == Counter(
        {(1, good_text, "extra", "extra", "extra"): 2}
    )


def test_rules_query_matches_reference_on_full_table(small):
    rows = (
        read_table(small.spark, small.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = quality_verdicts(small.spark, small.folder)
    assert collect_row_counts(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (i, *expected_metrics(t)) for i, t in rows
    )


def test_compression_model_is_accurate_and_calibrated_on_held_out_rows(large, labelled):
    scored_pdf = (
        compression_scores(large.spark, large.folder)
        .join(labelled[1], "doc_id")
        .toPandas()
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scored_pdf.doc_id
    ]
    assert list(scored_pdf.predicted) == list(scored_pdf.score >= 0.3)
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.03
    )


def test_held_out_labels_do_not_affect_scores(small, tmp_path):
    spark = small.spark
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, small.folder, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, small.folder, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_row_counts(compression_scores(spark, d), "*")
        for d in (small.folder, tmp_path)
    )
    assert before == after


def test_compression_scores_for_edge_cases_depend_only_on_text(spark, labelled):
    model = CompressionModel.train(*labelled)
    scored_rows = score_quality(
        documents(spark, edge_case_documents(), "score predicted"), model
    ).collect()
    assert len(scored_rows) == len(edge_case_documents())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    text_scores = {(row.text or "", row.score) for row in scored_rows}
    assert len(text_scores) == len(dict(text_scores))


@pytest.mark.parametrize("labels", [[], [(n, 1) for n in range(9)]])
def test_keeps_all_rows_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, [(n, " ".join(random_words(n, 30 + n))) for n in range(12)])
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    assert collect_row_counts(
        evaluate_quality(docs, NgramModel.train(docs, labels)), "kept"
    ) == {(True,): 12}
    scored_df = score_quality(docs, CompressionModel.train(docs, labels))
    assert collect_row_counts(scored_df, "predicted") == {(1,): 12}


def test_empty_input(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert evaluate_quality(docs, NgramModel.train(docs, labels)).collect() == []
    assert score_quality(docs, CompressionModel.train(docs, labels)).collect() == []


def test_sample_respects_limits_and_skips_null_or_conflicting_labels(spark):
    rows = [(1, "both ways"), (2, "null label"), (3, "x" * 99), (4, None), (5, "fine")]
    rows += [(None, "no id")]
    labels = [
        (1, 0),
        (1, 1),
        (2, None),
        (3, 1),
        (4, 0),
        (5, 1),
        (5, 1),
        (None, 1),
        (6, 1),
    ]
    docs = documents(spark, rows, "quality")
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    sample = labelled_sample(docs, labels, SampleLimits(rows=9, text_bytes=50))
    assert sorted(zip(sample.texts.to_pylist(), sample.good)) == [
        ("", False),
        ("fine", True),
    ]
    duplicates_df = documents(spark, [(5, "fine")] * 50)
    assert len(labelled_sample(duplicates_df, labels, SampleLimits(rows=3)).texts) == 3


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    scores = rng.normal(5, 2, 20_000)
    calibration = Calibration.fit(
        scores, rng.random(len(scores)) < sigmoid(1.5 * scores - 6)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (1.5, -6), rel=0.05
    )
