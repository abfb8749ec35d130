"""End-to-end tests for the corpus pipeline. The injected email address is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_documents, collect_row_counts
from touchline.llm.queries import read_table, tokenizer_file


def test_pipeline_output_reflects_every_stage(small, tmp_path):
    spark = small.spark
    docs, labels, benchmark = (
        read_table(spark, small.folder, name)
        for name in ("documents", "labels", "benchmark")
    )
    labelled_df = (
        docs.join(labels, "doc_id").where("n_chars > 1500").dropDuplicates(["text"])
    )
    good_texts = [
        row.text for row in labelled_df.where("quality = 1").orderBy("doc_id").take(3)
    ]
    # With word order reversed, these still pass the quality filter but are not near duplicates.
    clean, contaminated, with_pii = (
        " ".join(reversed(text.split())) for text in good_texts
    )
    injected = {
        -1: clean + " again",
        -2: clean,
        -3: f"{contaminated} {benchmark.first().text}",
        -4: f"{with_pii} jo [at] example [dot] com",
        -5: "".join(f"{word}### " for word in contaminated.split()),
        -6: None,
    }
    injected_df = spark.createDataFrame(
        pa.table({"doc_id": [*injected], "text": [*injected.values()]})
    )
    tables = {"labels": labels, "benchmark": benchmark}
    tables["documents"] = docs.unionByName(
        injected_df.union(injected_df), allowMissingColumns=True
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert result_df.columns == [*docs.columns, "token_ids", "n_tokens", "lossless"]
    assert result_df.count() == len(rows_by_id) > docs.count() / 2
    assert rows_by_id.keys() & injected.keys() == {-2, -4}
    assert rows_by_id[-4].text.endswith(" [EMAIL]")
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    for row in rows_by_id.values():
        assert row.lossless and row.n_chars == len(row.text)
        assert row.n_tokens == len(reference_tokenizer.encode(row.text).ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_without_adding_rows(small, name, stage):
    docs = documents(small.spark, edge_case_documents(), "n_chars kept row text_key")
    result_df = stage(small.spark, docs, small.folder)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    output_counts = collect_row_counts(result_df, "doc_id", "text")
    input_counts = Counter(edge_case_documents())
    assert output_counts <= input_counts
    if name == "quality_rules":
        assert all(len(text.split()) >= 20 for _, text in output_counts)
    else:
        assert (input_counts - output_counts).total() == (name == "ngram_jaccard_join")
