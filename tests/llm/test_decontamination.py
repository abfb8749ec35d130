"""The benchmark questions in these tests are synthetic."""

from collections import Counter

import pytest

from tests.building import settings
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_words,
    collect_row_counts,
)
from touchline.llm import decontamination
from touchline.llm.decontamination import drop_contaminated, find_contamination
from touchline.llm.queries import benchmark_contamination, read_table

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to school with {}. After lunch {} runs {} {} more than {} did. "
    "How far has {} gone by the evening?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "miles", "Ben", "Ana", 2, "miles", "Ben", "Ana"
)
PASSAGE = random_words(1, 60)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, " ".join(PASSAGE)),
        (3, "which planet has no moon"),
    ]
    items += [(4, None), (5, ""), (6, "solo"), (7, "1 2 3 5 8 13 21 34 55")]
    items += [(None, " ".join(random_words(2, 20)))]
    return spark.createDataFrame(items, BENCHMARK_SCHEMA)


@pytest.mark.parametrize("limits", [(9999, 9999), (0, 9999), (0, 0)])
def test_detects_copies_and_consistent_reparameterisations(
    spark, benchmark, monkeypatch, limits
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", limits[0])
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", limits[1])
    clean = (False, (), False)
    copied = (True, (1,), False)
    reparameterised = (True, (1,), True)
    cases = {
        ORIGINAL_QUESTION: copied,
        ORIGINAL_QUESTION.lower().replace(".", " ;\n"): copied,
        ORIGINAL_QUESTION.upper(): copied,
        QUESTION_TEMPLATE.format(
            "Zoé", "1,250.5", "km", "Raj", "Zoé", "six", "km", "Raj", "Zoé"
        ): reparameterised,
        QUESTION_TEMPLATE.format(
            "Ben", 3, "miles", "Ana", "Ben", 2, "miles", "Ana", "Ben"
        ): reparameterised,
        QUESTION_TEMPLATE.format(
            "Zoé", 9, "km", "Raj", "Kim", 8, "kg", "Lee", "Max"
        ): clean,
        QUESTION_TEMPLATE.format(
            "Zoé", 9, "km", "Zoé", "Zoé", 8, "km", "Zoé", "Zoé"
        ): clean,
        " ".join(PASSAGE[20:33]): (True, (2,), False),
        " ".join(PASSAGE[20:32]): clean,
        " ".join([*PASSAGE[:9], "inserted", *PASSAGE[9:18], ORIGINAL_QUESTION]): (
            True,
            (1, 2),
            False,
        ),
        "Which planet has no moon?": (True, (3,), False),
        "1 2 3 5 8 13 21 34 55": (True, (7,), False),
        "9 8 7 6 5 4 3 2 1 0": clean,
        " ".join(random_words(2, 20)): (True, (), False),
    }
    texts = [
        [*random_words(50 + n, 30), text, *random_words(90 + n, n)]
        for n, text in enumerate(cases)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = Counter((n, *outcome) for n, outcome in enumerate(cases.values()))
    expected.update((doc_id, *clean) for doc_id, _ in edge_case_documents())
    docs = documents(
        spark, rows + edge_case_documents(), "item_id tokens contaminated hash"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        results = find_contamination(docs, benchmark).collect()
    actual = (
        (r.doc_id, r.contaminated, tuple(r.item_ids), r.reparameterised)
        for r in results
    )
    assert Counter(actual) == expected


def test_rows_with_duplicate_ids_are_filtered_independently(spark, benchmark):
    clean_rows = [(1, "plain"), (1, "plain"), (None, "plain"), (2, None)]
    contaminated_rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
    ]
    docs = documents(spark, clean_rows + contaminated_rows, "row text_key")
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(clean_rows)


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_query_finds_exact_matches_and_no_unrelated_items(medium):
    def read_words_by_id(table_name: str) -> dict[int, list[str]]:
        rows = read_table(medium.spark, medium.folder, table_name).collect()
        return {row[0]: row.text.split() for row in rows}

    def get_ngrams(words: list[str], n: int) -> set[tuple]:
        return set(zip(*(words[offset:] for offset in range(n))))

    docs = read_words_by_id("documents")
    items = read_words_by_id("benchmark")
    result_df = benchmark_contamination(medium.spark, medium.folder)
    matches = {
        (row.doc_id, item) for row in result_df.collect() for item in row.item_ids
    }
    doc_texts = {doc: " ".join(words) for doc, words in docs.items()}
    exact_matches = {
        (doc, item)
        for item in items
        for doc in docs
        if " ".join(items[item]) in doc_texts[doc]
    }
    assert exact_matches and exact_matches <= matches
    assert all(
        get_ngrams(docs[doc], 8) & get_ngrams(items[item], 8) for doc, item in matches
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
