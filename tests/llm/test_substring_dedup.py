import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_documents,
    random_words,
    collect_row_counts,
)
from tests.test_executor_loss import simulate_executor_loss
from touchline.llm.queries import read_table, repeated_passages
from touchline.llm.substring_dedup import (
    SubstringDedupConfig,
    ReferenceBlock,
    remove_repeated_passages,
)

COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def windows(words: list, width: int) -> list[tuple]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def brute_force_dedup(rows, width: int = 35) -> Counter:
    doc_words = [(text or "").encode().split() for _, text in rows]
    counts = Counter(window for words in doc_words for window in windows(words, width))
    result = Counter()
    for (doc_id, _), words in zip(rows, doc_words):
        starts = [
            i for i, window in enumerate(windows(words, width)) if counts[window] > 1
        ]
        removed_positions = {
            pos for start in starts for pos in range(start, start + width)
        }
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), kept_text.decode()] += 1
    return result


def test_substring_dedup_matches_brute_force(spark):
    shared = random_words(1, 35)
    long_passage = random_words(2, 700)
    texts = [
        random_words(100 + n, 7 * n) + shared + random_words(200 + n, n)
        for n in range(60)
    ]
    texts += [random_words(3, 34) + random_words(seed, 9) for seed in (4, 5)]
    texts += [
        long_passage,
        random_words(6, 11) + long_passage[100:650],
        long_passage[:20] + ["changed"] + long_passage[21:90],
    ]
    texts += [["la"] * 35, ["lo"] * 36, ["li", "lu"] * 500, random_words(7, 40) * 2]
    texts += [
        random_words(8, 50) + random_words(9, 600) + random_words(8, 50),
        [word.upper() for word in shared],
    ]
    rows = [*enumerate(" \n".join(words) for words in texts), *edge_case_documents()]
    result_df = remove_repeated_passages(
        documents(spark, rows, "digest spans row n_words block")
    )
    simulate_executor_loss(spark)
    assert {"odd.`name", "digest", "spans", "row"} < set(result_df.columns)
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_dedup(rows)


@pytest.mark.parametrize(
    "passages", [SubstringDedupConfig(9, 4), SubstringDedupConfig(3, 1)]
)
def test_removes_overlapping_repeats_across_small_blocks(spark, passages):
    rng = random.Random(3)
    alphabet = "ab" if passages.window > 3 else "abcdefghij"
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(0, 40)))) for n in range(30)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), passages)
    expected = brute_force_dedup(rows, passages.window)
    assert collect_row_counts(result_df, *COLUMNS) == expected


def test_query_matches_reference_on_full_table(medium):
    rows = (
        read_table(medium.spark, medium.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*id_and_counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *id_and_counts, kept_text in brute_force_dedup(rows)
    )
    assert (
        collect_row_counts(repeated_passages(medium.spark, medium.folder), "*")
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


_WORDS = st.lists(st.sampled_from([b"a", b"b"]), max_size=60)


@settings(max_examples=500, deadline=None)
@given(_WORDS, st.none() | _WORDS, st.integers(1, 8))
def test_duplicate_spans_cover_exactly_the_repeated_windows(words, other, width):
    reference = words if other is None else other
    counts = Counter(windows(reference, width))
    starts = [
        i
        for i, window in enumerate(windows(words, width))
        if counts[window] > (other is None)
    ]
    spans = ReferenceBlock(reference, width).duplicate_spans(
        words, is_itself=other is None
    )
    covered = [pos for span in spans for pos in range(*span)]
    assert covered == sorted(
        {pos for start in starts for pos in range(start, start + width)}
    )
