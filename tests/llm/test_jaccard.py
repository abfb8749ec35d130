import random
from collections import Counter
from itertools import combinations

import numpy as np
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
from touchline.llm.components import connected_components
from touchline.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_join,
)
from touchline.llm.queries import near_duplicate_components, read_table
from touchline.llm.signature_tree import SignatureTree
from touchline.llm.texts import Ragged


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(sets: list[set], threshold_pct: int = 75) -> list[frozenset]:
    groups = [frozenset([idx]) for idx in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            for idx in (merged := groups[i] | groups[j]):
                groups[idx] = merged
    return groups


def expected_rows(rows) -> Counter:
    sets = [shingles(text) for _, text in rows]
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min({rows[idx][0] for idx in group} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, group in zip(rows, sets, brute_force_groups(sets))
    )


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    edited = list(words)
    for pos, word in zip(
        random.Random(seed).sample(range(len(edited)), n_edits),
        random_words(seed, n_edits),
    ):
        edited[pos] = word
    return " ".join(edited)


def build_signature_tree(sets: list[set], threshold_pct: int) -> SignatureTree:
    values = np.array([token for tokens in sets for token in sorted(tokens)])
    return SignatureTree(
        Ragged.of_sizes(values, np.array([len(tokens) for tokens in sets])),
        threshold_pct,
    )


@pytest.fixture(scope="module")
def corpus() -> list:
    base_words = random_words(1, 90)
    chain_words = random_words(2, 400)
    boilerplate = random_words(3, 80)
    texts = [apply_random_edits(base_words, n % 4, 100 + n) for n in range(240)]
    texts += [" ".join(chain_words[start : start + 70]) for start in range(0, 330, 8)]
    texts += [" ".join(boilerplate + random_words(500 + n, n)) for n in range(0, 60, 2)]
    # One pair exactly at the Jaccard threshold, and another one shingle below it.
    texts += [
        " ".join(random_words(seed, n))
        for seed, n in ((4, 34), (4, 44), (5, 33), (5, 44))
    ]
    texts += [
        "One  two",
        "one\nTWO",
        "two one",
        "É b",
        "é b",
        "a a a a a",
        "a a a a a a a",
    ]
    ids = random.Random(0).sample(range(-50, 5000), len(texts))
    return [*zip(ids, texts), *edge_case_documents(), (None, " ".join(base_words))]


@pytest.mark.parametrize("tile_shingles", [500_000, 700])
def test_groups_match_brute_force(spark, corpus, tile_shingles):
    docs = documents(spark, corpus, "set_id root n_shingles text_key component_id")
    groups_df = near_duplicate_groups(
        docs, SimilarityConfig(tile_shingles=tile_shingles)
    )
    simulate_executor_loss(spark)
    assert collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == expected_rows(corpus)


@pytest.mark.parametrize("tile_shingles", [500_000, 5_000])
def test_similarity_join_finds_and_counts_all_links(spark, corpus, tile_shingles):
    sets = [frozenset(shingles(text)) for _, text in corpus]
    link_counts, links = Counter(), {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * len(left | right):
            link_counts.update((i, j))
            if left != right:
                links[frozenset((left, right))] = overlap, overlap / len(left | right)

    docs = documents(spark, corpus, "set_id tile met n_links")
    join_result = similarity_join(docs, SimilarityConfig(tile_shingles=tile_shingles))
    simulate_executor_loss(spark)
    assert collect_row_counts(join_result.links, "overlap", "jaccard") == Counter(
        links.values()
    )
    expected = Counter(
        (doc_id, link_counts[idx]) for idx, (doc_id, _) in enumerate(corpus)
    )
    assert (
        collect_row_counts(join_result.link_counts(), "doc_id", "n_links") == expected
    )


def test_query_matches_reference_on_full_table(medium):
    rows = (
        read_table(medium.spark, medium.folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    groups_df = near_duplicate_components(medium.spark, medium.folder)
    assert collect_row_counts(groups_df, "*") == expected_rows(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    words = random_words(1, 100)
    unrelated_text = " ".join(random_words(2, 50))
    min_id_row = (3, apply_random_edits(words, 1, 7))
    rows = [(5, " ".join(words)), min_id_row, min_id_row, (None, " ".join(words))]
    rows += [(5, unrelated_text), (8, ""), (9, None)]
    docs = documents(spark, rows, "row text_key count")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [min_id_row, (5, unrelated_text), (8, ""), (9, None)]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert similarity_join(documents(spark, [])).link_counts().collect() == []


_SETS = st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=30)


@settings(max_examples=300, deadline=None)
@given(_SETS, st.integers(1, 100))
def test_signature_tree_matches_brute_force(sets, threshold_pct):
    group_ids = build_signature_tree(sets, threshold_pct).groups()
    actual = [
        frozenset(np.flatnonzero(group_ids == group_id).tolist())
        for group_id in group_ids
    ]
    assert actual == brute_force_groups(sets, threshold_pct)


def test_signature_tree_matches_brute_force_with_bit_collisions():
    rng = random.Random(1)
    bases = [rng.sample(range(10**6), 8) for _ in range(300)]
    sets = [set(base[start:][:7]) for base in bases for start in (0, rng.randint(1, 2))]
    group_ids = build_signature_tree(sets, 75).groups()
    actual = [
        frozenset(np.flatnonzero(group_ids == group_id).tolist())
        for group_id in group_ids
    ]
    assert actual == brute_force_groups(sets)


def test_near_duplicate_cluster_needs_about_one_comparison_per_set():
    tree = build_signature_tree(
        [set(range(100)) - {n % 100} | {1000 + n} for n in range(2000)], 75
    )
    assert len(set(tree.groups())) == 1
    assert tree.comparisons < 2500


def test_connected_components_maps_chain_and_hub_to_min_node(spark):
    chain = random.Random(2).sample(range(100, 200), 40)
    edges = [*zip(chain, chain[1:]), *((leaf, 900) for leaf in range(500, 600)), (7, 7)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )
    del expected[min(chain)]
    assert collect_row_counts(roots_df, "*") == Counter(expected.items())
