"""Check byte-pair encoding and unigram token counts against the `tokenizers` library."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import documents, edge_case_documents, collect_row_counts
from touchline.llm import queries
from touchline.llm.bpe import (
    BytePairVocabulary,
    SpeculativeEncoder,
    decode_tokens,
    encode_texts,
)
from touchline.llm.pretokens import character_classes, pre_tokenize
from touchline.llm.token_counts import (
    WORD_START,
    UnigramModel,
    ViterbiTrie,
    count_tokens,
)

EDGE_CASE_TEXTS = [
    "I'll say it's 'tis they're ''ve  \n\n  x \t y\u00a0z   ",
    "a<|endoftext|><|endoftext|> b  <|endoftext|>'s <|endoftext",
    "|> 1234567890" + "=" * 999 + " " * 333 + "\r\n",
    "a\u0558a \U00010940 \U0010ffff",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(queries.tokenizer_file("byte_bpe_50k.json")))


@pytest.fixture(scope="module")
def vocabulary() -> BytePairVocabulary:
    return queries.load_bpe_vocabulary()


@pytest.fixture(scope="module")
def classes():
    return character_classes()


@pytest.fixture(scope="module")
def unigram() -> UnigramModel:
    return UnigramModel.from_file(queries.tokenizer_file("piece_bpe_32k.model"))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_encoding_matches_reference_and_round_trips(
    spark, library, vocabulary
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_documents()]
    encoded_df = encode_texts(
        documents(spark, rows, "token_ids n_tokens decoded"), vocabulary
    )
    actual = decode_tokens(encoded_df, vocabulary).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            packed(ids),
            len(ids),
            row.text or "",
        )


def test_decoding_arbitrary_ids_matches_reference(spark, library, vocabulary):
    rng = random.Random(1)
    id_lists = [rng.choices([*range(400), 50256, 60000], k=n) for n in range(200)]
    rows = [*enumerate(map(packed, id_lists)), (-1, None)]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "n long, token_ids binary"), vocabulary
    )
    expected = dict(
        enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    )
    assert dict(decoded_df.select("n", "decoded").collect()) == expected | {-1: ""}


_CHARACTERS = st.sampled_from("  \n\t''strevmld1!é\u00a0\x1c\x85") | st.characters(
    codec="utf-8"
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text(_CHARACTERS), max_size=4))
def test_pre_tokenization_matches_reference(library, classes, texts):
    words, offsets = pre_tokenize(pa.array(texts, pa.string()), classes, ())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert words[start:end].to_pylist() == [text[a:b].encode() for a, b in spans]


def test_speculative_encoding_is_exact_and_merges_only_as_fallback(library, vocabulary):
    rng = random.Random(2)
    encoder = SpeculativeEncoder(vocabulary)
    assert encoder.packed([b" the", b" tokenization"]) == [
        packed([262]),
        packed([11241, 1634]),
    ]
    assert encoder.merged_words == 0
    id_lists = [
        rng.choices(range(rng.choice([300, 3000, 50256])), k=n % 4 + 1)
        for n in range(20_000)
    ]
    actual = encoder.packed(
        [b"".join(vocabulary.tokens[id_] for id_ in ids) for ids in id_lists]
    )
    words = ["".join(map(library.id_to_token, ids)) for ids in id_lists]
    assert actual == [
        packed([token.id for token in library.model.tokenize(w)]) for w in words
    ]
    assert 0 < encoder.merged_words < len(id_lists) / 2


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.from_file(queries.tokenizer_file("word_bpe_49k.json"))


def test_round_trip_query_matches_reference_on_full_table(medium, library):
    expected = Counter()
    for row in queries.read_table(medium.spark, medium.folder, "documents").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(ids), row.text.encode())
        )
        expected[row.doc_id, len(ids), *digests] += 1
    assert (
        collect_row_counts(
            queries.byte_pair_round_trip(medium.spark, medium.folder), "*"
        )
        == expected
    )


@pytest.mark.parametrize("trie_nodes", [750_000, 10])
def test_token_counts_match_reference_unigram_segmentation(spark, unigram, trie_nodes):
    byte_fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = models.Unigram(
        [("<unk>", 0.0), *byte_fallbacks, *unigram.scores.items()], 0, True
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), *edge_case_documents()]
    normalized = [
        (n, f" {text}".replace(" ", WORD_START) if text else "") for n, text in rows
    ]
    expected = Counter((n, len(model.tokenize(text))) for n, text in normalized)
    counts_df = count_tokens(documents(spark, rows, "n_tokens"), unigram, trie_nodes)
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == expected


def test_trie_shares_nodes_for_common_prefixes():
    trie = ViterbiTrie(
        UnigramModel({"▁": -1, "a": -1, "b": -1, "c": -5, "▁ab": -1.5, "bc": -1})
    )
    end_nodes = [trie.insert(word) for word in ("▁ab", "▁abc", "▁abé", "▁ab")]
    assert [trie.counts[node] for node in end_nodes] == [1, 3, 3, 1]
    assert [trie.scores[node] for node in end_nodes] == [-1.5, -3, -16.5, -1.5]
    assert len(trie) == 6


def test_token_count_query_approximates_sentencepiece(small):
    encoder = SentencePieceProcessor(
        model_file=str(queries.tokenizer_file("piece_bpe_32k.model"))
    )
    texts = list(
        queries.read_table(small.spark, small.folder, "documents").toPandas().text
    )
    counts = queries.unigram_token_counts(small.spark, small.folder).toPandas().n_tokens
    assert len(counts) == len(texts)
    assert sum(counts) == pytest.approx(sum(map(len, encoder.encode(texts))), rel=0.05)


def test_empty_input_returns_no_rows(spark, vocabulary, unigram):
    empty_df = documents(spark, [])
    assert decode_tokens(encode_texts(empty_df, vocabulary), vocabulary).collect() == []
    assert count_tokens(empty_df, unigram).collect() == []
