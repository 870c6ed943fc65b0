import json
import struct

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from staywatch.llm import queries
from staywatch.llm.bpe import BacktrackingEncoder, BoundedCache
from staywatch.llm.tokenization import NON_LATIN_PATTERN, Tokenizer, decode, encode
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.brute_force import sha256
from tests.llm.texts import documents, make_edge_case_rows, with_clashing_columns

SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXT_FRAGMENTS = [
    *SPECIAL_TOKENS,
    "'s",
    "'LL",
    " ",
    "\n",
    "İ",
    "ΟΣ",
    "e\u0301",
    "aaa",
    "!!",
    "12",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, tokenizer_folder):
    path = tokenizer_folder / request.param
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


def reference_encode_decode(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_tokenizers_match(tokenizer, reference, text):
    ids, decoded = reference_encode_decode(reference, text)
    assert tokenizer.encode_packed(pa.array([text])) == [
        struct.pack(f"<{len(ids)}I", *ids)
    ]
    assert tokenizer.decoder.decode(
        pa.array([ids], pa.list_(pa.int32()))
    ).to_pylist() == [decoded]


def test_sample_corpus_matches_reference_tokenizer(
    spark, corpus_folder, corpus_rows, tokenizer_folder
):
    reference = tokenizers.Tokenizer.from_file(
        str(tokenizer_folder / "word_bpe_49k.json")
    )
    expected = []
    for doc_id, text in corpus_rows("documents", "doc_id", "text"):
        ids, decoded = reference_encode_decode(reference, text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert_same_rows(queries.token_digests(spark, corpus_folder), expected)


@settings(max_examples=300, deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from(TEXT_FRAGMENTS)
        | st.text(max_size=6)
        | st.text("abehlnst.", max_size=30)
    )
)
def test_arbitrary_text_matches_reference_tokenizer(both, pieces):
    assert_tokenizers_match(*both, "".join(pieces))


def test_all_fast_path_characters_match_reference_tokenizer(both):
    for character in NON_LATIN_PATTERN.sub("", "".join(map(chr, range(0x3000)))):
        assert_tokenizers_match(
            *both,
            f"{character}a{character}1{character}!{character} '{character}{character}",
        )


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=15),
    st.text("ab", min_size=1, max_size=40),
)
def test_backtracking_matches_naive_bpe_for_any_merge_list(candidate_pairs, word):
    vocab, merges = ["a", "b"], []
    for left, right in candidate_pairs:
        left = left % len(vocab)
        right = right % len(vocab)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    ids = [vocab.index(letter) for letter in word]
    while matches := [
        (merged_id, i)
        for *pair, merged_id in merges
        for i in range(len(ids))
        if ids[i : i + 2] == pair
    ]:
        merged_id, i = min(matches)
        ids[i : i + 2] = [merged_id]
    assert BacktrackingEncoder({"a": 0, "b": 1}, merges).encode(word) == ids


def test_encodes_and_decodes_edge_case_rows(spark, both):
    tokenizer, reference = both
    decoded_df = decode(
        encode(
            with_clashing_columns(documents(spark, make_edge_case_rows())), tokenizer
        ),
        tokenizer,
    )
    expected = [
        (doc_id, *reference_encode_decode(reference, text), "kept")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "decoded", "score"), expected
    )
    assert encode(documents(spark, []), tokenizer).collect() == []


def test_decode_skips_invalid_token_ids(spark, both):
    tokenizer, reference = both
    df = create_local_df(
        spark,
        [([5, None, 10**6, -1, 200, 700],), ([],), (None,)],
        "token_ids array<int>",
    )
    assert_same_rows(
        decode(df, tokenizer).select("decoded"),
        [(reference.decode([5, 200, 700]),), ("",), (None,)],
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    spec = json.loads((tokenizer_folder / "word_bpe_49k.json").read_text())
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spec | {"pre_tokenizer": {"type": "Whitespace"}})


def test_cache_stays_within_capacity():
    cache = BoundedCache(lambda x: x**2, capacity=3)
    assert [cache[x] for x in range(10)] == [x**2 for x in range(10)] and len(
        cache
    ) <= 3


def test_cache_capacity_limits_total_key_weight():
    cache = BoundedCache(str.upper, capacity=10, weigh=len)
    for word in ["a", "b", "c", "d", "longer", "longest", "e"]:
        assert cache[word] == word.upper() and sum(map(len, cache)) <= 10
    assert list(cache) == ["longest", "e"]
