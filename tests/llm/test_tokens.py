import base64
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nimbostar.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    pretokenize,
    vocabulary_path,
)
from nimbostar.llm.pair_merging import PairMerger
from nimbostar.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import final_plan, collect_rows, table, collect_sorted_tuples

A, B, C = b"abc"
RANKS = {(B, C): 0, (A, A): 1, (A, B): 2, (258, C): 3, (257, 257): 4, (C, 257): 5}
MERGER = PairMerger(range(256), RANKS, range(256, 262))


def merged_by_search(piece: bytes) -> list[int]:
    tokens = list(piece)
    while candidates := [
        (RANKS[pair], position)
        for position, pair in enumerate(pairwise(tokens))
        if pair in RANKS
    ]:
        rank, position = min(candidates)
        tokens[position : position + 2] = [256 + rank]
    return tokens


def generate_stress_texts() -> list[str | None]:
    rng = random.Random(1)
    unicode_chars = [
        chr(code) for code in range(0x33500) if not 0xD800 <= code < 0xE000
    ]
    unicode_text = "".join(
        f"a{character}'s 1{character}'t" for character in unicode_chars
    )
    long_pieces = [
        "a" * 30_000,
        "".join(rng.choices("abcdefgh", k=20_000)),
        " " * 5000 + "x",
        "=-" * 4000,
    ]
    return [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 200_000, 10**7)),
        unicode_text,
        *long_pieces,
    ]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=40), max_size=8), st.sampled_from([1, 40]))
def test_pair_merger_matches_naive_leftmost_lowest_rank_merge(texts, copies):
    pieces = [text.encode() for text in texts] * copies
    assert MERGER.merge(pa.array(pieces, pa.binary())).to_pylist() == [
        *map(merged_by_search, pieces)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\x1c\x85\xa0\u1680\u2003\u3000'sя1.", max_size=12),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([SPLIT_PATTERN, r"\S+\s*|\s+"]),
)
@example(["a  ", "b", "", " ", "c  d"], SPLIT_PATTERN)
def test_pretokenize_matches_regex_findall_on_each_text(texts, pattern):
    pieces, piece_indices = pretokenize(pa.array(["left out", *texts])[1:], pattern)
    actual = [
        [pieces[index].as_py().decode() for index in indices]
        for indices in piece_indices.to_pylist()
    ]
    assert actual == [regex.findall(pattern, text) for text in texts]


def test_whole_tokens_exclude_vocabulary_entries_unreachable_by_merges(spark):
    counter = TokenCounter([b"a", b"bc", b"ab", b"abc"], MERGER)
    assert counter.whole_tokens.to_pylist() == [b"a", b"bc", b"ab"]
    counts = count_tokens(
        documents(spark, [(1, "ab"), (2, "abc"), (2, "abc"), (None, "é")]),
        counter,
        limit=1,
    )
    assert collect_sorted_tuples(counts) == [
        (None, 2, 2, True),
        (1, 2, 1, False),
        (2, 3, 2, True),
        (2, 3, 2, True),
    ]
    assert count_tokens(documents(spark, []), counter, limit=1).isEmpty()


def test_token_counts_match_tokenizers_library(spark, tokenizer_folder):
    path = vocabulary_path("byte_bpe_50k.json", tokenizer_folder)
    texts = generate_stress_texts()
    reference_tokenizer = Tokenizer.from_file(path)
    counts = count_tokens(
        documents(spark, [*enumerate(texts)]), TokenCounter.from_file(path), limit=1024
    )
    expected = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    ]
    assert collect_sorted_tuples(counts, "doc_id", "n_tokens") == [*enumerate(expected)]


def test_rejects_non_byte_level_tokenizer(tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.from_file(vocabulary_path("word_bpe_49k.json", tokenizer_folder))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer_folder, name):
    path = vocabulary_path(name, tokenizer_folder)
    texts = generate_stress_texts()
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    reference_tokenizer = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = collect_rows(
        BytePairCodec.from_file(path).tokenize(documents(spark, [*enumerate(texts)]))
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected_ids = reference_tokenizer.encode_ordinary(text)
        assert np.array_equal(np.frombuffer(row["packed_ids"], "<u4"), expected_ids)
        assert (row["n_tokens"], row["decoded"]) == (len(expected_ids), text.encode())


def test_columns_encode_and_decode_without_a_shuffle(spark):
    codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"xyz": 258}
    )
    docs_df = documents(spark, [(None, "abab"), (1, "xyz"), (1, "xyz"), (2, None)])
    encoded_df = docs_df.select("doc_id", codec.encode("text").alias("ids"))
    assert collect_sorted_tuples(encoded_df) == [
        (None, [256, 256]),
        (1, [258]),
        (1, [258]),
        (2, []),
    ]
    assert "Exchange" not in final_plan(encoded_df)
    assert codec.tokenize(documents(spark, [])).isEmpty()

    ids_df = table(
        spark,
        "n int, ids array<int>",
        [*enumerate([[256, 195], [], None, [257], [-1], [999], [97, None]])],
    )
    decoded = [
        value
        for _, value in collect_sorted_tuples(
            ids_df.select("n", codec.decode("ids").alias("bytes"))
        )
    ]
    assert decoded == [b"ab\xc3", b"", b"", None, None, None, None]
