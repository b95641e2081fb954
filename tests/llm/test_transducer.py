"""The BPE transducer writes the ids of the tiktoken library for every kind of text, in bounded memory."""

import os
import random

import pytest
import tiktoken

from lifeline.llm import queries, transducer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["a", "ab", "the", " ", "  ", "\n", "\t", "é", "日本", "1", "²", "!", "$$", "<|endoftext|>", "'s", "\r\n", "😀", "ACGT", "\x00", "\xa0", "\x1c", "\x85", "==="]


@pytest.fixture(scope="module")
def ranks():
    with open(FILE, "rb") as file:
        return transducer.read_ranks(file.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=transducer.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("max_states", [400_000, 50])
def test_ids_equal_the_library(ranks, library, max_states):
    rng = random.Random(1)
    bpe = transducer.BpeTransducer(ranks, max_states=max_states, remembered=100)
    letters = [chr(c) for c in (*range(0x20, 0x250), *range(0x3040, 0x3100))]
    for parts in (PARTS, ["a", "b", "th", "e", "in", "g"], letters):
        for _ in range(200):
            text = "".join(rng.choices(parts, k=rng.choice([0, 3, 30, 300])))
            assert bpe.encode(text).tolist() == library.encode_ordinary(text)
    assert len(bpe.branches) <= max_states


def test_tokens_are_written_before_the_text_ends(ranks):
    bpe = transducer.BpeTransducer(ranks)
    bpe.transduce("abcdefghijklmnop".encode() * 2_000)
    assert max(len(tokens) for branches in bpe.branches for tokens, _ in branches) < 20


def test_vocabulary_with_tokens_that_merges_never_make():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258, b"aa": 259, b"aaa": 260, b"xyz": 261}
    bpe = transducer.BpeTransducer(ranks, pattern=r"(?s).+")
    library = tiktoken.Encoding("small", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    for n in range(1, 200):
        text = "".join(rng.choices("aabcxyz", k=n % 12 + 4))
        if "xyz" not in text:  # the library looks a whole piece up before it merges
            assert bpe.transduce(text.encode()) == library.encode_ordinary(text)


def test_characters_may_be_spread_over_chunks():
    token_of = {b: bytes([b]) for b in range(256)}
    data = "aé日😀".encode()
    assert "".join(transducer.stream_text([[b] for b in data], token_of)) == "aé日😀"
    assert list(transducer.stream_text([[0xE6, 0x97], [0x41], [0xF0]], token_of)) == ["", "�A", "", "�"]


def test_null_empty_long_repeated_and_clashing_columns(spark, library):
    rows = [(1, None, "x"), (2, "", "y"), (3, "word " * 50_000, "z"), (3, "word " * 50_000, "z"), (4, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids string")
    found = transducer.encode(docs, FILE, decoded_as="back").collect()
    assert [r["back"] for r in found] == [r[1] or "" for r in rows]
    assert [r["token_ids"] for r in found] == [library.encode_ordinary(r[1] or "") for r in rows]
    assert transducer.encode(docs.limit(0), FILE).count() == 0


def test_round_trip_of_a_table(spark, scratch_dir, library):
    import hashlib

    rows = [(1, "Some text, ünd more."), (2, None), (2, ""), (None, "a  b\n c")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch_dir + "/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in rows:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(text or "")))
    assert sorted(map(tuple, queries.transducer_round_trip(spark, scratch_dir).collect()), key=str) == sorted(want, key=str)
