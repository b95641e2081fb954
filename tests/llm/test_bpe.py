"""Encoding agrees with the tokenizers library on every kind of text, also where it is cut and joined."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lifeline.llm import bpe, token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "ab", "the", " ", "  ", "\n", "\t", "é", "日本", "1", "²", "!", "$$", "<|endoftext|>", "'s", "\r\n", "😀", "ACGT", "\x00", "\xa0"]


@pytest.mark.parametrize("parts", [PARTS, ["a", "b", "th", "e", "in", "g"]])
def test_ids_equal_the_library_with_short_leaves(parts):
    rng = random.Random(1)
    definition = bpe.read_definition(FILE)
    encoder, library = bpe.BpeEncoder(definition, long_piece=50, leaf=7), Tokenizer.from_file(FILE)
    texts = ["".join(rng.choices(parts, k=rng.choice([0, 3, 30, 300]))) for _ in range(400)]
    for text, packed in zip(texts, encoder.encode(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert bpe.decoded(packed, bpe.token_bytes(definition)) == library.decode(ids, skip_special_tokens=False)


def test_null_empty_long_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "word " * 50_000, "z"), (3, "word " * 50_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, token_ids string")
    found = bpe.encode(docs, FILE, decoded_as="back").collect()
    assert [r["back"] for r in found] == ["", "", rows[2][1], rows[2][1]]
    assert bpe.decode(bpe.encode(docs, FILE), FILE).select("decoded").collect()[2][0] == rows[2][1]
    assert bpe.encode(docs.limit(0), FILE).count() == 0


@pytest.mark.parametrize("encoding", token_files.ENCODINGS)
def test_token_files_keep_order_and_ids(spark, scratch_dir, encoding):
    docs = spark.createDataFrame([(5, "five"), (1, None), (3, "a b"), (3, "a b"), (None, "none")], "doc_id long, text string")
    token_files.write_token_files(docs, scratch_dir + "/t", FILE, end_id=2, encoding=encoding, parts=3)
    rows = sorted(token_files.checksums(spark, scratch_dir + "/t").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 3, 3, 5]
    ends = np.cumsum([r["n_tokens"] for r in rows])
    assert [r["start"] for r in rows] == [0, *ends[:-1].tolist()]
    ids = {r["doc_id"]: r["ids"] for r in spark.read.parquet(scratch_dir + "/t").collect()}
    assert ids[1] == [2] and ids[5] == Tokenizer.from_file(FILE).encode("five").ids + [2]
