"""Queries over small made-up tables against brute force, and the cases that single operators have lost before."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from lifeline.llm import html_text, language, queries, simhash, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [a + b for a in ("ba", "ke", "mi", "so", "Tu") for b in ("lan", "ret", "vor#", "nis", "dé")]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 60, 120]))) for _ in range(120)]
    texts += [None, "", " \n ", texts[3], texts[3], "one line here\none line here\n\n", "x" * 50_000]
    return [(i, t, ("aa", "bb", None)[i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(path + "/documents.parquet")
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    return path


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_shards(spark, tables, rows):
    found = by_id(queries.shard_assignment(spark, tables))
    for i, text, _ in rows:
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    sizes = Counter(r["shard"] for r in found.values())
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in found.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_token_checksums_and_round_trip(spark, tables, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files, trips, start = by_id(queries.token_file_checksums(spark, tables)), by_id(queries.bpe_round_trip(spark, tables)), 0
    for i, text, _ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()
        ended = ids + np.array([2], "<u4").tobytes()
        assert tuple(files[i])[1:4] == (start, len(ended) // 4, zlib.crc32(ended))
        assert tuple(trips[i])[1:] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        start += len(ended) // 4


def test_base_scores_of_the_language_model(spark, tables, rows):
    tokens = {i: [w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(t or "")] + [None] for i, t, _ in rows}
    counts = Counter(w for i in tokens if fold(i, 10) for w in tokens[i])
    total = sum(counts.values())
    for i, r in by_id(queries.language_model_scores(spark, tables)).items():
        want = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert r["base_score"] == pytest.approx(want) and r["score"] < 0
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            fold(i, 10) == 0, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)


def test_quality_measures(spark, tables, rows):
    for i, r in by_id(queries.quality_verdicts(spark, tables)).items():
        text = rows[i][1] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert r["base_failed"] == failed and not (failed and r["kept"])


def test_fingerprints_and_groups(spark, tables, rows):
    prints = {}
    for i, text, _ in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    found = by_id(queries.near_duplicate_groups(spark, tables))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in found.items()} == {i: (f"{prints[i]:016x}", min(group[i])) for i in prints}


def test_learned_labels_keep_to_their_folds(spark, tables, rows):
    toxic, langs = by_id(queries.toxicity_scores(spark, tables)), by_id(queries.language_labels(spark, tables))
    assert len(toxic) == len(langs) == len(rows)
    for i, text, _ in rows:
        assert toxic[i]["held_out"] == (fold(i, 5) == 0) and toxic[i]["predicted"] == (toxic[i]["score"] >= 0.5)
        assert langs[i]["held_out"] == (fold(i, 4) == 2) and 0 <= langs[i]["score"] <= 1
        assert (langs[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))


def test_foreign_columns_pass_through(spark):
    names = ["_id", "_text", "_best", "_copies", "in_0", "root", "component_id"]
    rows = [(1, "some words of a text", *names), (1, "some words of a text", *names), (2, "quite other words here now", *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    assert sorted(map(tuple, simhash.one_of_each(docs).collect())) == [rows[0], rows[2]]


def test_equal_texts_keep_all_their_votes(spark):
    rows = [(i, "grimpel zork", int(i % 2)) for i in range(20)] + [(20 + i, f"lan ret vor{'x' * i}", 0) for i in range(20)]  # made-up words
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.drop("text"))
    at = model.names.index("0")
    assert model.votes[at].tolist() == [20, 10] and model.votes.sum(axis=0).tolist() == [40, 10]


def test_languages_with_short_texts_are_learned_and_numbers_are_no_letters(spark):
    rng = random.Random(5)
    make = lambda words: " ".join(rng.choices(words, k=3))
    rows = [(make(["lamo", "teri", "soka"]), "aa") for _ in range(60)] + [(make(["zwux", "grynt", "hjolk"]), "bb") for _ in range(60)]
    docs = spark.createDataFrame(rows + [("½ ② 7", "aa")], "text string, lang string")
    found = language.with_language(docs, language.fit(docs.limit(120), sample=50)).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found[:120]]) > 0.95 and found[120]["lang_pred"] == "und"


def test_articles_keep_linked_titles_formulas_and_marked_words():
    prose = "This is the text of the page and it has many of the words that are in use. " * 4
    page = f"<article><h1><a href=x>A title</a></h1><p>{prose}<math><mi>x</mi></math> is <span class=alert>not</span> here</p>" \
           f"<ul><li><a href=x>One</a><li><a href=x>Two</a></ul></article><div class=ad>Buy</div>"
    assert html_text.main_text(page) == f"A title\n{prose}x is not here"
    blog = f"<div class='widget Blog'><h2>Post</h2><p>{prose}</div><nav>Menu</nav><div class=sidebar><p>{prose}</div>"
    assert html_text.main_text(blog) == f"Post\n{prose.strip()}"
