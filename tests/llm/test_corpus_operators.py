"""Corpus operators on small made-up tables, against brute force or known answers."""

import itertools
import pickle
import random

import numpy as np
import pytest

from lifeline.llm import decontamination, html_text, language, quality, sharding, simhash, suffix_tree, toxicity

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("chunk", [2, 1000])
def test_shards_are_even_gapless_and_repeatable(spark, chunk):
    rows = [(i, "same") for i in range(40)] + [(7, "copy")] * 25 + [(None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = sharding.assign_shards(docs, 4, seed=3, chunk=chunk).collect()
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.assign_shards(docs.repartition(5), 4, seed=3, chunk=chunk).collect()
    place = lambda r: (str(r["doc_id"]), r["shard"], r["slot"])
    assert sorted(map(place, found)) == sorted(map(place, again)) and len(found) == 66
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


@pytest.mark.parametrize("crowded", [0, 3, 200])
def test_links_connect_the_same_fingerprints_as_brute_force(spark, crowded):
    rng, seen = random.Random(5), set()
    for _ in range(12):  # made-up families of near fingerprints, some chained over more than two bits
        x = rng.getrandbits(64)
        for _ in range(12):
            seen.add(x)
            x ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    seen |= {0, 1, 1 << 63, (1 << 64) - 1} | {rng.getrandbits(64) for _ in range(50)}
    root = {x: x for x in seen}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sorted(seen), 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    want = {frozenset(y for y in seen if find(y) == find(x)) for x in seen}
    table = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)),) for x in seen], "fingerprint long")
    groups = {}
    for r in simhash.components(simhash.links(table, crowded)).collect():
        groups.setdefault(r["root"], set()).add(r["node"] % 2 ** 64)
    assert {frozenset(g) for g in groups.values()} == {g for g in want if len(g) > 1}


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(4, long), (2, long), (2, long), (9, long + " end"), (5, "other text here"), (6, None), (7, ""), (None, "alone and new")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], DOCS + ", fingerprint string")
    left = simhash.one_of_each(docs)
    assert left.columns == docs.columns
    kept = [r["doc_id"] for r in left.collect()]
    assert sorted(kept, key=str) == [2, 5, 6, None] or sorted(kept, key=str) == [2, 5, 6, 9, None]


def test_unrelated_documents_with_null_or_equal_ids_all_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b", "c", "d")]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[3]), (None, texts[3])]
    left = simhash.one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[:4], key=str)


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices("a b c d Über".split(), k=n))
    docs = [(i, text(60)) for i in range(30)] + [(30, None), (31, ""), (31, "a, b. C")]
    items = [(f"i{k}", text(7)) for k in range(8)] + [("short", "A b c"), ("none", "..."), ("null", None)]
    want = {}
    for at, (_, t) in enumerate(docs):
        w, hit, names = decontamination.words(t), set(), set()
        for name, item in items:
            q = decontamination.words(item)
            size = min(5, len(q))
            for j in range(len(q) - size + 1 if size else 0):
                for i in range(len(w) - size + 1):
                    if w[i:i + size] == q[j:j + size]:
                        hit |= set(range(i, i + size))
                        names.add(name)
        want[at] = (len(w), len(hit), names)
    table = spark.createDataFrame([(at, t) for at, (_, t) in enumerate(docs)], DOCS)
    bench = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (1 << 20, 40):  # one block, then several
        found = decontamination.match_items(table, bench, width=5, block_bytes=block_bytes) \
            .withColumn("hit", decontamination.covered("matches")).collect()
        assert {r["doc_id"]: (r["n_words"], r["hit"], {m["item_id"] for m in r["matches"]}) for r in found} == want


def test_proximity_allows_other_words_between():
    lists = [np.array([0, 10, 20]), np.array([2, 11, 29])]
    assert [x.tolist() for x in decontamination.phrase_starts(lists)] == [[10], [12]]
    assert [x.tolist() for x in decontamination.phrase_starts(lists, slop=1)] == [[0, 10], [3, 12]]


def test_main_text_of_pages(spark):
    prose = "This is the text of the page and it has many of the words that are in use. " * 4
    page = f"""<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><header>Site</header>
        <div class="cookie notice">We use cookies</div><article><h1>Title &amp; more</h1><p>{prose}<p>Short<br>line
        <div class="comments"><p>{prose}</div></article><form>Name <input></form><script>var x = "<p>no</p>"</script>
        <footer>Bye</footer></body>"""
    rows = [(1, page, "k"), (2, None, "k"), (3, "", "k"), (4, "<<p>broken <b", "k"), (5, "<div>" * 5000 + "x", "k")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert found[1] == f"Title & more\n{prose.strip()}\nShort line" and found[2] == found[3] == "" and len(found) == 5


def test_pages_keep_their_article_in_any_markup_and_language():
    prose = "This is the text of the page and it has many of the words that are in use. " * 4
    for around in ("content-sidebar-wrap", "no-sidebar", "sidebar"):
        page = f"<div class='{around}'><article><p>{prose}</article></div><div class=sidebar><article>Teaser</article></div>"
        assert html_text.main_text(page) == prose.strip()
    polish = "Wczoraj wieczorem mieszkańcy miasta spotkali się przed ratuszem, aby porozmawiać o nowym moście. "
    for n in (1, 4):
        assert html_text.main_text(f"<ul><li><a href=x>Strona</a></ul><div><p>{polish * n}</div>") == (polish * n).strip()


def test_repeated_words_and_measures():
    words = [b"%d" % i for i in range(10)]
    assert quality.repeated_words(words + [b"x"] + words) == 20 and quality.repeated_words(words) == 0
    assert quality.measures("a b\n\na b\n \n#é") == (5, 6, 1, 1, 0) and quality.measures(None) == (0, 0, 0, 0, 0)


def _sentences(rng, words, n):
    return " ".join(rng.choices(words, k=n))


def test_quality_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = [a + b for a in ("ba", "ke", "mi", "so", "tu") for b in ("lan", "ret", "vor", "nis", "dam", "pel")]
    rude = ["zorkhead", "blugface", "grimpel"]  # made-up insults for the test
    docs, labels = [], []
    for i in range(400):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = _sentences(rng, plain + rude * (2 if toxic else 0), 60)
        docs.append((i, text.replace(" ", "%% ") if bad else text))
        labels.append((i, int(not bad), int(toxic)))
    table = spark.createDataFrame(docs, DOCS)
    known = spark.createDataFrame(labels[:300], "doc_id long, quality int, toxic int")
    odd = table.union(spark.createDataFrame([(900, None), (901, ""), (902, "x")], DOCS))
    judged = {r["doc_id"]: r for r in quality.judge(odd, quality.fit(table, known)).collect()}
    assert all(judged[i]["kept"] == bool(labels[i][1]) for i in range(300, 400)) and not judged[900]["kept"]
    scored = {r["doc_id"]: r for r in toxicity.with_toxicity(odd, toxicity.fit(table, known)).collect()}
    assert all((scored[i]["toxicity"] >= 0.5) == bool(labels[i][2]) for i in range(300, 400)) and scored[900]["toxicity"] < 0.5
    assert scored[300]["evidence"][0]["toxic"] == 1


def test_quality_learns_from_every_labelled_text(spark):
    # made-up texts, more of them than 20,000; the good ones with capital letters are a fifth of the good texts
    docs = spark.range(60_000).selectExpr("id as doc_id", "case when id % 2 = 0 then '%%%% %%%%' when id % 10 = 1 then 'BALAN KERET' else 'balan keret' end as text")
    model = quality.fit(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality"))
    counts = {text: 1 + n * quality.bins(text.encode()).tolist().count(b) for text, n in (("BALAN KERET", 6_000), ("balan keret", 24_000), ("%%%% %%%%", 30_000))
              for b in quality.bins(text.encode())[:1]}
    ratio = {text: model.ratios[quality.bins(text.encode())[0]] for text in counts}
    good, raw = 30_000 * 8 + quality.BINS, 30_000 * 8 + 30_000 * 6 + quality.BINS
    for text in ("BALAN KERET", "balan keret"):
        assert ratio[text] == pytest.approx(np.log(counts[text] / good) - np.log(counts[text] / raw))
    assert model.score("%%%% %%%%") < model.threshold < min(model.score("BALAN KERET"), model.score("balan keret"))


def test_threshold_weighs_the_documents_of_each_score():
    scores = np.array([0.0, 1.0, 2.0])
    assert quality.best_threshold(scores, np.array([5, 4, 1]), np.array([0, 10, 90])) == 0.5
    assert quality.best_threshold(scores, np.array([5, 400, 1]), np.array([0, 1, 99])) == 1.5
    assert quality.best_threshold(scores, np.zeros(3), np.array([0, 1, 99])) == -np.inf


def test_few_trusted_documents_are_found_as_many_are(spark):
    table = spark.createDataFrame([(i, f"text {i}") for i in range(6)], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    found = quality._trusted(table, labels)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 3]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_terms_become_python_objects_only_where_texts_are_scored(spark):
    table = spark.createDataFrame([(i, f"lorem ipsum {'dolor' * i}") for i in range(6)], DOCS)
    model = toxicity.fit(table, spark.createDataFrame([(i, i % 2) for i in range(6)], "doc_id long, toxic int"))
    stored = pickle.dumps(model)
    assert "numbers" not in vars(model)
    assert pickle.loads(stored).score(["lorem ipsum"]) == model.score(["lorem ipsum"])
    assert len(pickle.dumps(model)) == len(stored)


def test_copy_of_a_labelled_text_finds_it(spark):
    rng = random.Random(9)
    # made-up texts; the toxic ones have no word in common
    docs = [(i, _sentences(rng, ["lan", "ret", "vor", "nis", "dam"], 30)) for i in range(60)] + [(60 + i, f"grimpel{i * 'x'} zork{i * 'y'}") for i in range(3)]
    table = spark.createDataFrame(docs, DOCS)
    model = toxicity.fit(table, spark.createDataFrame([(i, int(i >= 60)) for i in range(63)], "doc_id long, toxic int"))
    found = {r["doc_id"]: r["evidence"] for r in toxicity.with_toxicity(table, model).collect()}
    assert all(e[0]["similarity"] == pytest.approx(1, abs=1e-6) for e in found.values())
    assert all(found[i][0]["doc_id"] == str(i) for i in range(60, 63))


def test_nearest_examples_equal_a_full_comparison():
    rng = random.Random(8)
    rows = [(str(i), i % 2, {t: rng.randint(1, 3) for t in rng.sample(range(30), 4)}) for i in range(500)]
    model = toxicity.NearestExamples({b"%d" % t: t for t in range(30)}, rows, k=9)
    dense = np.zeros((len(model.keys), 30))
    for at, key in enumerate(model.keys):
        t, w = model.vector(key)
        dense[at, t] = w
    for at in range(0, 400, 17):
        want = np.sort(dense @ dense[at])[::-1][:9]
        assert np.allclose([s for s, _ in model.nearest(model.keys[at])], want)


def test_language_gradients_and_labels(spark):
    model = language.ByteTagger(["x", "y"], hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    codes, target = np.random.default_rng(0).integers(97, 100, (5, 4)), np.array([0, 1, 1, 0])
    sizes = np.full(4, 5)
    loss = lambda: -np.log(model.probabilities(model.states(codes, sizes, "f"), model.states(codes, sizes, "b"))[:, target, range(4)]).mean()
    grads = model.gradients(codes, target)
    for name, at in (("uf", (4, 1)), ("xb", (7, 98)), ("of", (0, 2)), ("ub", (1, 0))):
        weight, step = model.weights[name], 1e-2
        old = weight[at]
        weight[at] = old + step
        up = loss()
        weight[at] = old - step
        assert (up - loss()) / (2 * step) == pytest.approx(grads[name][at], abs=2e-4)
        weight[at] = old
    rng = random.Random(1)
    sets = {"aa": ["lamo", "teri", "soka"], "bb": ["zwux", "grynt", "hjolk"]}
    rows = [(_sentences(rng, sets[k], 40), k) for k in sets for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, None), ("12 !", "aa")], "text string, lang string")
    found = language.with_language(docs, language.fit(docs, sample=50)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found[:120]) and [r["lang_pred"] for r in found[120:]] == ["und", "und"]


def test_copies_of_one_text_do_not_fill_the_language_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language.ByteTagger, "train", lambda self, windows, target: seen.append((windows, target)))
    rows = [("z" * 60, "aa")] * 300 + [(c * 60, k) for k, letters in (("aa", "bcdefghij"), ("bb", "klmno")) for c in letters]
    language.fit(spark.createDataFrame(rows, "text string, lang string"), sample=400)
    windows, target = seen[0]
    assert 0 < (windows[target == 0][:, 0] == ord("z")).mean() < 0.2


def test_suffix_tree_is_a_distribution_and_learns(spark):
    rng = random.Random(6)
    # words in a fixed order, which a unigram model cannot use
    texts = [" ".join((["banana", "bandana", "cab"] * 11)[start:start + 30]) for start in rng.choices(range(3), k=80)]
    grams, n = np.unique(suffix_tree.byte_grams([t.encode() + b"\n" for t in texts]), return_counts=True)
    levels = [(np.full(len(grams), k), grams & suffix_tree._MASKS[k + 1], n) for k in range(suffix_tree.DEPTH + 1)]
    tree = suffix_tree.build(*(np.concatenate(x) for x in zip(*levels, strict=True)))
    unseen = 256 - (tree.width - 2)
    table = 10.0 ** tree.log10.reshape(-1, tree.width)[:, :-1]
    assert np.allclose(table[:, :-1].sum(axis=1) + table[:, -1] * unseen, 1, atol=1e-3)
    long = " ".join(texts * 3).encode() + b"\n"
    state, total = 0, 0.0
    for _ in range(suffix_tree.DEPTH):
        state = tree.next[state + tree.codes[10]]
    for byte in long:
        at = state + tree.codes[byte]
        total, state = total + float(tree.log10[at]), tree.next[at]
    assert tree.score([b"\n", long])[1] == pytest.approx(total, rel=1e-6)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(90, None), (91, "")], DOCS)
    rows = {r["doc_id"]: r for r in suffix_tree.score(docs, suffix_tree.fit(docs)).collect()}
    assert all(rows[i]["score"] > rows[i]["base_score"] for i in range(80)) and rows[90]["n_tokens"] == 1
    assert suffix_tree.score(docs, suffix_tree.fit(docs.limit(0))).count() == 82
