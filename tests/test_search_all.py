"""Match-all clauses at every level against a direct evaluation, with counts and best hits from the unlisted form."""

import random

from lifeline.operators import search as S

from helpers import CLAUSE_SCHEMA, clause, memory_index, persons_df


def direct(clauses, titles, parent=None):
    """{id: score} of one level; None when it has no clause that counts."""
    hits, musts, shoulds = dict.fromkeys(titles, 0.0), 0, {i: 0 for i in titles}
    for _, c, p, occur, kind, _, value, *_, boost in clauses:
        if p != parent:
            continue
        if kind == "all":
            found = dict.fromkeys(titles, boost)
        elif kind == "group":
            found = {i: s * boost for i, s in direct(clauses, titles, c).items()}
        else:
            found = {i: boost for i, t in titles.items() if any(w.startswith(value) for w in t.split())}
        if occur == "must_not":
            hits = {i: s for i, s in hits.items() if i not in found}
            continue
        musts += occur == "must"
        for i, s in found.items():
            shoulds[i] += occur == "should"
            if i in hits:
                hits[i] += s
        if occur == "must":
            hits = {i: s for i, s in hits.items() if i in found}
    return {i: s for i, s in hits.items() if musts or shoulds[i]}


def test_all_clauses_anywhere(spark, monkeypatch):
    rng = random.Random(7)
    titles = {i * 3: " ".join(rng.choices(["ada", "bea", "cyd", "dan"], k=2)) for i in range(40)}
    index = memory_index(spark, persons_df(spark, [(i, t, [t], None, None, None, None) for i, t in titles.items()]))
    queries = {}
    for q in range(60):
        rows, groups = [], [None]
        for c in range(rng.randint(1, 6)):
            kind = rng.choice(["all", "prefix", "prefix", "group"])
            rows.append(clause(q, c, kind, rng.choice("abcd") if kind == "prefix" else None, parent=rng.choice(groups),
                               occur=rng.choice(["must", "should", "should", "must_not"]), boost=float(rng.randint(1, 4))))
            if kind == "group":
                groups.append(c)
        queries[q] = rows
    table = spark.createDataFrame([r for rows in queries.values() for r in rows], CLAUSE_SCHEMA)
    want = {(q, i): s for q, rows in queries.items() for i, s in direct(rows, titles).items()}
    assert {(r["query_id"], r["id"]): r["score"] for r in S.search(table, index).collect()} == want
    found = S.find(table, index)
    assert found.where("id is null").count() > 5
    counts = {r["query_id"]: r["total_hits"] for r in S.count_hits(found, table, index.persons).collect()}
    assert counts == {q: sum(k[0] == q for k in want) for q in queries}
    first = S._with_first_others
    monkeypatch.setattr(S, "_with_first_others", lambda m, p, k: first(m, p, k, read=2))  # several readings
    top = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in S.top_hits(found, index.persons, 4).collect()}
    assert top == {(q, n): (i, s) for q in queries for n, (s, i) in enumerate(
        sorted(((s, i) for (p, i), s in want.items() if p == q), key=lambda x: (-x[0], x[1]))[:4], 1)}
