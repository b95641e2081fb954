"""The trie of conversation openings against one built turn by turn."""

import random
from collections import defaultdict

from lifeline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def expected(made):
    """(depth, name, parent, members, children, leaves, saved words) of every node, and each sequence's end."""
    members, children = defaultdict(list), defaultdict(set)
    for c, steps in made.items():
        for d in range(len(steps) + 1):
            members[steps[:d]].append(c)
            if d:
                children[steps[:d - 1]].add(steps[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        words = len(node[-1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
    nodes = {(len(x), min(m), min(members[x[:-1]]) if x else None, len(m), len(children[x]), leaves[x], saved[x])
             for x, m in members.items()}
    return nodes, {(c, len(x), min(members[x])) for c, x in made.items()}


def check(spark, made, rows):
    turns = prefix_trie.turns(spark.createDataFrame(rows, SCHEMA))
    nodes, ends = prefix_trie.build(turns, spark.createDataFrame([(c,) for c in made], "sequence long"))
    want, want_ends = expected(made)
    found = [tuple(r) for r in nodes.select("depth", "name", "parent", "n_sequences", "n_children", "n_leaves", "saved_words").collect()]
    assert len(found) == len(want) and set(found) == want
    assert {tuple(r) for r in ends.select("sequence", "depth", "name").collect()} == want_ends


def test_nodes_totals_and_ends_equal_brute_force(spark):
    rng = random.Random(3)
    # made-up turns of few kinds, so that most openings are shared; one is long, some are equal or empty
    made = {c: tuple(rng.choices(["a b", "c"], k=rng.choice([0, 1, 2, 3, 5, 9]))) for c in range(60)}
    made |= {100: ("a b",) * 45, 101: ("a b",) * 44 + ("c",), 102: ("a b",) * 45}
    check(spark, made, [(c, t, "user", text, "x") for c, steps in made.items() for t, text in enumerate(steps)])


def test_nulls_ties_repeated_rows_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 0, "b", "two", None), (1, 0, "a", "one", None), (1, 0, "a", "one", None),
            (2, 5, None, "", None), (None, 0, "a", "lost", None)]
    check(spark, {1: ("", "one", "one", "two"), 2: ("",)}, rows)
    check(spark, {7: (), 8: ()}, [])
    check(spark, {}, [])
