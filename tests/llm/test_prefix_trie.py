"""The trie of conversation beginnings against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from epipanel.llm.prefix_trie import prefix_nodes, turn_sequences


def all_beginnings(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for beginning in members:
        if beginning:
            children[beginning[:-1]] += 1
    for beginning, convs in members.items():
        for d in range(len(beginning) + 1):
            leaves[beginning[:d]] += not children[beginning]
            saved[beginning[:d]] += (len(convs) - 1) * (len(beginning[-1][1]) if beginning else 0)
    rows = set()
    for b, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(b))
        rows.add((min(convs), len(b), min(members[b[:-1]]) if b else None, len(convs), children[b], leaves[b], saved[b],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container", [1000, 7, 1])
def test_nodes_match_a_dictionary(spark, container):
    # Made-up chats: one that many repeat, a long shared beginning, chats that end inside others, odd rows.
    greeting = [("user", "hi"), ("assistant", "hello é")]
    chats = {i: greeting + [("user", f"question {i % 5}"), ("assistant", f"answer {i % 9}")][:i % 4] for i in range(40)}
    chats |= {100 + i: [("user", "same"), ("assistant", "again")] for i in range(30)}
    chats |= {200 + i: [("system", f"rule {k}") for k in range(12)] + [("user", str(i % 6))] * (i % 3) for i in range(20)}
    chats |= {-5: [("", "")], 300: [("user", "x" * 5000)]}
    rows = [(c, k if k else None, role or None, text or None, "clash") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string").repartition(5)
    got = [tuple(r) for r in prefix_nodes(turn_sequences(table), container).collect()]
    assert len(got) == len(set(got)) and set(got) == all_beginnings(chats)


def test_chats_without_turns_belong_to_the_root(spark):
    sequences = spark.createDataFrame([(3, [], []), (4, [], [])], "conv_id long, turns array<binary>, chars array<int>")
    nothing = hashlib.sha256(b"3,4").hexdigest()
    assert [tuple(r) for r in prefix_nodes(sequences).collect()] == [(3, 0, None, 2, 0, 1, 0, nothing)]
    assert prefix_nodes(sequences.where("conv_id > 9")).count() == 0
