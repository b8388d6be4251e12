"""Personal data: plain identifiers against a direct search, disguises mapped back to their source."""

from __future__ import annotations

import random
import re
import string

import pytest

from epipanel.llm import pii

# Made-up identifiers and sentences; no address, card or number is real.
DISGUISED = [
    ("mail jane.roe [at] post [dot] example [dot] com today", "email", "jane.roe [at] post [dot] example [dot] com", "jane.roe@post.example.com"),
    ("write to anna at example dot org please", "email", "anna at example dot org", "anna@example.org"),
    ("аnna@exаmple.com", "email", "аnna@exаmple.com", "anna@example.com"),
    ("x ｊohn＠example．com x", "email", "ｊohn＠example．com", "john@example.com"),
    ("jo​hn@exam​ple.com", "email", "jo​hn@exam​ple.com", "john@example.com"),
    ("call plus one five five five two three four five six seven eight ok", "phone",
     "plus one five five five two three four five six seven eight", "+15552345678"),
    ("so four one one one 1111 1111 1111 it is", "card", "four one one one 1111 1111 1111", "4111 1111 1111 1111"),
    ("4O11 1111 1111 1112 x", "card", "4O11 1111 1111 1112", "4011 1111 1111 1112"),
    ("host 192 dot 168 dot one dot one.", "ip", "192 dot 168 dot one dot one", "192.168.1.1"),
]


def direct(text: str) -> list[tuple]:
    """The plain identifiers by the patterns themselves, without any care for speed."""
    found = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                          ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                          ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, *m.span()))
    return found


def test_plain_identifiers_match_the_patterns():
    rng = random.Random(3)
    parts = ["@", ".", "-", " ", "+", "_", "%", "1", "42", "255", "256", "007", "a", "b.c", "@d.e", "10.0.0.1", "4111111111111111",
             "+1 (555) 010-9999", "(", "é", "\n", "me@x.example"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert [(s.kind, s.start, s.end) for s in pii.find_plain(text)] == direct(text), text


@pytest.mark.parametrize("text, kind, source, value", DISGUISED)
def test_disguises_map_back_to_their_source(text, kind, source, value):
    spans = pii.find_identifiers(text)
    assert [(s.kind, text[s.start:s.end], s.value, s.disguised) for s in spans if s.kind == kind] == [(kind, source, value, True)]


def test_ordinary_sentences_hold_nothing():
    for text in ("look at example.com now", "one or two at most. Three dot four", "we met at noon", "version 1.2.3", None, "", "@", "+"):
        assert pii.find_identifiers(text) == []


def test_plain_spans_stay_beside_disguised_ones():
    text = "a at b.c@example.org, joe (at) example (dot) org"
    spans = pii.find_identifiers(text)
    assert [(text[s.start:s.end], s.disguised) for s in spans] == [("b.c@example.org", False), ("joe (at) example (dot) org", True)]
    assert pii.mask_identifiers(text) == "a at <email>, <email>"
    assert pii.mask_identifiers(None) is None


def test_very_long_words_take_linear_time():
    for text in ("x" * 300_000, "7" * 300_000, "a@" * 100_000, "one " * 100_000, " " * 300_000 + "x", "at" + " " * 300_000 + "at"):
        assert pii.find_identifiers(text) == []


def test_column_keeps_the_callers_rows(spark):
    rows = [(1, "to me@x.example"), (2, None), (3, ""), (3, ""), (None, "".join(string.printable))]
    found = spark.createDataFrame(rows, "kind long, text string").withColumn("spans", pii.identifier_spans("text"))
    assert sorted((r.kind or 0, r.text, len(r.spans)) for r in found.collect() if r.text is not None) == [
        (0, string.printable, 0), (1, "to me@x.example", 1), (3, "", 0), (3, "", 0)]
