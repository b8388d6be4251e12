"""Personal data in texts, also where it is disguised, with exact places in the source.

Mail addresses, IP addresses, card and phone numbers are found twice: in the
text as it stands, and in a normalised copy. Two transducers make that copy:
one replaces lookalike characters one for one, the other rewrites spelled
digits and disguised "at" and "dot" signs and drops invisible characters. The
second one records every edit, so what is found in the copy is mapped back to
the characters of the source it came from.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>"

MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters that look like Latin ones: Cyrillic, then Greek.
LOOKALIKES = dict(zip("АВСЕНІЈКМОРЅТХУавсеіјкморѕтхуһ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοινρ",
                      "ABCEHIJKMOPSTXYabceijkmopstxyh" "ABEZHIKMNOPTYXoivp"))
# Full-width forms of the printable ASCII characters, digits of other scripts, and other signs for dot, hyphen and blank.
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(33, 127)}
LOOKALIKES |= {chr(zero + d): str(d) for zero in (0x660, 0x6F0, 0x966) for d in range(10)}
LOOKALIKES |= dict.fromkeys("。․﹒｡", ".") | dict.fromkeys("‐‑‒–—−﹣", "-") | dict.fromkeys("    　", " ")
LOOKALIKES |= {"﹫": "@"}
TRANSLATED = str.maketrans(LOOKALIKES)
UNUSUAL = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")

# Digits as words: English, German, French, Spanish.
DIGITS = {word: str(value) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for value, word in enumerate(words.split())}
WORD = "|".join(sorted(DIGITS, key=len, reverse=True))
AT, DOT = "at|arroba|arobase|@|&#64;", r"dot|punkt|punto|point|\.|&#46;"
# A few blanks at most belong to a disguise, which also keeps the search linear.
DOTTED = rf"(?:\s{{0,3}}[\[({{<]\s?(?:{DOT})\s?[\])}}>]\s{{0,3}}|\s{{1,3}}(?:dot|punkt|punto|point)\s{{1,3}})"
SITE = rf"(?=[a-z0-9-]{{1,63}}(?:{DOTTED}|\.)[a-z0-9-])"
DISGUISE = re.compile(
    rf"(?P<hidden>[­​-‏⁠﻿]+)"
    rf"|(?P<at>\s{{0,3}}[\[({{<]\s?(?:{AT})\s?[\])}}>]\s{{0,3}}|&\#64;|(?:\s{{1,3}}@\s{{0,3}}|@\s{{1,3}}){SITE})"
    rf"|(?P<bare>\s{{1,3}}(?:at|arroba|arobase)\s{{1,3}}{SITE})"
    rf"|(?P<dot>{DOTTED})"
    rf"|(?P<plus>\bplus\s(?=(?:{WORD}|[0-9])\b))"
    rf"|(?P<digits>\b(?:{WORD})(?:[\s,-]{{1,2}}(?:{WORD}))*\b)"
    r"|(?P<zero>(?<=[0-9])[Oo](?=[0-9]))|(?P<one>(?<=[0-9])[Il](?=[0-9]))", re.IGNORECASE)
# What every disguise has one of, in lower case; texts without it need no second search.
MARKED = re.compile(rf"[­​-‏⁠﻿]|&#(?:64|46);|[\[({{<]\s?(?:{AT}|{DOT})\s?[\])}}>]|\s@|@\s|[0-9][oil][0-9]"
                    rf"|\b(?:dot|punkt|punto|point)\b|\b(?:at|arroba|arobase)\s{{1,3}}{SITE}"
                    rf"|\b(?:{WORD})[\s,-]{{1,2}}(?:{WORD})\b")
FIXED = {"hidden": "", "at": "@", "dot": ".", "plus": "+", "zero": "0", "one": "1"}


class Span(NamedTuple):
    """An identifier and where it lies, in code points; ``end`` is the place after it."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool = False


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def find_mail(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses: the characters before each sign that can belong to a mailbox, and a host with a dot.

    Working back from the sign keeps the search linear on very long words.
    """
    free = 0
    for host in HOST.finditer(text) if "@" in text else ():
        start = host.start()
        while start > free and text[start - 1] in MAILBOX:
            start -= 1
        if start < host.start():
            yield start, host.end()
            free = host.end()


def find_plain(text: str) -> Iterator[Span]:
    """Identifiers in a text as it stands, those of one kind in order and without overlaps."""
    for start, end in find_mail(text):
        yield Span("email", start, end, text[start:end])
    for found in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in found[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and int(p) <= 255 for p in parts):
            yield Span("ip", *found.span(), found[0])
    for kind, pattern, least, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for found in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", found[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                yield Span(kind, *found.span(), found[0])


class Normalised:
    """A text without disguises, and the way back to the source."""

    def __init__(self, source: str):
        plain = source.translate(TRANSLATED) if not source.isascii() and UNUSUAL.search(source) else source
        parts, at, length = [], 0, 0
        # Per edit: where it ends in the copy and in the source, and where it begins in both.
        self.edits: list[tuple[int, int, int, int]] = []
        self.bare: set[int] = set()
        for found in DISGUISE.finditer(plain) if MARKED.search(plain.lower()) else ():
            kind = found.lastgroup
            if kind == "digits":
                new = "".join(DIGITS[w] for w in re.findall(WORD, found[0].lower()))
            else:
                new = FIXED.get(kind, "@")
            parts += [plain[at:found.start()], new]
            begin = length + found.start() - at
            length, at = begin + len(new), found.end()
            self.edits.append((length, at, begin, found.start()))
            if kind == "bare":
                self.bare.add(begin)
        self.text = "".join(parts) + plain[at:]
        self.changed = self.text != source

    def source_place(self, place: int, after: bool) -> int:
        """The place in the source before (or ``after``) the character at ``place`` of the copy."""
        edit = bisect_right(self.edits, place, key=lambda e: e[2]) - 1
        while edit >= 0 and self.edits[edit][0] == self.edits[edit][2] and self.edits[edit][0] == place:
            edit -= 1  # characters dropped right before this one
        if edit < 0:
            dropped = [e for e in self.edits[:1] if e[0] == e[2] == place]
            return (dropped[0][1] if dropped else place) + after
        end, source_end, begin, source_begin = self.edits[edit]
        if place < end:
            return source_end if after else source_begin
        behind = self.edits[edit + 1:]
        skipped = 0
        for e in behind:
            if not e[0] == e[2] == place:
                break
            skipped += e[1] - e[3]
        return source_end + place - end + skipped + after

    def believable(self, span: Span) -> bool:
        """Whether a mail address is more than a sentence with "at" in it."""
        if span.kind != "email":
            return True
        mailbox, _, host = span.value.partition("@")
        if not re.fullmatch("[A-Za-z]{2,}", host.rpartition(".")[2]):
            return False
        if span.start + len(mailbox) not in self.bare:
            return True
        spelled = any(begin > span.start + len(mailbox) and begin < span.end and end - begin == 1
                      for end, _, begin, _ in self.edits)
        return spelled or not mailbox.isalpha()


def find_identifiers(text: str | None) -> list[Span]:
    """All identifiers of a text by kind and place; a null or empty text has none.

    What is found in the text as it stands always stays. What only the
    normalised copy shows is added unless it overlaps one of those.
    """
    source = text or ""
    spans = list(find_plain(source))
    copy = Normalised(source)
    if copy.changed:
        taken: dict[str, list[Span]] = {kind: [s for s in spans if s.kind == kind] for kind in KINDS}
        for span in find_plain(copy.text):
            lead = len(span.value) - len(span.value.lstrip(".-_%+")) if span.kind == "email" else 0
            span = span._replace(start=span.start + lead, value=span.value[lead:])
            start, end = copy.source_place(span.start, False), copy.source_place(span.end - 1, True)
            known = taken[span.kind]
            near = bisect_right(known, start, key=lambda s: s.start)
            clash = any(s.start < end and start < s.end for s in known[max(0, near - 1):near + 1])
            if not clash and not span.value.startswith("@") and copy.believable(span):
                spans.append(Span(span.kind, start, end, span.value, True))
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def identifier_spans(text: Column | str) -> Column:
    """A column of ``SPANS`` with the identifiers of whole texts; null and empty texts have an empty list."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()),
                               ("disguised", pa.bool_())]))

    @F.arrow_udf(SPANS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(([s._asdict() for s in find_identifiers(t.as_py())] for t in texts), kind)

    return search(text)


def mask_identifiers(text: str | None, mask: Callable[[Span], str] = lambda s: f"<{s.kind}>") -> str | None:
    """The text with every identifier replaced; of overlapping ones the first and longest counts."""
    parts, at = [], 0
    for span in sorted(find_identifiers(text), key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at:span.start], mask(span)]
            at = span.end
    return text if text is None else "".join(parts) + text[at:]


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it shows openly, a digest of those places, and all places.

    ``n_disguised`` counts what only the normalised text shows.
    """
    found = read_table(spark, tables_dir, "documents").select("doc_id", identifier_spans("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(spans_text(plain), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"))
