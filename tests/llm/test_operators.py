"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from epipanel.llm import (chat, decontamination, exact_dedup, html_text, ngram_join, packing, quality, sharding, shingles,
                          toxicity, warc)

BLANKS = re.compile(r"[\x20\x09-\x0D]+")
# Made-up texts: copies, near copies, blanks, a null, repeated rows and a long text.
WORDS = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "te") for b in ("r", "ns", "ld", "pa", "é", "st")]


def made_up(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [made_up(i, 60 + i) for i in range(40)]
    texts += [texts[3], texts[3].replace(" ", "\t\n"), texts[5] + " tail", texts[6].upper(), "", None, " ", "two words",
              "two words", made_up(99, 30_000), "x" * 50_000]
    rows = [(i, t, i % 3, "clash") for i, t in enumerate(texts)] + [(3, texts[3], 0, "clash"), (None, "no id", 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, _row int, kept string").repartition(5)


def brute_groups(texts: dict, words: int, similarity: float) -> dict:
    """Smallest linked id by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        w = [x for x in BLANKS.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if x]
        sets[i] = {tuple(w[a:a + words]) for a in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and both >= similarity * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_exact_duplicates_match_grouping_by_text(docs):
    rows = exact_dedup.mark_duplicates(docs).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[BLANKS.sub(" ", r.text or "")].append(r)
    for text, same in groups.items():
        ids = [r.doc_id for r in same]
        keep = None if None in ids else min(ids)
        assert {(r.keep_id, r.group_size, r.text_digest) for r in same} == {
            (keep, len(same), hashlib.sha256(text.encode()).hexdigest())}
        assert sum(r.kept for r in same) == 1
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_columns_with_helper_names_keep_their_values(spark):
    names = ["_id", "_row", "_digest", "_keep", "_copies", "_first", "_variant", "_group", "_size", "_at", "_tie", "_part", "_place",
             "_start", "_number", "row_number", "component", "id", "n", "first", "row"]
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names)
    for ids in (range(6), [1, 1, None, None, 2, 3]):
        rows = [(i, made_up(400 + k % 4, 60), *[f"{n} {k}" for n in names]) for k, i in enumerate(ids)]
        docs = spark.createDataFrame(rows, schema)
        given = Counter(rows)
        marked = exact_dedup.mark_duplicates(docs)
        assert Counter(tuple(r)[:len(rows[0])] for r in marked.select(*docs.columns, "kept").collect()) == given
        shards = sharding.assign_shards(docs, ["doc_id", "text"], 3)
        assert Counter(tuple(r) for r in shards.select(docs.columns).collect()) == given
        for kept in (exact_dedup.drop_duplicates(docs), ngram_join.drop_near_duplicates(docs)):
            found = [tuple(r) for r in kept.collect()]
            assert kept.columns == docs.columns and len(found) == 4 and not Counter(found) - given


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aa"), (4, "bb"), (5, "c")], "doc_id long, text string")
    marked = exact_dedup.mark_duplicates(rows, digest=lambda text: F.char_length(text).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in marked.collect()} == {
        1: (1, 2), 3: (1, 2), 2: (2, 2), 4: (2, 2), 5: (5, 1)}


def test_no_state_store_stays_open_after_exact_deduplication(spark, docs):
    exact_dedup.drop_duplicates(docs)
    stores = spark._jvm.org.apache.spark.sql.execution.streaming.state.RocksDBMemoryManager
    assert stores.getNumRocksDBInstances(True) == 0


def test_near_duplicates_match_brute_force(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    assert got == brute_groups(texts, 5, 0.8) | {None: (1, None)}


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_own_text(spark):
    text, other, leak, clean = (made_up(i, 60) for i in range(300, 304))
    rows = [(None, f"{text} end"), (1, text), (2, other), (2, f"{text} tail"), (None, leak), (3, leak + " x"), (3, clean)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = ngram_join.drop_near_duplicates(docs)
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[2], rows[5], rows[6]}
    items = spark.createDataFrame([(0, leak)], "item_id long, text string")
    assert {tuple(r) for r in decontamination.drop_contaminated(docs, items).collect()} == {*rows[:4], rows[6]}


def test_near_duplicates_of_a_small_table_take_few_jobs(spark):
    # Each job leaves threads and buffers in the driver, so many short ones fill its memory.
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words), " ".join(words + ["more"]), " ".join(words[::-1]), " ".join(words), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    context = spark.sparkContext
    context.setJobGroup("few-jobs", "near duplicates")
    try:
        rows = ngram_join.near_duplicates(docs).collect()
        jobs = len(context.statusTracker().getJobIdsForGroup("few-jobs"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4}
    assert 0 < jobs <= 75, jobs


def test_tree_bound_loses_no_similar_set():
    rng = np.random.default_rng(1)
    base = np.sort(rng.integers(0, 2**63, 300).astype(np.uint64))
    sets = []
    for _ in range(120):
        kept = base[rng.random(300) > rng.random() * 0.15]
        sets.append(np.unique(np.concatenate([kept, rng.integers(0, 2**63, int(rng.integers(0, 25))).astype(np.uint64)])))
    share = ngram_join.Fraction("0.85")
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    points = np.array([np.bincount((sets[i] >> np.uint64(57)).astype(int), minlength=128) for i in order])
    tree = ngram_join.CountTree(points, sizes[order])
    for at, i in enumerate(order):
        found = {order[j] for j in tree.search(points[at], sizes[i], share)}
        assert {j for j in range(len(sets)) if ngram_join.similar_sets(sets[i], sets[j], share)} <= found


def test_packing_keeps_every_token_once(docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    known = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id <> 3"), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    texts, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
    for r in docs.where("doc_id <> 3").collect():
        ids = [i for _, part in sorted(texts[r.doc_id]) for i in part]
        assert ids == known.encode(r.text or "", add_special_tokens=False).ids + [0]
    for spans in windows.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024


def test_ids_are_those_of_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    known = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = packing.load_encoding(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "tabs\t\t x\n\n\n y  ", "é\u00a0\u00a0 z",
                 *[f"a{blank * 100_001}{end}" for blank in (" ", "\n", " \n\t") for end in ("", "b", "<|endoftext|>", " 1")]):
        assert packing.encode(encoding, text) == known.encode(text, add_special_tokens=False).ids
    assert packing.encode(encoding, " " * 3_000_000 + "x") == [220] * 2_999_999 + encoding.encode(" x")


def test_best_fit_takes_the_tightest_window():
    windows = packing.best_fit_decreasing([60, 50, 40, 30, 20], 100)
    assert sorted(sorted(w) for w in windows) == [[0, 2], [1, 3, 4]]


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    rng = random.Random(5)
    pages = [(i, f"http://e.example/{i}", bytes(rng.randrange(256) for _ in range(rng.randrange(3000)))) for i in range(60)]
    pages += [(100, None, b"a" * 1500), (101, "http://e.example/x", b"a" * 1500), (102, "u", b"a"), (103, "u", b"a"),
              (104, "u", None), (105, "u", b"\x1f\x8b\x08WARC/1.1\r\n" * 200)]
    df = spark.createDataFrame(pages, "page_id long, url string, payload binary").repartition(3)
    planned = warc.plan_revisits(df, "page_id", "payload")
    warc.write_warc(planned.select(F.col("page_id").cast("string").alias("record_id"), F.col("url").alias("target_uri"),
                                   "payload", "digest", F.col("refers_to").cast("string").alias("refers_to")), str(tmp_path))
    for split in (997, 1 << 20):
        rows = {int(r.record_id): r for r in warc.read_warc(spark, str(tmp_path), split).collect()}
        assert rows[100].refers_to == "101" and rows[100].payload is None and rows[100].record_type == "revisit"
        assert {i: bytes(r.payload) for i, r in rows.items() if i != 100} == {i: p or b"" for i, _, p in pages if i != 100}
        assert {i: r.target_uri for i, r in rows.items()} == {i: u for i, u, _ in pages}
        assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {
            i: (len(p or b""), hashlib.sha1(p or b"").hexdigest()) for i, _, p in pages}


def test_archives_carry_missing_ids_and_count_damaged_records(spark, tmp_path):
    rng = random.Random(6)
    pages = [(f"p{i}" if i % 3 else None, None, bytes(rng.randrange(256) for _ in range(2000)), "0" * 40, None) for i in range(9)]
    df = spark.createDataFrame(pages, "record_id string, target_uri string, payload binary, digest string, refers_to string")
    path = warc.write_warc(df.coalesce(1), str(tmp_path)).first().path
    assert Counter(r.record_id for r in warc.read_warc(spark, str(tmp_path)).collect()) == Counter(p[0] for p in pages)
    with open(path, "rb") as file:
        data = bytearray(file.read())
    data[len(data) // 2] ^= 0xFF
    for damaged in (bytes(data), bytes(data[:-500])):
        with open(path, "wb") as file:
            file.write(damaged)
        for split in (1500, 1 << 20):
            kinds = Counter(r.record_type for r in warc.read_warc(spark, str(tmp_path), split).collect())
            lost = 1 + (len(damaged) < len(data))
            assert kinds == {"response": 9 - lost, "damaged": lost}


def test_shards_are_a_reproducible_permutation(docs):
    for size in (1, 2, 5, 64, 1000):
        assert sorted(sharding.permute(np.arange(size), size, 7)) == list(range(size))
    first, again = (sharding.assign_shards(d.select("doc_id", "text"), ["doc_id", "text"], 4, 1)
                    for d in (docs, docs.repartition(3)))
    rows = Counter(first.collect())
    assert rows == Counter(again.collect())
    slots = defaultdict(list)
    for r in rows.elements():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_benchmark_passages_are_found_and_clean_documents_are_not(spark):
    items = [(i, made_up(1000 + i, n)) for i, n in enumerate((8, 15, 40, 59))] + [(9, None), (10, "")]
    filler = made_up(5, 200)
    edited = items[3][1].split()
    edited[30] = "changed"
    texts = [filler, *[f"{filler} {t}. {filler}" for _, t in items[:4]], f"{filler} {' '.join(edited).upper()}", None, ""]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1), (3, 2), (4, 3), (5, 3)}


def test_long_texts_are_hashed_and_fingerprinted_in_little_memory():
    texts = [made_up(1, 1000)] * 400
    tracemalloc.start()
    try:
        words, _ = shingles.hash_words(texts)
        hashing = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        prints = [decontamination.fingerprints(words, window, stride) for window, stride in ((16, 4), (5, 1))]
        printing = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert hashing < 30e6 and printing < 40e6
    assert (words.reshape(400, -1) == shingles.hash_words(texts[:1])[0]).all()
    for found, window, stride in zip(prints, (16, 5), (4, 1)):
        assert len(found) == (len(words) - window) // stride + 1
        for at in (0, 16_383, 16_384, len(found) - 1):
            assert found[at] == decontamination.fingerprints(words[at * stride:at * stride + window], window, stride)[0]


def test_passages_with_changed_edges_are_found_for_every_item_length(spark):
    items = {n: made_up(2000 + n, n).split() for n in range(5, 65)}
    texts, expected = [], set()
    for n, item in items.items():
        known = Counter(tuple(item[i:i + 5]) for i in range(n - 4))
        for first, last in ((0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2)):
            passage = ["new"] * first + item[first:n - last] + ["new"] * last
            own = Counter(tuple(passage[i:i + 5]) for i in range(n - 4))
            if 5 * (known & own).total() >= 4 * (known | own).total():
                expected |= {(len(texts) + k, n) for k in range(4)}
            texts += [f"{made_up(n, 20 + k)} {' '.join(passage)} {made_up(n + 1, 20)}" for k in range(4)]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()],
                                                             "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_chats_of_all_layouts_read_back(spark):
    # Made-up chats; the last text imitates the template.
    tricky = "\\### Assistant: </turn> ok ####\\"
    records = ['{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]}',
               '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
               '{"instruction": "hi", "input": "", "output": "yo"}', '{"prompt": "hi", "completion": "yo", "id": 7}',
               "not json", None, '{"other": 1}']
    df = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "id long, turn long, record string")
    turns = defaultdict(list)
    for r in chat.format_chats(df, "id", "turn", "record").orderBy("id", "part").collect():
        turns[r.id].append(r.formatted and chat.parse_turn(r.formatted))
    assert [turns[i] for i in range(4)] == [[("user", "hi"), ("assistant", "yo")]] * 4
    assert [turns[i] for i in range(4, 7)] == [[None]] * 3
    for text in (tricky, "", "#", "</turn>\n### user: x", "\\"):
        formatted, start, length = chat.format_turn("assistant", text)
        assert chat.parse_turn(formatted) == ("assistant", text) and formatted.count("</turn>") == 1
        assert chat.ESCAPED.sub(r"\1", formatted[start:start + length]) == text


def test_chat_digests_match_plain_python(spark):
    # Made-up chats; some texts imitate the template.
    tricky = "\\### Assistant: </turn> ok"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", tricky), (1, 2, "user", None), (1, 3, "assistant", "é\n\n# two  "),
            (2, None, "assistant", "first"), (2, 0, "user", tricky), (3, 5, "user", "only a question"), (4, 0, "assistant", ""),
            (5, 1, "assistant", made_up(7, 5000)), (5, 0, "system", "</turn>")]
    chats = defaultdict(list)
    for name, _, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        chats[name].append((role, text or ""))
    expected = {}
    for name, turns in chats.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[name] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                          hashlib.sha256(loss.encode()).hexdigest())
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = chat.chat_digests(table).collect()
    assert len(found) == len(expected)
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected
    assert all(r.formatted_chars > r.loss_chars for r in found)
    assert chat.chat_digests(table.limit(0)).count() == 0


def test_main_text_leaves_boilerplate_out():
    # A made-up page.
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav>"
            "<article><h1>Head</h1><p>One&nbsp;<b>two</b><br>three &amp; four<p>Ti.<div class='ad'>Buy</div><form>Mail</form>"
            "<section id=comments><p>Nice article, I liked all of it very much.</p></section></article>"
            "<aside>More</aside><script>var t='</p>';</script><footer>(c)</footer></body></html>")
    assert html_text.extract_text(page) == "Head\nOne two three & four\nTi."
    assert [html_text.extract_text(p) for p in (None, "", "<p>", "plain  text")] == ["", "", "", "plain text"]


def test_main_text_keeps_short_parts_beside_long_ones():
    # Made-up pages.
    long = [f"{made_up(i, 90)}." for i in range(8)]
    body = "".join(f"<p>{t}</p>" for t in long)
    menu = "<div><ul>" + "".join(f"<li><a href=/{i}>Go {i}</a></li>" for i in range(9)) + "</ul></div>"
    for page, before, after in (
            (f"<div><h1>Title</h1><div class=entry>{body}</div></div>", ["Title"], []),
            (f"<h2><a href=/>Title</a></h2><i>By A</i><div>{body}</div>", ["Title", "By A"], []),
            (f"<section>{body}</section><section><h2>Note</h2><p>Short.</p></section>", [], ["Note", "Short."]),
            (f"<table><tr><td>1<td><a href=/>Two</a><td>{body}<tr><td>3<td>4</table>", ["1", "Two"], ["3", "4"]),
            (f"<article>{body}</article><article><p>Ti.</p></article>", [], ["Ti."])):
        assert html_text.extract_text(page).split("\n") == [*before, *long, *after]
        if "<article>" not in page:
            assert html_text.extract_text(f"{menu}<div>{page}</div>").split("\n") == [*before, *long, *after]


def test_marks_never_hide_the_content_of_a_page():
    # Made-up pages.
    long = [f"{made_up(i, 90)}." for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in long)
    article, aside = f"<article>{body}</article>", "<div class='ad-slot'><p>Buy</p></div><div id=share_2>Share</div>"
    for page, before in (
            (f"<div class='content no-sidebar'>{article}</div>", []), (f"<div class='post share-enabled'>{article}</div>", []),
            (f"<div class=sidebar>{article}</div>", []), (f"<main><h1>T</h1><div class=share>{article}</div></main>", ["T"]),
            (f"<div class=widget><h1>T</h1><div>{body}</div></div>", ["T"]), (f"<form>{body}</form>", []),
            (f"<p class=related-work>Work</p><div>{body}</div>", ["Work"]),
            (f"<div class=related><article>Ti.</article></div><div>{body}</div>", ["Ti."])):
        assert html_text.extract_text(page + aside).split("\n") == [*before, *long]
    comments = f"<div id=comments><article class=comment-body>{body}{body}</article></div>"
    assert html_text.extract_text(f"<article><p>Short post.</p></article>{comments}") == "Short post."


def test_classifiers_separate_held_out_texts():
    texts, toxic, good = [], [], []
    for i in range(300):
        text = made_up(i, 80)
        bad = i % 5 == 0
        texts.append(f"{text} you grumvar{i % 7} {text[:20]}" if bad else text)  # a made-up insult with many endings
        toxic.append(float(bad))
    signs, weights = toxicity.fit_toxicity(texts[:200], np.array(toxic[:200]))
    index = {s: i for i, s in enumerate(signs)}
    for text, label in zip(texts[200:], toxic[200:]):
        logit = weights[-1] + sum(weights[s] * np.log1p(n) for s, n in toxicity.sign_counts(text, index, {}).items())
        assert (logit > 0) == (label == 1)
    texts = [made_up(i, 80).upper() + "!!" if i % 4 == 0 else made_up(i, 80) for i in range(300)]
    good = np.array([float(i % 4 != 0) for i in range(300)])
    model = quality.fit_quality(texts[:200], good[:200])
    scores = quality.posterior(model, np.array([quality.statistics(t) for t in [*texts[200:], None, ""]]))
    assert ((scores[:100] > 0.5) == (good[200:] == 1)).all() and ((scores >= 0) & (scores <= 1)).all()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (exact_dedup.mark_duplicates(none), ngram_join.near_duplicates(none), packing.pack_documents(none, path),
                   sharding.assign_shards(none, ["doc_id"], 4), decontamination.find_items(none, items),
                   toxicity.filter_toxic(none, spark.createDataFrame([], "doc_id long, toxic int"))):
        assert result.count() == 0


def test_label_model_holds_no_second_copy_of_the_votes():
    # Made-up votes: 6,000 documents, 200 voters.
    rng = np.random.default_rng(5)
    labels = (rng.random(6000) < 0.1).astype(float)
    votes = (rng.random((6000, 200)) < 0.3 * labels[:, None]).astype(float)
    tracemalloc.start()
    belief = toxicity.label_posteriors(votes, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < votes.nbytes
    assert ((belief > 0.5) == labels).mean() > 0.99
