from __future__ import annotations

import random
import re

from refinery.llm import contamination
from refinery.llm.contamination import find_contamination
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def by_hand(doc, items, width):
    text, hit, found = words(doc), set(), set()
    for item, passage in items:
        own = words(passage)
        for i in range(max(1, len(own) - width + 1) if own else 0):
            window = own[i:i + width]
            for at in range(len(text) - len(window) + 1):
                if text[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item or "")
    return len(text), len(hit), sorted(found)


def test_hits_equal_brute_force_and_spans_cover_them(spark):
    rows = [r for r in documents(n=40) if len(r[1] or "") < 9999]
    pick = random.Random(3)
    texts = [r[1] for r in rows if r[1]]
    items = [(f"i{i}", t[a:a + pick.randint(5, 200)]) for i, t in enumerate(texts[:15]) for a in [pick.randint(0, 50)]]
    items += [("short", "x the"), ("empty", ""), ("null", None), (None, "gamma beta"), ("i1", "alpha, alpha"), ("i1", "alpha, alpha")]
    found = find_contamination(spark.createDataFrame(rows, SCHEMA),
                               spark.createDataFrame(items, "item_id string, text string"), width=4).collect()
    assert len(found) == len(rows)
    hits = 0
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == by_hand(r.text, items, 4)
        assert sum(len(words(r.text[s.start:s.end])) for s in r.spans) == r.n_hit
        hits += r.n_hit > 0
    assert 0 < hits


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_contamination(docs, none).first().n_hit == 0
    assert find_contamination(docs, none).first().n_words == 2
    assert find_contamination(docs.limit(0), none).collect() == []


def test_benchmark_of_several_automata(spark):
    items = [(f"i{i}", " ".join(f"w{i}x{j}" for j in range(200))) for i in range(3000)]
    items += [("long", " ".join(f"long{j}" for j in range(60_000))), ("again", items[0][1])]
    assert sum(len(t) for _, t in items) > 4_000_000
    assert len([*contamination.in_automata(items, 4)]) > 2
    inside = " ".join(f"long{j}" for j in range(29_000, 31_000))
    rows = [(0, f"So: {items[0][1]}. {items[2999][1]} end"), (1, inside), (2, "w0x1 w0x2 w0x3 w1x4"), (3, None)]
    found = find_contamination(spark.createDataFrame(rows, "doc_id int, text string"),
                               spark.createDataFrame(items, "item_id string, text string"), width=4).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
        0: (402, 400, ["again", "i0", "i2999"]), 1: (2000, 2000, ["long"]), 2: (4, 0, []), 3: (0, 0, [])}


def test_cutting_the_benchmark_keeps_all_patterns():
    rows = [(str(i), r[1]) for i, r in enumerate(documents(n=30))]
    whole = contamination.patterns(rows, 4)
    parts = [contamination.patterns(part, 4) for part in contamination.in_automata(rows, 4, most=500)]
    assert len(parts) > 10
    united = {}
    for part in parts:
        for pattern, (n, *ids) in part.items():
            united.setdefault(pattern, (n, set()))[1].update(ids)
    assert {k: (n, *sorted(ids)) for k, (n, ids) in united.items()} == whole
