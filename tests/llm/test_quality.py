from __future__ import annotations

import random
from collections import Counter

from refinery.llm import quality
from tests.llm.rows import SCHEMA, documents

SPACE = " \t\n\x0b\x0c\r"


def words_of(text):
    return "".join(" " if c in SPACE else c for c in text or "").split(" ")


def by_hand(text):
    text = text or ""
    words = [w for w in words_of(text) if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            hit.update((i, i + 1, i + 2))
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def test_measures_equal_brute_force(spark):
    rows = documents()
    model = quality.train_quality_model(spark.createDataFrame([], "text string, good int"))
    found = quality.apply_quality_rules(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert len(found) == len(rows)
    for r in found:
        want = by_hand(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] == (not r.base_failed)


def test_held_out_accuracy_and_calibration(spark):
    """Texts are made up: good ones of plain words, bad ones with signs after some words."""
    pick = random.Random(5)

    def text(good):
        made = ("".join(pick.choices("abcdefgh", k=pick.randint(2, 6))) for _ in range(80))
        return " ".join(w if good or pick.random() < 0.6 else w + "%%" for w in made)

    rows = [(text(i % 5 > 0), int(i % 5 > 0)) for i in range(900)] + [(None, 1), ("x", None)]
    table = spark.createDataFrame(rows, "text string, good int")
    model = quality.train_quality_model(table.limit(600))
    fresh = spark.createDataFrame([(text(i % 2), i % 2) for i in range(200)], "text string, good int")
    found = quality.apply_quality_rules(fresh, model).collect()
    assert sum(r["kept"] == bool(r.good) for r in found) >= 195
    assert sum(r.probability for r in found if r.good) > 90


def test_one_class_only(spark):
    bad = quality.train_quality_model(spark.createDataFrame([("a b", 0)], "text string, good int"))
    docs = spark.createDataFrame([("word " * 3 + " ".join(map(str, range(90))),)], "text string")
    assert not quality.apply_quality_rules(docs, bad).first()["kept"]
    assert quality.apply_quality_rules(docs.limit(0), bad).collect() == []
