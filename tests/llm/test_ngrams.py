from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from refinery.llm import ngrams
from tests.llm.rows import SCHEMA, documents

LOWER = {c: c + 32 for c in range(65, 91)}
END = ""


def tokens(text):
    plain = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (text or "").translate(LOWER))
    return [*(w for w in plain.split(" ") if w), END]


class ByHand:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for t in texts:
            own = tokens(t)
            self.words.update(own)
            self.pairs.update(zip([END, *own], own))
        self.n = sum(self.words.values())
        self.ends, self.begins = Counter(b for _, b in self.pairs), defaultdict(list)
        for (a, _), c in self.pairs.items():
            self.begins[a].append(c)
        self.off, self.word_off = (ngrams.discounts([sum(c == k for c in x.values()) for k in (1, 2, 3, 4)])
                                   for x in (self.pairs, self.ends))
        taken = sum(self.word_off[min(c, 3)] for c in self.ends.values())
        self.floor = taken / len(self.pairs) / (len(self.words) + 1)

    def chance(self, a, b):
        alone = self.floor + (self.ends[b] - self.word_off[min(self.ends[b], 3)]) / len(self.pairs)
        if not self.words[a]:
            return alone
        left = sum(self.off[min(c, 3)] for c in self.begins[a])
        return (self.pairs[a, b] - self.off[min(self.pairs[a, b], 3)] + left * alone) / self.words[a]

    def base(self, text):
        return sum(math.log10((self.words[w] + 1) / (self.n + len(self.words) + 1)) for w in tokens(text))

    def score(self, text):
        own = tokens(text)
        return sum(math.log10(self.chance(a, b)) for a, b in zip([END, *own], own))


@pytest.mark.parametrize("fetch, file_tokens", [(None, 1 << 22), (True, 200)])
def test_scores_equal_the_model_counted_by_hand(spark, monkeypatch, fetch, file_tokens):
    monkeypatch.setattr(ngrams, "FILE_TOKENS", file_tokens)
    rows = documents()
    train = [r for r in rows if (r[0] or 0) % 3]
    model = ngrams.train_language_model(spark.createDataFrame(train, SCHEMA).repartition(3), fetch=fetch)
    hand = ByHand([r[1] for r in train])
    assert (model.words.total, model.words.size, model.n_pairs) == (hand.n, len(hand.words), len(hand.pairs))
    everything = rows + [(99, "words never seen before the end", None, None, None)]
    found = ngrams.score_texts(spark.createDataFrame(everything, SCHEMA), model).collect()
    assert len(found) == len(everything)
    for r in found:
        own = tokens(r.text)
        assert (r.n_tokens, r.n_known) == (len(own), sum(hand.words[w] > 0 for w in own))
        np.testing.assert_allclose([r.base_score, r.score], [hand.base(r.text), hand.score(r.text)], rtol=1e-6)


def test_probabilities_after_any_word_add_up_to_one():
    hand = ByHand([r[1] for r in documents()[:30]])
    for word in ["the", END, "alpha", "never seen"]:
        assert abs(sum(hand.chance(word, w) for w in [*hand.words, "unknown"]) - 1) < 1e-9


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = ngrams.train_language_model(none)
    row = ngrams.score_texts(spark.createDataFrame([("a b",)], "text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
    assert ngrams.score_texts(none, model).collect() == []
