from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from refinery.llm.targeting import draw_like_target
from tests.llm.rows import SCHEMA, documents


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def test_weights_and_draw_equal_a_plain_count(spark):
    rows = documents(n=200)
    target = [("the Alpha beta",), (None,), ("gamma x the alpha",)]
    found = draw_like_target(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(target, "text string"), percent=30)

    raw, good = (Counter(b for t in texts for b in features(t)[1]) for texts in ([r[1] for r in rows], [t for t, in target]))
    s_all, t_all = sum(raw.values()), sum(good.values())

    def gain(b):
        return math.floor(1000 * math.log((good[b] + 1) * (s_all + 10000) / ((raw[b] + 1) * (t_all + 10000))))

    wanted = []
    for doc, text, *_ in rows:
        n, found_features = features(text)
        weight = sum(map(gain, found_features))
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        wanted.append([doc, n, len(found_features), weight, score, None])
    long = sorted((r for r in wanted if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(long[:30 * len(long) // 100], 1):
        row[5] = rank
    assert sorted(map(str, map(list, found.collect()))) == sorted(map(str, wanted))


def test_empty_tables_and_one_text_without_ids(spark):
    docs, none = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "text string")
    assert draw_like_target(docs, none).collect() == []
    copies = spark.createDataFrame([(None, "word " * 20)] * 400, "doc_id bigint, text string")
    ranks = [r.rank for r in draw_like_target(copies, none, percent=10).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 41)) and ranks.count(None) == 360
