from __future__ import annotations

from collections import defaultdict

import pytest

from refinery.llm import lines
from tests.llm.rows import SCHEMA, documents

SPACE = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, min_docs, min_chars, keep_first=False):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for at, (doc, text, *_) in enumerate(rows):
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(at)
    shared = {k: min((rows[i][0] for i in v if rows[i][0] is not None), default=None)
              for k, v in holders.items() if len(v) >= min_docs}
    for doc, text, *_ in rows:
        all_ = (text or "").split("\n")
        kept = [x for x in all_ if key(x) not in shared or (keep_first and doc is not None and shared[key(x)] == doc)]
        yield doc, len(all_), len(all_) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("min_docs, min_chars, keep_first, most", [
    (10, 1, False, 10), (3, 4, False, 10**6), (2, 1, True, 10**6), (3, 1, False, 0), (2, 1, True, 0)])
def test_shared_lines_go_as_by_hand(spark, min_docs, min_chars, keep_first, most):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = lines.drop_shared_lines(docs, min_docs=min_docs, min_chars=min_chars,
                                    keep_first="doc_id" if keep_first else None, max_broadcast=most)
    got = [(r.doc_id, r.n_lines, r.n_dropped, r["kept"]) for r in found.collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(by_hand(rows, min_docs, min_chars, keep_first), key=order)


def test_empty_table(spark):
    assert lines.drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []
