from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from refinery.llm.packing import best_pair, pack_documents, plan_sequences
from tests.llm.rows import SCHEMA, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed(spark, rows, schema="doc_id bigint, text string", **kw):
    return pack_documents(spark.createDataFrame(rows, schema), PATH, **kw).collect()


def test_pieces_hold_each_document_and_lie_side_by_side(spark):
    rows = documents() + [(900, "It's 'S <|endoftext|> á b ≠ İ \x1cx", None, 1, "")]
    whole = Tokenizer.from_file(PATH)
    whole.encode_special_tokens = True
    wanted = []
    for doc, text, *_ in rows:
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        wanted += [(doc, i, at, len(ids[at:at + 64]), crc32(ids[at:at + 64].tobytes()))
                   for i, at in enumerate(range(0, len(ids), 64))]
    found = packed(spark, rows, SCHEMA, capacity=64)
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(wanted, key=str)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_two_shorter_pieces_take_the_place_of_one():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    # Greedily 6 and 3 leave a gap of 1; 2 and 2 fill the gap of 4 that the 3 leaves.
    assert [(n, dict(held)) for n, held in plan_sequences(counts)] == [(1, {6: 1, 2: 2}), (1, {3: 1})]


def test_best_pair_equals_trying_all():
    pick = random.Random(3)
    for _ in range(300):
        lengths = [pick.randint(1, 20) for _ in range(pick.randint(0, 6))]
        room = pick.randint(1, 30)
        sums = [a + b for i, a in enumerate(lengths) for b in lengths[:i] if a + b <= room]
        found = best_pair(np.bincount(lengths, minlength=31), room)
        assert (sum(found) if found else 0) == max(sums, default=0)


def test_all_pieces_are_planned():
    pick = np.random.default_rng(4)
    for size in (0, 1, 50, 5000):
        lengths = np.minimum(2048, (pick.pareto(1.2, size) * 60).astype(int) + 1)
        steps = plan_sequences(np.bincount(lengths, minlength=2049))
        total = np.zeros(2049, int)
        for n, held in steps:
            assert sum(length * k for length, k in held.items()) <= 2048
            for length, k in held.items():
                total[length] += n * k
        assert (total == np.bincount(lengths, minlength=2049)).all()
        assert sum(n for n, _ in steps) <= -(-lengths.sum() // 2048) * 1.01 + 1


def test_empty_table_and_a_length_that_most_share(spark):
    assert packed(spark, []) == []
    found = packed(spark, [(1, "same words")] * 3000 + [(None, None)])
    assert len({(r.sequence_id, r.offset) for r in found}) == 3001
    assert len({r.sequence_id for r in found}) == -(-sum(r.length for r in found) // 2048)
