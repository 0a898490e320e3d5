from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from refinery.llm import simhash
from tests.llm.rows import SCHEMA, documents

LOWER = {c: c + 32 for c in range(65, 91)}


def fingerprint(text, width):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (text or "").translate(LOWER)).split(" ") if w]
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """The smallest index that each fingerprint reaches over close pairs."""
    found = list(range(len(prints)))
    for _ in found:
        before = list(found)
        for i, a in enumerate(prints):
            found[i] = min(found[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
        if before == found:
            return found


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = [r for r in documents() if r[0] is not None]
    got = simhash.group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [fingerprint(r[1], 3) for r in rows]
    least = [rows[i][0] for i in groups(want, 2)]
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == sorted(
        (r[0], p, c) for r, p, c in zip(rows, want, least))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_all_close_fingerprints_are_linked(spark, distance):
    pick = random.Random(distance)
    prints = [pick.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(260):
        near = pick.choice(prints)
        for _ in range(pick.randint(1, distance + 1)):
            near ^= 1 << pick.randrange(64)
        prints.append(near)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), distance).collect()
    at = {p: i for i, p in enumerate(signed)}
    found = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(found)
        for r in links:
            a, b = at[r.a], at[r.b]
            found[a] = found[b] = min(found[a], found[b])
        if before == found:
            break
    assert found == groups(prints, distance)
    assert all((prints[at[r.a]] ^ prints[at[r.b]]).bit_count() >= 1 for r in links)


def test_rows_without_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, None), (None, "")], "doc_id bigint, text string")
    got = simhash.group_near_duplicates(rows).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("7", "7"), ("None", "7"), ("None", "None"), ("None", "None")]
    assert simhash.group_near_duplicates(rows.limit(0)).collect() == []


def test_a_repeated_id_keeps_only_the_row_that_is_no_duplicate(spark):
    rows = spark.createDataFrame([(3, "one two three four"), (5, "one two three four"), (5, "quite another text here"),
                                  (6, "and a third one of them")], "doc_id bigint, text string")
    found = simhash.drop_near_duplicates(rows).collect()
    assert sorted(map(tuple, found)) == [(3, "one two three four"), (5, "quite another text here"),
                                         (6, "and a third one of them")]


def test_rows_of_frequent_and_rare_fingerprints_get_their_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FREQUENT", 3)  # more than a third of all rows
    texts = ["one text that has many copies"] * 9 + ["a second text of three rows"] * 3 + ["and one that stands alone"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in simhash.group_near_duplicates(rows).collect()}
    assert got == {i: texts.index(t) for i, t in enumerate(texts)}
