"""Finding passages of benchmark items in documents.

Texts are compared as sequences of words: A-Z in lower case, and every ASCII
character other than a letter or digit separates words. Each run of ``width``
words of an item is a pattern; an item with fewer words is one pattern.
Aho-Corasick automata of bounded size hold the patterns of all items; each
document is read once by each of them. Matches are mapped back to the document's words and, on
demand, to character offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.columns import named, utf8, with_results

WIDTH = 10
#: Bytes of patterns in one automaton, which takes about 40 times as much memory.
PATTERN_BYTES = 5_000_000
#: Bytes of documents that a worker holds while several automata read them in turn.
HELD_BYTES = 1 << 26

_NOT_WORD = bytes(b for b in range(0x80) if not chr(b).isalnum())
_FOLD = bytes.maketrans(
    _NOT_WORD + bytes(range(ord("A"), ord("Z") + 1)),
    b" " * len(_NOT_WORD) + bytes(range(ord("a"), ord("z") + 1)))

RESULTS = {"n_words": "bigint", "n_hit": "bigint", "items": "array<string>",
           "spans": "array<struct<start:int,end:int>>"}


def fold(text: bytes) -> bytes:
    """The text with separators as spaces and A-Z in lower case; every byte keeps its place."""
    return text.translate(_FOLD)


def patterns(items: Iterable[tuple[str, str]], width: int = WIDTH) -> dict[str, tuple]:
    """For each pattern, its number of words and the ids of the items that hold it."""
    found = defaultdict(set)
    for item, text in items:
        words = fold((text or "").encode()).split()
        for i in range(max(1, len(words) - width + 1) if words else 0):
            found[tuple(words[i:i + width])].add(item)
    return {(b" " + b" ".join(words) + b" ").decode("latin-1"): (len(words), *sorted(ids))
            for words, ids in found.items()}


def in_automata(items: Iterable[tuple[str, str]], width: int = WIDTH,
                most: int = PATTERN_BYTES) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in lists whose patterns have about ``most`` bytes; long items are cut between patterns."""
    part, size = [], 0
    for item, text in items:
        words = fold((text or "").encode()).split()
        ends = [0, *accumulate(len(w) + 1 for w in words)]
        start, n = 0, max(1, len(words) - width + 1) if words else 0
        for i in range(n):
            size += ends[min(i + width, len(words))] - ends[i]
            if size >= most or i == n - 1:
                part.append((item, b" ".join(words[start:i + width]).decode()))
                start = i + 1
            if size >= most:
                yield tuple(part)
                part, size = [], 0
    if part:
        yield tuple(part)


#: The automaton that this worker built last, by its items and width.
_built: dict[tuple, ahocorasick.Automaton] = {}


def _automaton(items: tuple, width: int) -> ahocorasick.Automaton:
    if (items, width) not in _built:
        _built.clear()
        automaton = ahocorasick.Automaton()
        for pattern, value in patterns(items, width).items():
            automaton.add_word(pattern, value)
        automaton.make_automaton()
        _built[items, width] = automaton
    return _built[items, width]


def hits(folded: list[bytes], automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Which words lie in a match, and the ids of the matched items."""
    hit, items = np.zeros(len(folded), bool), set()
    if not folded or not len(automaton):
        return hit, items
    text = (b" " + b" ".join(folded) + b" ").decode("latin-1")
    ends = None
    for at, (n, *ids) in automaton.iter(text):
        if ends is None:
            ends = np.cumsum([len(w) + 1 for w in folded])
        last = int(np.searchsorted(ends, at))
        hit[last - n + 1:last + 1] = True
        items.update(ids)
    return hit, items


def spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of each run of hit words in the original text."""
    if not hit.any():
        return []
    words = [m.span() for m in re.finditer(rb"[^ ]+", fold(text))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    offset = lambda byte: len(text[:byte].decode(errors="replace"))
    return [{"start": offset(words[a][0]), "end": offset(words[b - 1][1])}
            for a, b in edges.reshape(-1, 2)]


def _held(batches: Iterator[pa.Array], most: int) -> Iterator[list[bytes]]:
    """The texts of one or more batches at a time, until they have ``most`` bytes."""
    texts, size = [], 0
    for batch in batches:
        found = utf8(batch)
        texts += found
        size += sum(map(len, found))
        if size >= most:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _read(texts: list[bytes], items: tuple, width: int, found: dict[int, tuple[np.ndarray, set[str]]]) -> list[int]:
    """The texts' numbers of words; what one automaton finds is added to ``found`` by the text's place."""
    automaton, sizes = _automaton(items, width), []
    for i, data in enumerate(texts):
        words = fold(data).split()
        sizes.append(len(words))
        hit, ids = hits(words, automaton)
        if ids:
            all_hit, all_ids = found.setdefault(i, (hit, ids))
            all_hit |= hit
            all_ids |= ids
    return sizes


def find_contamination(df: DataFrame, benchmark: DataFrame, text: str = "text",
                       item: str = "item_id", item_text: str = "text",
                       width: int = WIDTH) -> DataFrame:
    """Add to each row the benchmark passages that its text holds.

    ``n_words``: words of the text; ``n_hit``: those inside a match; ``items``:
    sorted ids, as text, of the items matched; ``spans``: start and end of each
    run of hit words in the original text. A null or empty text has no words. Items without words
    match nothing, items without an id count as the id "" and items that share
    an id count as one. The benchmark may have any size: each ``PATTERN_BYTES``
    of its patterns cost one more reading of the documents. Workers hold one
    automaton at a time, besides the text of the items.
    """
    rows = benchmark.select(F.coalesce(named(item).cast("string"), F.lit("")), named(item_text))
    context = df.sparkSession.sparkContext
    parts = [context.broadcast(part) for part in in_automata(rows.toLocalIterator(), width)] or [context.broadcast(())]

    @F.arrow_udf("struct<" + ",".join(f"{n}:{t}" for n, t in RESULTS.items()) + ">")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for texts in _held(batches, HELD_BYTES if len(parts) > 1 else 0):
            found, none = {}, (np.zeros(0, bool), set())
            for part in parts:
                sizes = _read(texts, part.value, width, found)
            rows = []
            for i, data in enumerate(texts):
                hit, ids = found.get(i, none)
                rows.append((sizes[i], int(hit.sum()), sorted(ids), spans(data, hit)))
            columns = [*zip(*rows)]
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(),
                                                          pa.list_(pa.string()), kind))],
                [*RESULTS])

    return with_results(df, scanned(named(text)), RESULTS)
