"""Packing documents into token sequences of one length, with few sequences and little cut.

A document is its token ids and one end token. Only a document longer than a
sequence is cut, into pieces of a whole sequence and a rest. Pieces are packed
by best-two-fit: a sequence is filled greedily, longest piece first; then its
shortest piece gives way to the two unpacked pieces that fill the widened gap
best, if they fill it better.

The plan needs only the number of pieces of each length, so it is made once for
the whole corpus, however large: at most one count for each length goes to the
driver, and one step of the plan fills every sequence of the same make-up. Each
piece then finds its place by its length and its number among pieces of that
length. The numbering is done in groups of equal size, so that a length which
many pieces share is spread over many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from refinery.llm.columns import bound_batches, named, utf8
from refinery.llm.tokens import byte_table
from refinery.workspace import shared_root

#: Chunks of text whose ids a worker keeps; about 40 MB.
REMEMBERED = 200_000
#: Lower-case Latin letters, then ASCII marks: such a chunk has two words at most.
PLAIN = re.compile(r"([a-zà-öø-ÿ]*)([!-/:-@\[-`{-~]*)").fullmatch
#: Groups in which the pieces of all lengths are numbered.
GROUPS = 1024


class ChunkIds(dict):
    """Ids (as little-endian 32-bit numbers) of the chunks between white space seen so far.

    For vocabularies whose words never reach over white space or differ by case.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        tokenizer.encode_special_tokens = True
        self.encode, self.merge, self.table = tokenizer.encode, tokenizer.model.tokenize, byte_table()

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = chunk.decode(errors="replace")
        plain = PLAIN(text)
        if plain and plain[1] and plain[2]:
            ids = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            found = ([t.id for t in self.merge(chunk.decode("latin-1").translate(self.table))] if plain
                     else self.encode(text, add_special_tokens=False).ids)
            ids = np.array(found, "<u4").tobytes()
        self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def _chunk_ids(tokenizer: str) -> ChunkIds:
    return ChunkIds(Tokenizer.from_str(tokenizer))


def token_pieces(text: Column, tokenizer: str, capacity: int, end: int) -> Column:
    """The pieces of each text: ``start``, ``length`` and ``ids_crc32`` of its ids."""
    kind = pa.struct({"start": pa.int64(), "length": pa.int32(), "ids_crc32": pa.int64()})
    last = np.array([end], "<u4").tobytes()

    @F.arrow_udf("array<struct<start:bigint,length:int,ids_crc32:bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = _chunk_ids(tokenizer).__getitem__
        for batch in batches:
            found = []
            for data in utf8(batch):
                ids = b"".join(map(ids_of, data.lower().split())) + last
                parts = ((at, ids[at:at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity))
                found.append([{"start": at // 4, "length": len(part) // 4, "ids_crc32": crc32(part)}
                              for at, part in parts])
            yield pa.array(found, pa.list_(kind))

    return cut(text)


def plan_sequences(counts: np.ndarray) -> list[tuple[int, Counter]]:
    """How to pack pieces, given how many there are of each length.

    ``counts[n]`` pieces have length ``n``; the last index is the capacity.
    Each step is a number of sequences and the lengths that each of them holds.
    """
    capacity, left, steps = len(counts) - 1, counts.copy(), []
    left[0] = 0
    while left.any():
        free, held, gap = left.copy(), Counter(), capacity
        while len(fits := np.flatnonzero(free[:gap + 1])):
            length = int(fits[-1])
            n = min(int(free[length]), gap // length)
            held[length] += n
            free[length] -= n
            gap -= n * length
        shortest = min(held)
        pair = best_pair(free, gap + shortest) if gap else None
        if pair and sum(pair) > shortest:
            held[shortest] -= 1
            held.update(pair)
            held = +held
        times = min(int(left[length]) // n for length, n in held.items())
        for length, n in held.items():
            left[length] -= times * n
        steps.append((times, held))
    return steps


def best_pair(free: np.ndarray, room: int) -> tuple[int, int] | None:
    """The lengths of two free pieces that fill ``room`` best without overflow."""
    lengths = np.flatnonzero(free[:room])
    if not len(lengths):
        return None
    partner = np.searchsorted(lengths, room - lengths, "right") - 1
    # A length can be its own partner only if two such pieces are free.
    partner -= (partner == np.arange(len(lengths))) & (free[lengths] < 2)
    total = np.where(partner >= 0, lengths + lengths[partner], 0)
    best = int(np.argmax(total))
    return (int(lengths[best]), int(lengths[partner[best]])) if total[best] else None


def places(steps: list[tuple[int, Counter]]) -> tuple[np.ndarray, ...]:
    """The plan by length: for pieces from a number on, how they are laid into sequences.

    Returns sorted keys (length and first number), and for each key the first
    sequence, the pieces of this length in each sequence, and their first offset.
    """
    rows, taken, sequence = [], Counter(), 0
    for times, held in steps:
        offset = 0
        for length, n in sorted(held.items(), reverse=True):
            rows.append(((length << 48) + taken[length], sequence, n, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack_documents(df: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 2048, end: int = 0) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file. Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null and empty texts are an
    end token alone. Texts of any length are encoded whole. Repeated rows and
    ids are packed as often as they occur, and other columns are left out. A
    table without rows gives none.
    """
    spark = df.sparkSession
    bound_batches(spark)
    shared_root(spark)
    model = Tokenizer.from_file(tokenizer).to_str()
    cut = token_pieces(named(text), model, capacity, end)
    pieces = (df.select(named(doc_id).alias("doc_id"), cut.alias("pieces"))
              .select("doc_id", F.posexplode("pieces").alias("piece", "at"))
              .select("doc_id", "piece", "at.*", F.monotonically_increasing_id().alias("row")).checkpoint())
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():
        counts[r.length] = r["count"]
    plan = spark.sparkContext.broadcast(places(plan_sequences(counts)))

    # Common lengths are numbered in more groups; there are 1024 and one for each length at most.
    groups = np.maximum(1, -(-counts * GROUPS // max(1, counts.sum())))
    group = F.pmod(F.xxhash64("row"), F.element_at(F.lit(groups), F.col("length") + 1))
    dealt = pieces.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("length", "group").orderBy("row"))
    numbered = dealt.withColumn("inside", inside).join(F.broadcast(starts), ["length", "group"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        keys, first, each, offset = plan.value
        length, number = (np.asarray(a, np.int64) for a in (lengths, numbers))
        at = np.searchsorted(keys, (length << 48) + number, "right") - 1
        sequence, slot = np.divmod(number - (keys[at] & ((1 << 48) - 1)), each[at])
        return pa.StructArray.from_arrays([pa.array(first[at] + sequence),
                                           pa.array(offset[at] + slot * length)], ["sequence_id", "offset"])

    return (numbered.withColumn("place", placed("length", F.col("first") + F.col("inside") - 1))
            .select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "place.*"))
