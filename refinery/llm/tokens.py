"""Byte-level BPE encoding and decoding with a published vocabulary of ranks.

A text is split by a pattern, and every match is encoded on its own: its UTF-8
bytes are written as one printable character each (the byte table), and the
``tokenizers`` library merges these characters by rank. Decoding looks up the
characters of each id and reverses the table. An id may hold part of a
character, so bytes are joined first and only then read as UTF-8.

Most matches repeat, so each task keeps the ids of matches it has seen, in a
table of bounded size.
"""

from __future__ import annotations

import base64
import pickle
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Regex, Tokenizer, models
from tokenizers.pre_tokenizers import Split

from refinery.llm.columns import named, with_results

#: The split pattern published with the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Matches in each of the two tables of ids that a task keeps; about 40 MB a table.
REMEMBERED = 200_000
#: Texts of these characters only (Latin, general punctuation) are split by ``re``, which is faster.
#: Python classes some newer characters unlike the tokenizers library, which therefore splits all other texts.
SETTLED = regex.compile(r"[\x00-\u024F\u2010-\u2027]*+").fullmatch
SETTLED_CHARACTERS = [chr(c) for c in (*range(0x250), *range(0x2010, 0x2028))]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 and a number on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_table() -> dict[int, str]:
    """One printable character for each byte: itself where it prints, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """The BPE model of a rank file: two known parts merge in order of the rank of their union."""
    table = byte_table()
    text = {token: "".join(map(table.__getitem__, token)) for token in ranks}
    merges = [(text[token[:cut]], text[token[cut:]])
              for token in sorted(ranks, key=ranks.get)
              for cut in range(1, len(token))
              if token[:cut] in ranks and token[cut:] in ranks]
    vocabulary = {text[token]: rank for token, rank in ranks.items()}
    return Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))


class Pieces(dict):
    """Ids (as int32 bytes) of the matches seen lately; an unknown match is encoded.

    A full table becomes the one before, in which matches that come again are
    found, so that filling up forgets rare matches only.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge = tokenizer.model.tokenize
        self.table = byte_table()
        self.before: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(piece)
        if ids is None:
            tokens = self.merge(piece.encode().decode("latin-1").translate(self.table))
            ids = array("i", [t.id for t in tokens]).tobytes()
        self[piece] = ids
        return ids

    def forget(self) -> None:
        """Empty both tables, so that a worker has their memory for its next task, whatever that does."""
        self.clear()
        self.before = {}


@lru_cache(maxsize=2)
def _pieces(ranks: bytes) -> Pieces:
    return Pieces(build_tokenizer(pickle.loads(ranks)))


def settled_pattern() -> str:
    """The split pattern for settled characters, with its character classes written out, as ``re`` needs them."""
    pattern = SPLIT.replace(r"(?!\S)", r"(?![^\s])")
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(f"\\u{ord(c):04x}" for c in SETTLED_CHARACTERS if regex.fullmatch(name, c))
        pattern = regex.sub(r"\[[^\]]*\]|" + regex.escape(name), lambda m: (
            m[0].replace(name, members) if m[0].startswith("[") else f"[{members}]"), pattern)
    return pattern


def splitter() -> Callable[[str], list[str]]:
    """The function that splits a text by the pattern."""
    fast, exact = re.compile(settled_pattern()).findall, Split(Regex(SPLIT), "isolated").pre_tokenize_str
    return lambda text: fast(text) if SETTLED(text) else [piece for piece, _ in exact(text)]


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id: its characters, taken back through the byte table."""
    byte_of = {c: b for b, c in byte_table().items()}
    vocabulary = tokenizer.get_vocab()
    found = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(map(byte_of.__getitem__, token))
    return found


def character_starts(text: str, lengths: np.ndarray) -> np.ndarray:
    """For tokens of so many bytes, the offset of the character in which each begins."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum(lengths) - lengths].astype(np.int32)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids",
           starts: str | None = None) -> DataFrame:
    """Add the token ids of ``text`` as the array column ``ids``.

    ``starts`` names a further array column with the character offset in the
    text at which each token begins. Null and empty texts get empty arrays;
    special tokens are never made. Texts of any length are encoded whole.
    """
    # A worker builds the model from the ranks, which leaves it 30 MB smaller than reading the model as JSON does.
    model = df.sparkSession.sparkContext.broadcast(pickle.dumps(ranks))
    lengths = np.array([*map(len, token_bytes(build_tokenizer(ranks)))], np.int32) if starts else None
    names = [ids, starts] if starts else [ids]

    @F.arrow_udf(StructType([StructField(n, ArrayType(IntegerType())) for n in names]))
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, split = _pieces(model.value), splitter()
        for batch in batches:
            sizes, values, places = [0], [b""], [np.zeros(0, np.int32)]
            for text in batch:
                text = text.as_py() or ""
                found = b"".join(map(pieces.__getitem__, split(text)))
                sizes.append(len(found) // 4)
                values.append(found)
                if starts:
                    places.append(character_starts(text, lengths[np.frombuffer(found, np.int32)]))
            ends = pa.array(np.cumsum(sizes), pa.int32())
            arrays = [np.frombuffer(b"".join(values), np.int32), np.concatenate(places)][:len(names)]
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(a)) for a in arrays], names)
        pieces.forget()

    return with_results(df, encoded(named(text)), names)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for as the binary column ``decoded``.

    A null array gives no bytes. A list cut inside a character gives that
    character's first bytes, so lists may be decoded apart and joined later.
    """
    table = df.sparkSession.sparkContext.broadcast(token_bytes(build_tokenizer(ranks)))

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(table.value, pa.large_binary())
        for batch in batches:
            found = tokens.take(batch.values)
            # The bytes of all tokens lie side by side, so a text is the stretch from its first token to its last.
            starts = np.frombuffer(found.buffers()[1], np.int64) if len(found) else np.zeros(1, np.int64)
            ends = starts[batch.offsets.to_numpy()]
            data = found.buffers()[2] or pa.py_buffer(b"")
            yield pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.array(ends, pa.int32()).buffers()[1], data])

    return with_results(df, F.struct(joined(named(ids)).alias(decoded)), [decoded])
