from __future__ import annotations

import os

import tiktoken

from refinery.llm import tokens
from refinery.llm.jobs import default_ranks
from tests.llm.rows import SCHEMA, documents


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark):
    ranks = default_ranks()
    encoder = tiktoken.Encoding("plain", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(documents(), SCHEMA)
    coded = tokens.decode(tokens.encode(docs, ranks, starts="starts"), ranks)
    assert coded.columns == [*docs.columns, "ids", "starts", "decoded"]
    rows = coded.collect()
    assert len(rows) == docs.count()
    for r in rows:
        text = r.text or ""
        assert r.ids == encoder.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        assert r.starts == encoder.decode_with_offsets(r.ids)[1]


def test_lists_cut_inside_a_character_join_to_the_text(spark):
    ranks = default_ranks()
    docs = spark.createDataFrame([("漢字🙂𓀀",)], "text string")
    ids = tokens.encode(docs, ranks).first().ids
    assert len(ids) > 4
    parts = spark.createDataFrame([(i, [t]) for i, t in enumerate(ids)] + [(99, None)], "i int, ids array<int>")
    found = tokens.decode(parts, ranks).orderBy("i").collect()
    assert b"".join(bytes(r.decoded) for r in found).decode() == "漢字🙂𓀀"
    assert bytes(found[-1].decoded) == b""


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert tokens.decode(tokens.encode(none, ranks), ranks).collect() == []


def test_any_character_gets_the_ids_of_tiktoken(spark):
    """Newer letters are where pattern libraries differ."""
    import random

    import tiktoken

    from refinery.llm.jobs import default_ranks
    ranks, pick = default_ranks(), random.Random(5)
    own = tiktoken.Encoding("own", pat_str=tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ["".join(chr(pick.choice([pick.randint(32, 0x24F), pick.randint(0, 0xD7FF), pick.randint(0xE000, 0x10FFFF)]))
                     for _ in range(pick.randint(1, 60))) for _ in range(12_000)]
    found = tokens.encode(spark.createDataFrame([(t,) for t in texts], "text string"), ranks)
    assert [r.text for r in found.collect() if r.ids != own.encode_ordinary(r.text)] == []
