"""Token ids, token files and packed sequences: exact round trips."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flightlens.llm import packing, token_files
from flightlens.llm.tokens import PieceTokenizer

ODD = [None, "", " ", "a  b\n\n c \n", "x\x1cy z q 　 r", "it's İSTANBUL Σας ΣΑΣ. é ́a <|endoftext|>",
       "a\n", "\n a", "a \n b", "\tTab\t\tx", "Foo. BAR, É. ÉA! don't. x.. a1. ,", "word " * 30_000,
       "and*** |of|&&& x_y_ it's' don''t É$$$ \nÉ.\"s a.b. #", "one\ntwo, three!!\n(four) five",
       "a\tb\tc\n\n", "a\u3000b\xa0c\n\n", "one <|endoftext|> two", "<|startoftext|>", "a <b| c"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request, tokenizer_dir):
    return os.path.join(tokenizer_dir, request.param)


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [got.ids for got in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts(path, texts):
    given = ODD + list(texts.values())[:150]
    for memory in (500_000, 50):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in PieceTokenizer(path, memory).encode(given)]
        assert found == ids_of(path, given)


def test_token_files_round_trip(spark, make_docs, path):
    folder = tempfile.mkdtemp(prefix="token-files-")
    token_files.write_token_files(make_docs(ODD).repartition(3), f"{folder}/t", path, end_id=2)
    wanted, start = {}, 0
    for doc_id, ids in enumerate(ids_of(path, ODD)):
        wanted[doc_id] = (start, [*ids, 2])
        start += len(ids) + 1
    rows = token_files.read_token_files(spark, f"{folder}/t").collect()
    assert {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows} == wanted
    flat = [i for _, ids in wanted.values() for i in ids]
    asked = spark.createDataFrame([(0,), (17,), (start - 1,), (start + 5,)], "position bigint")
    found = token_files.read_ids_at(spark, f"{folder}/t", asked).collect()
    assert {r["position"]: r["token_id"] for r in found} == {p: flat[p] for p in (0, 17, start - 1)}


def test_any_id_is_read_alone():
    ids = np.random.default_rng(1).integers(0, 70_000, 5000)
    ids[::3] %= 200
    levels = token_files.encode_levels(ids)
    assert (token_files.decode_levels(levels) == ids).all()
    assert [token_files.id_at(levels, k) for k in range(len(ids))] == ids.tolist()


def test_sequences_hold_every_id_once_with_little_padding(documents, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    wanted = {k: [*ids, 0] for k, ids in zip(texts, ids_of(path, texts.values()))}
    rows = packing.pack_corpus(documents, path, end_id=0).collect()
    found = {k: [None] * len(ids) for k, ids in wanted.items()}
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["n_tokens"] <= 1024
        for piece in row["pieces"]:
            place = slice(piece["start"], piece["start"] + piece["length"])
            assert set(found[piece["doc_id"]][place]) == {None}
            found[piece["doc_id"]][place] = ids[piece["offset"]:piece["offset"] + piece["length"]]
    assert found == wanted
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    assert sum(map(len, wanted.values())) > 0.97 * 1024 * len(rows)


def test_patterns_meet_any_demand_exactly():
    random = np.random.default_rng(2)
    for kinds in (1, 5, 60, 128):
        sizes = np.sort(random.choice(np.arange(1, 129), kinds, replace=False))
        demand = random.integers(1, 900, kinds)
        plan = packing.cutting_patterns(sizes, demand, 128)
        assert all(pattern @ sizes <= 128 for pattern, _ in plan)
        assert (sum(pattern * times for pattern, times in plan) == demand).all()


def test_packed_pieces_keep_their_columns(spark):
    rows = [(k, 1024 * part, length, "mine") for k in range(300) for part, length in enumerate((1024, 1 + 37 * k % 1023))]
    pieces = spark.createDataFrame(rows, "doc_id bigint, start bigint, length bigint, _class string").withColumn("a.b", F.lit(1))
    packed = packing.pack_pieces(pieces).collect()
    assert sorted(tuple(r[:4]) for r in packed) == sorted(rows)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        assert [offset for offset, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 1024


def test_no_documents(spark, make_docs, path):
    assert packing.pack_corpus(make_docs([]), path, end_id=0).count() == 0
