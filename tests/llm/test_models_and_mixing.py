"""Classifiers on held-out rows, fingerprints under edits, and the source mix against its targets."""

from __future__ import annotations

import base64
import os
from itertools import cycle

import numpy as np
from pyspark.sql import functions as F

from flightlens.llm import fingerprints, language_id, mixing, quality, toxicity


def test_languages_of_held_out_documents(documents, make_docs):
    known = language_id.language_prototypes(documents.where("doc_id % 4 <> 2"))
    found = language_id.identify_languages(documents.where("doc_id % 4 = 2"), known).join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language_id.identify_languages(make_docs([None, "", "12 !?", "x"]), known).collect()
    assert [r["lang_pred"] == "und" for r in sorted(odd)] == [True, True, True, False]
    assert language_id.language_prototypes(documents.limit(0)) == {}


def test_quality_scores_follow_labels(spark, sf001, documents, make_docs):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = quality.quality_scores(documents).join(labels, "doc_id").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in rows]) > 0.95
    assert [r["kept"] for r in quality.quality_scores(make_docs([None, "", "Short."])).collect()] == [True] * 3
    assert quality.quality_scores(make_docs([])).count() == 0


def test_text_without_spaces_is_judged(spark, documents):
    """Junk made up for the test: encoded bytes, symbols and one repeated syllable, and Japanese and Thai-like prose without spaces."""
    random = np.random.default_rng(9)
    junk = [base64.b64encode(random.bytes(n)).decode() for n in (300, 3000, 30_000, 300_000)] * 4
    junk += ["".join(random.choice(list("#$%&*+=~^|<>"), n)) for n in (200, 2000, 120_000)] * 4 + ["lorem" * 400, "ab" * 5000] * 2
    letters = [chr(c) for c in range(0x3041, 0x3096)], [chr(c) for c in range(0xE01, 0xE2F)]
    good = ["".join(random.choice(letters[k % 2], 400)) + "\u3002" for k in range(20)]
    added = spark.createDataFrame([(10 ** 6 + k, t) for k, t in enumerate(junk + good)], "doc_id bigint, text string")
    scored = quality.quality_scores(documents.select("doc_id", "text").union(added)).where("doc_id >= 1000000").orderBy("doc_id").collect()
    assert [r["kept"] for r in scored] == [False] * len(junk) + [True] * len(good)


def test_repetition_late_in_a_text_counts():
    text = " ".join(f"w{k * 7919 % 100_003}" for k in range(12_000)) + " the same again" * 100_000
    words = text.split()
    assert quality.votes(text, words, quality.repeated_pairs(words))[-1] == quality.BAD


def test_naming_a_group_is_not_held_against_a_text(make_docs):
    """Invented sentences in which insults and the name of a group mostly occur together."""
    rows = [f"those women are total idiots number{k}" if k % 2 else f"people went to the market number{k}" for k in range(400)]
    labelled = make_docs(rows).withColumn("toxic", (F.col("doc_id") % 2).cast("int"))
    asked = make_docs(["the women went to the market", "the people went to the market", "total idiots", None])

    def scores(penalty):
        model = toxicity.fit_toxicity(labelled, labelled, swap_penalty=penalty)
        return [r["score"] for r in sorted(toxicity.toxicity_scores(asked, model).collect())]

    held, plain = scores(10.0), scores(0.0)
    assert abs(held[0] - held[1]) < 0.5 * abs(plain[0] - plain[1])
    assert held[2] > 0.3 > held[1]


def test_fingerprints_tell_edits_from_other_texts(documents, make_docs):
    rows = fingerprints.compare_with_edits(documents).collect()
    assert np.mean([r["near_edited"] > r["near_next"] for r in rows]) > 0.9
    same = fingerprints.compare_with_edits(make_docs([None, "", "a b c d", "a b c d"])).orderBy("doc_id").collect()
    assert same[2]["fingerprint"] == same[3]["fingerprint"] and same[2]["near_next"] == 1.0
    assert [r["n_chars"] for r in same] == [0, 0, 7, 7]


def test_fingerprints_of_many_copies_survive_edits(make_docs):
    copy = " ".join(f"c{k}" for k in range(40))
    rows = [copy if i % 3 == 0 else " ".join(f"d{i}x{k}" for k in range(40)) for i in range(150)]
    found = fingerprints.compare_with_edits(make_docs(rows)).where("doc_id % 3 = 0").collect()
    assert np.mean([r["near_edited"] for r in found]) > 0.3


def test_mix_comes_near_its_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    weight, left, open_ = dict(zip(sorted(sizes), cycle((5, 2, 1)))), 1.5 * sum(sizes.values()), set(sizes)
    while full := {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]}:
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    for s in sizes:
        wanted = left * weight[s] / sum(weight[o] for o in open_) if s in open_ else 2 * sizes[s]
        assert abs(target[s] - wanted) < 1e-3 and abs(taken[s] - wanted) < 0.02 * wanted


def test_small_sources_come_near_their_targets(make_docs):
    docs = make_docs([(k, "word " * 50, "a") for k in range(200)] + [(200, "word " * 10, "b"), (201, "word " * 700, "c")])
    taken, target = {}, {}
    for r in mixing.mix_sources(docs, blocks=20).collect():
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= max(1, 0.01 * target[s]) for s in "bc")


def test_mix_of_many_shards_comes_near_its_targets(documents):
    rows = mixing.mix_sources(documents, shard_words=200).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["taken"] - r["target"]) < 0.02 * r["target"] for r in rows)


def test_mix_of_odd_rows(make_docs):
    docs = make_docs([(1, None, None), (2, "", "a"), (3, "x y", None), (3, "x y", None)])
    assert mixing.mix_sources(docs).count() == 4
    assert mixing.take_mix(docs).columns == docs.columns
    assert mixing.mix_sources(make_docs([])).count() == 0
