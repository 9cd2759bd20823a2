"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import near_duplicates as near
from flightlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from flightlens.llm.line_dedup import drop_repeated_lines, lines, unwrapped, unwrapped_lines
from flightlens.llm.mixing import take_mix

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " ", "É a", "é a", "A É", "a É", "a\0b", "x" * 50_000, "X" * 50_000]


def expected_exact(texts):
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}


def test_exact_duplicates(documents, texts, make_docs):
    for docs, given in ((documents, texts), (make_docs(ODD), dict(enumerate(ODD))), (make_docs([]), {})):
        assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == expected_exact(given)


def test_drop_exact_duplicates_keeps_one_row_and_all_columns(make_docs):
    docs = make_docs([(1, "a b", "s"), (2, "A b", None), (2, "A b", None), (3, "c", "s")])
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3]


def test_texts_with_a_null_id_are_carried_along(make_docs):
    docs = make_docs([(None, "one two three four", "s"), (None, "five six seven eight", "s"), (None, "five six seven eight", "s"),
                      (1, "nine ten eleven twelve", "s")])
    once = ["five six seven eight", "nine ten eleven twelve", "one two three four"]
    assert sorted(r["text"] for r in drop_exact_duplicates(docs).collect()) == once
    docs = docs.dropDuplicates(["text"])
    assert sorted(r["text"] for r in near.drop_near_duplicates(docs).collect()) == once
    assert {r["text"] for r in take_mix(docs, share=2.0).collect()} == set(once)


def shingle_set(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def expected_near(texts, words=4):
    sets = {i: shingle_set(t, words) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= 80 * large:
            common = len(sets[a] & sets[b])
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                ra, rb = sorted((find(a), find(b)))
                root[rb] = ra
    return {i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_near_duplicates(documents, texts, make_docs):
    for docs, given in ((documents, texts), (make_docs(ODD), dict(enumerate(ODD))), (make_docs([]), {})):
        assert {r[0]: tuple(r[1:]) for r in near.near_duplicates(docs).collect()} == expected_near(given)


@pytest.fixture
def chains():
    """Invented texts: a large group of variants of one text, chains of small edits, and strangers."""
    random = np.random.default_rng(3)
    base = [f"w{k}" for k in range(120)]
    texts = []
    for _ in range(60):
        words = list(base)
        for place in random.choice(120, random.integers(0, 5), replace=False):
            words[place] = f"v{random.integers(1000)}"
        texts.append(" ".join(words))
    chain = [f"c{k}" for k in range(100)]
    for step in range(12):
        chain[8 * step:8 * step + 2] = [f"n{step}", f"m{step}"]
        texts.append(" ".join(chain))
    texts += [" ".join(f"s{random.integers(400)}" for _ in range(80)) for _ in range(10)]
    return [texts[k] for k in random.permutation(len(texts))]


def test_large_groups_are_split_into_blocks_without_losing_links(make_docs, chains, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 8)
    found = near.near_duplicates(make_docs(chains)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_near(dict(enumerate(chains)))


def test_signature_estimates_overlap():
    random = np.random.default_rng(5)
    errors = []
    for size, common in ((40, 30), (400, 200), (3000, 2700)):
        items = random.integers(0, 1 << 62, 2 * size - common).astype(np.uint64)
        a, b = near.super_min_hash([items[:size], items[size - common:]])
        errors.append(abs((a == b).mean() - common / (2 * size - common)))
    assert max(errors) < 0.12


def test_memory_for_words_is_bounded():
    shingles = near.Shingler(5)
    for part in range(4):
        text = " ".join(f"w{part}x{k}" for k in range(60_000))
        assert (shingles(text) == near.Shingler(5)(text)).all()
    assert len(shingles.known) <= 100_000 and any(word.startswith("w0x") for word in shingles.known)


def passage(name, words):
    return " ".join(f"{name}{k}" for k in range(words))


def test_repeated_passages_go_and_short_ones_stay(make_docs):
    long_line, short = passage("p", 55), "All rights reserved here."
    three = "\n".join(passage(c, 20) for c in "xyz")
    rows = [f"one\n{long_line}\n{short}", f"{short}\ntwo\n{long_line}", f"{three}\nthree", f"four\n\n{three}\n{short}",
            f"{long_line}\nfive\n  {long_line} ", None, "", passage("q", 200)]
    kept = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(make_docs(rows)).collect()}
    assert kept == {0: (rows[0], 0), 1: (f"{short}\ntwo", 1), 2: (rows[2], 0), 3: (f"four\n\n{short}", 3), 4: ("five", 2),
                    5: (None, 0), 6: ("", 0), 7: (rows[7], 0)}
    assert drop_repeated_lines(make_docs([])).count() == 0


def test_unwrapped_text_is_cut_into_the_same_lines(make_docs):
    rows = ["", " ", "\n", "a b c d", " a\n\nb  c\n", "x\ny z", "Ā é\n\u4e00 \U0001f600 a ", *ODD]
    found = make_docs(rows).select(unwrapped_lines(F.col("text")).alias("one"), F.transform(lines(F.col("text")), unwrapped).alias("other"))
    assert all(r["one"] == r["other"] for r in found.collect())


def test_a_run_goes_whole_if_its_middle_occurred_before(make_docs):
    run = [passage("h", 15), passage("m", 30), passage("t", 15)]
    rows = [f"{run[1]}\none", "\n".join(["two", *run]), "\n".join(["three", *run, "end"])]
    kept = {r["doc_id"]: r["text"] for r in drop_repeated_lines(make_docs(rows)).collect()}
    assert kept == {0: rows[0], 1: f"two\n{run[0]}\n{run[2]}", 2: "three\nend"}


def test_passages_inside_longer_lines_go(make_docs):
    told, bare = passage("p", 30) + ". " + passage("q", 30) + ".", passage("r", 60)
    rows = [f"First. {told} One.", f"Then, {told} Two.\nEnd.", f"{passage('s', 30)} {bare} three", f"{passage('t', 30)} {bare} four"]
    kept = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in drop_repeated_lines(make_docs(rows)).collect()}
    assert kept == {0: (rows[0], 0), 1: ("Then, Two.\nEnd.", 1), 2: (rows[2], 0), 3: (f"{passage('t', 30)} four", 1)}


def covered(earlier, own, least):
    """Brute force: numbers of the words in ``own`` within ``least`` words that occur in ``earlier`` texts or further up."""
    known = {tuple(text[k:k + least]) for text in earlier for k in range(len(text) - least + 1)}
    found = set()
    for k in range(len(own) - least + 1):
        run = tuple(own[k:k + least])
        if run in known or any(tuple(own[j:j + least]) == run for j in range(k - least + 1)):
            found.update(range(k, k + least))
    return found


def test_deleted_words_are_those_that_repeat(make_docs):
    """Invented texts put together from shared runs of 10 to 120 words, wrapped anew each time."""
    random = np.random.default_rng(8)
    shared = [[f"s{n}x{k}" for k in range(random.integers(10, 120))] for n in range(25)]
    texts = []
    for i in range(120):
        own = []
        for part in range(random.integers(1, 7)):
            run = shared[random.integers(25)]
            cut = random.integers(0, len(run) // 2) if random.random() < 0.3 else 0
            own += [f"o{i}x{part}x{k}" for k in range(random.integers(0, 9))] + run[cut:]
        texts.append(own)
    rows = [(i // 2, "".join(w + ("\n" if random.random() < 0.1 else " ") for w in own), "a") for i, own in enumerate(texts)]
    order = sorted(range(120), key=lambda i: (rows[i][0], i))
    kept = {}
    for r in drop_repeated_lines(make_docs(rows)).collect():
        kept.setdefault(r["doc_id"], []).append(r["text"].split())
    missed = long = 0
    for doc_id in range(60):
        earlier = [texts[i] for i in order if rows[i][0] < doc_id]
        pair = texts[2 * doc_id:2 * doc_id + 2]
        for own, other in (pair, pair[::-1]):
            # Which of two texts with one id comes first is open, so each is judged with and without the other.
            may, must = covered([*earlier, other], own, 25), covered(earlier, own, 60)
            left = next(k for k in kept[doc_id] if set(k) <= set(own) and all(w in k for n, w in enumerate(own) if n not in may))
            gone = {n for n, w in enumerate(own) if w not in left}
            assert gone <= may
            missed += len(must - {n for n, w in enumerate(own) if left.count(w) < own.count(w)})
            long += len(must)
    assert long > 3000 and missed < 0.01 * long


def test_rows_under_one_id_lose_nothing_of_their_own(make_docs):
    rows = [(1, passage("p", 60), "a"), (1, passage("q", 60), "a"), (1, passage("q", 60), "a"), (None, passage("r", 60), "a"), (2, passage("q", 60), "a")]
    found = drop_repeated_lines(make_docs(rows).withColumnRenamed("source", "key")).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["key"]) for r in found) == sorted(
        [(i or 0, "" if i == 2 else t, s) for i, t, s in rows])
    periodic = [passage("l", 3) + " " + "la " * 5000]
    assert drop_repeated_lines(make_docs(periodic)).first()["text"] == periodic[0]


def test_every_long_repeated_line_is_gone(documents):
    left = {}
    for row in drop_repeated_lines(documents.select("doc_id", "text")).collect():
        for line in row["text"].split("\n"):
            if len(line.split()) > 50:
                left[line.strip()] = left.get(line.strip(), 0) + 1
    assert left and max(left.values()) == 1
