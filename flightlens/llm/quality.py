"""Quality classifier learnt from weak labels.

Heuristic labellers look at letters, words and repetition and vote good, bad or
nothing. How often each combination of votes occurs, counted over all
documents, lets expectation-maximisation estimate how reliable every labeller
is. The resulting posteriors label documents, and a linear scorer over hashed
word shapes learns from these, so that it also judges documents on which the
labellers are silent.
"""

from __future__ import annotations

import re
import warnings
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import REMEMBERED_WORDS, forget_late_words, map_batches, stored, with_key
from flightlens.llm.linear import balanced_sample, fit_logistic

WIDTH = 1 << 14
#: Rows of either kind from which the scorer learns.
SAMPLE = 5000
SHAPES = ((re.compile(r"[^\W\d_a-z]*[A-Z][^\W\d_a-z]+"), "A"), (re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "9"))
REPEATED = re.compile(r"([^\w\s])\1+")
#: Letters, capitals and digits in turns, as encoded data has them.
MIXED = re.compile(r"[aA9]{5,}")
MARKED = re.compile(r"[^\w\s]{5,}")
#: Longer words are judged in pieces, so that text without spaces has words too.
LONGEST_WORD, PIECE = 30, 12
#: Texts with fewer words, pieces included, say too little to be judged.
LEAST_WORDS = 5
#: Shorter texts show less of a word shape's share, so they are judged more by the share of good texts.
FULL_WORDS = 30
#: What a labeller says; it is silent where its question doesn't apply.
BAD, GOOD, UNSURE, SILENT = 0, 1, 2, 3


def shape(word: str) -> str:
    """A word with its runs of letters, capitals and digits reduced to one character each."""
    for pattern, sign in SHAPES:
        word = pattern.sub(sign, word)
    return MIXED.sub("m", MARKED.sub("*", REPEATED.sub(r"\1+", word)))


def text_words(text: str) -> list[str]:
    """The words of a text, long ones in pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [piece for word in words
            for piece in ([word] if len(word) <= LONGEST_WORD else [word[k:k + PIECE] for k in range(0, len(word), PIECE)])]


def vote(value: float, good_below: float, bad_above: float) -> int:
    return GOOD if value < good_below else BAD if value > bad_above else UNSURE


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: 0 white space, 1 letter or digit, 2 capital, 3 other mark."""
    return np.array([0 if c.isspace() else 2 if c.isupper() else 1 if c.isalnum() else 3
                     for c in map(chr, range(0x110000))], np.uint8)


def repeated_pairs(words: list[str]) -> int:
    """How many pairs of neighbouring words occurred before in the text."""
    return max(len(words) - 1, 0) - len(set(zip(words, words[1:])))


def votes(text: str, words: list[str], repeated: int) -> list[int]:
    """What each labeller says about a text: two judge its marks, two its capitals, five its repetition.

    Letters are only judged where they are the greater part. Repetition speaks
    against any text, but its absence speaks for one only if it has ordinary words.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return [SILENT] * 8
    kinds = character_kinds()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    space, small, capital, marks = np.bincount(kinds, minlength=4).tolist()
    mark = np.concatenate([[False], kinds == 3])
    inner = np.count_nonzero((kinds[1:] == 2) & (kinds[:-1] == 1))  # capitals within words
    doubled = np.count_nonzero(mark[2:] & mark[1:-1] & ~mark[:-2])
    common = max(Counter(words).values())
    again = sum(map(eq, words, words[1:]))
    raw = text.encode("utf-8", "replace")
    letters = small + capital
    said = [vote(capital / max(letters, 1), 0.2, 0.5) if letters > marks else SILENT, vote(marks / max(letters + marks, 1), 0.1, 0.2),
            vote(inner / max(letters, 1), 0.02, 0.08) if letters > marks else SILENT]
    repetition = [vote(doubled / n, 0.05, 0.25), vote(common / n, 0.15, 0.3), vote(repeated / (n - 1), 0.3, 0.6), vote(again / n, 0.1, 0.3)]
    if n >= 50:  # shorter texts never compress well, which says nothing about them
        repetition.append(vote(1 - len(zlib.compress(raw, 1)) / len(raw), 0.75, 0.85))
    else:
        repetition.append(SILENT)
    if n > 2 * (1 + space):
        repetition = [SILENT if v == GOOD else v for v in repetition]
    return said + repetition


def labeller_posteriors(patterns: pd.DataFrame, rounds: int = 1000) -> np.ndarray:
    """The probability that each pattern of votes (column ``votes``, with ``n`` documents) means bad."""
    cast = np.array(patterns["votes"].tolist(), int).reshape(len(patterns), -1)
    n = patterns["n"].to_numpy(float)
    bad = np.where((cast == BAD).any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        odds = np.log((bad @ n + 1) / ((1 - bad) @ n + 1)) * np.ones(len(n))
        for k in range(cast.shape[1]):
            said = np.eye(4)[cast[:, k]][:, :SILENT]
            if_bad, if_good = (bad * n) @ said + 0.5, ((1 - bad) * n) @ said + 0.5
            odds += np.append(np.log(if_bad / if_bad.sum()) - np.log(if_good / if_good.sum()), 0)[cast[:, k]]
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - bad).max() < 1e-6:
            return new
        bad = new
    warnings.warn(f"the labellers' accuracies still changed after {rounds} rounds")
    return bad


def quality_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher is better) and ``kept`` (score of at least 0.5) for every row.

    A null text counts as empty. Texts of fewer than five words are kept, with
    the share of good documents as score; words of more than 30 characters count
    as several, so long text without spaces is judged as well. Where no text is
    bad, or none good, all are kept with score 1. Equal texts get equal scores,
    rows repeated under one id a row each, and texts of any length are read whole.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for batch in batches:
            said, place, share = [], [], []
            for text in batch["text"].fillna(""):
                words = text_words(text)
                repeated = repeated_pairs(words)
                said.append(votes(text, words, repeated))
                if len(known) > REMEMBERED_WORDS:
                    forget_late_words(known, REMEMBERED_WORDS)
                for word in set(words).difference(known):
                    known[word] = zlib.crc32(shape(word).encode("utf-8", "replace")) % (WIDTH - 2)
                places = np.fromiter(map(known.__getitem__, words), int, len(words))
                again = sum(map(eq, words, words[1:]))
                if len(words) < LEAST_WORDS:
                    place.append([])
                    share.append([])
                    continue
                found, counts = np.unique(places, return_counts=True)
                place.append(np.append(found, [WIDTH - 2, WIDTH - 1]))
                share.append(np.sqrt(np.append(counts, [repeated, again]) / max(len(words), FULL_WORDS)))
            yield pd.DataFrame({"id": batch["id"], "votes": said, "place": place, "share": share})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), features,
                              f"id {kind}, votes array<int>, place array<int>, share array<float>"), "quality-features")
    patterns = rows.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).toPandas()  # at most 3 ^ labellers
    patterns = patterns[np.array([any(v != SILENT for v in said) for said in patterns["votes"]], bool)].reset_index(drop=True)
    patterns["bad"] = labeller_posteriors(patterns) if len(patterns) else []
    learnt = docs.sparkSession.createDataFrame(
        [(list(map(int, v)), int(b < 0.5)) for v, b in zip(patterns["votes"], patterns["bad"])], "votes array<int>, good int")
    sampled = balanced_sample(rows.join(F.broadcast(learnt), "votes").select("id", "place", "share", "good"), "good", "id", sample)
    if sampled["good"].nunique() < 2:
        return rows.select(F.col("id").alias(id_col), F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    owner = np.repeat(np.arange(len(sampled)), sampled["place"].map(len))
    weights, bias = fit_logistic(owner, np.concatenate(sampled["place"].tolist()).astype(int), np.concatenate(sampled["share"].tolist()),
                                 sampled["good"].to_numpy(float), WIDTH, 1e-4)

    # The sample holds both kinds alike; the corpus does not.
    good = float(patterns["n"][patterns["bad"] < 0.5].sum())
    odds = np.log(good / (patterns["n"].sum() - good))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = np.array([weights[p] @ s + bias if len(p) else 0 for p, s in zip(batch["place"], batch["share"])]) + odds
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pd.DataFrame({id_col: batch["id"], "score": chance, "kept": (chance >= 0.5) | (batch["place"].map(len) == 0)})

    return map_batches(rows.select("id", "place", "share"), score, f"`{id_col}` {kind}, score double, kept boolean")


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the classifier rejects; columns unchanged."""
    keyed = with_key(docs, id_col, text_col)
    rejected = stored(quality_scores(keyed, "_key", text_col).where("NOT kept").select("_key").distinct(), "quality-rejected")
    return keyed.join(rejected, "_key", "left_anti").select(*docs.columns)
