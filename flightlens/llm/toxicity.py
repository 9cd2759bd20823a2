"""Toxicity classifier that does not hold a mention of a group against a text.

A sparse linear model over words is fitted on labelled texts. For every labelled
text that names a group of people, a counterfactual copy names another group,
or people in general, instead; the model is penalised for scoring the copy
differently. So words for groups end up with the weight of a neutral word, and
insults carry the score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_batches
from flightlens.llm.linear import balanced_sample, fit_logistic

WIDTH = 1 << 22
#: Labelled rows of either kind from which the model learns.
SAMPLE = 8000
#: A word has a weight if its share among toxic texts differs from that among others by so many standard errors.
CLEAR = 5.0
THRESHOLD = 0.3
WORD = re.compile(r"[^\W\d_]+")
#: Words that name groups of people, and the neutral words they may be exchanged for.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists",
    "muslim", "christian", "jewish", "hindu", "buddhist", "gay", "lesbian", "straight", "transgender", "black", "white",
    "asian", "latino", "african", "european", "american", "immigrants", "refugees", "disabled", "blind", "deaf", "old", "young",
    "frauen", "muslime", "christen", "juden", "femmes", "hommes", "musulmans", "juifs", "mujeres", "hombres", "musulmanes")
NEUTRAL_TERMS = ("people", "person", "someone")


def place_of(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WIDTH


def word_places(batches: Iterator[pd.DataFrame], memory: int = 400_000) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """For each batch, the places of the distinct words of its texts."""
    known: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = []
        for text in batch["text"].fillna(""):
            pieces = set(text.lower().split())
            if len(known) > memory:
                known.clear()
            for piece in pieces.difference(known):
                known[piece] = np.array([place_of(w) for w in WORD.findall(piece)], np.int32).tobytes()
            rows.append(np.unique(np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)))
        yield batch, rows


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                 sample: int = SAMPLE, identity_terms: Sequence[str] = IDENTITY_TERMS,
                 swap_penalty: float = 10.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Places, their weights and the intercept, learnt from at most ``sample`` rows of each label.

    ``docs`` has the texts and ``labels`` the labels, both by ``id_col``. The
    sample is drawn from ids and labels alone, so no text is shuffled. Rows
    without text or label teach nothing. With fewer than two labels the
    model scores everything by the share of toxic rows, or 0 without rows.
    """

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, rows in word_places(batches):
            yield pd.DataFrame({"place": rows, "toxic": batch["toxic"]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
    chosen = balanced_sample(texts.select("id").join(known, "id"), "toxic", "id", sample)
    picked = docs.sparkSession.createDataFrame(
        [(int(i), int(t)) for i, t in zip(chosen["id"], chosen["toxic"])], "id bigint, toxic int").distinct()
    learnt = map_batches(texts.join(F.broadcast(picked), "id"), features, "place array<int>, toxic int").toPandas()
    target = learnt["toxic"].to_numpy(float)
    if len(set(target)) < 2:
        return np.zeros(0, int), np.zeros(0), 30.0 * (2 * target.mean() - 1) if len(target) else -30.0
    owner = np.repeat(np.arange(len(learnt)), learnt["place"].map(len))
    place = np.concatenate(learnt["place"].tolist()).astype(int)
    toxic, clean = target.sum(), (1 - target).sum()
    in_toxic = np.bincount(place, target[owner], WIDTH)
    both = np.bincount(place, minlength=WIDTH)
    share = both / len(target)
    gap = np.abs(in_toxic / toxic - (both - in_toxic) / clean)
    clear = gap > CLEAR * np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean)) + 1e-12
    groups = np.array([place_of(t) for t in identity_terms], int)
    neutral = np.array([place_of(t) for t in NEUTRAL_TERMS], int)
    clear[groups] = clear[neutral] = True
    column = np.cumsum(clear) - 1
    kept = clear[place]
    owner, place = owner[kept], place[kept]
    # One counterfactual copy for each neutral word and for the next group in the list.
    named = np.flatnonzero(np.isin(place, groups))
    following = dict(zip(groups.tolist(), np.roll(groups, 1).tolist()))
    swaps = np.array([(p, other) for p in place[named].tolist() for other in (following[p], *neutral.tolist())], int)
    weights, bias = fit_logistic(owner, column[place], np.ones(len(place)), target, int(clear.sum()), 1e-3,
                                 column[swaps] if len(swaps) else None, swap_penalty)
    places = np.flatnonzero(clear)
    return places[weights != 0], weights[weights != 0], bias


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3) for every row.

    A null text counts as empty and, like any text without known words, scores by the intercept.
    """
    places, weights, bias = model

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(WIDTH, np.float32)
        table[places] = weights
        for batch, rows in word_places(batches):
            total = np.array([table[r].sum() for r in rows]) + bias
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pd.DataFrame({id_col: batch["id"], "score": score, "predicted": (score >= THRESHOLD).astype("int32")})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), predict,
                       f"`{id_col}` {kind}, score double, predicted int")
