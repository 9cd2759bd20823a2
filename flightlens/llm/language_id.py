"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is bound into
one vector by rotating the vectors of its letters by their place and
multiplying them. A text's profile is the sum of its trigram vectors, a
language's prototype the sum over its texts, and a text gets the language whose
prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_batches

DIMENSIONS = 1024
SEED = 17
#: Texts are profiled in groups of about this many characters, which bounds memory.
GROUP_CHARS = 400_000
COLUMNS = 2048


@lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    """The vector of a letter; code 0 is the gap between words."""
    return np.random.default_rng([SEED, code]).choice(np.array([-1, 1], np.int8), DIMENSIONS)


@lru_cache(maxsize=1)
def folded_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.int32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams of many texts: the text of each, its number, and the three letters of every number.

    Runs of other characters count as one gap; each text begins and ends with one.
    """
    codes = folded_letters()[np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "replace"), "<u4")]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    letters, place = np.flatnonzero(np.bincount(codes)), None
    place = np.zeros(int(letters[-1]) + 1, np.int64)
    place[letters] = np.arange(len(letters))
    local, base = place[codes], len(letters)
    within = owner[2:] == owner[:-2]
    packed = ((local[:-2] * base + local[1:-1]) * base + local[2:])[within]
    numbers, index = np.unique(packed, return_inverse=True)
    return owner[:-2][within], index, letters[np.stack([numbers // base // base, numbers // base % base, numbers % base], 1)]


def profiles(owner: np.ndarray, index: np.ndarray, grams: np.ndarray, rows: int,
             weights: np.ndarray | None = None) -> np.ndarray:
    """The sum of trigram vectors of each of ``rows`` owners."""
    total = np.zeros((rows, DIMENSIONS), np.float32)
    for low in range(0, len(grams), COLUMNS):
        part = grams[low:low + COLUMNS]
        letters, place = np.unique(part, return_inverse=True)
        place = place.reshape(part.shape)
        single = np.stack([letter_vector(int(c)) for c in letters])
        bound = np.roll(single, 2, axis=1)[place[:, 0]] * np.roll(single, 1, axis=1)[place[:, 1]] * single[place[:, 2]]
        here = (index >= low) & (index < low + len(part)) if len(grams) > COLUMNS else slice(None)
        counts = np.bincount(owner[here].astype(np.int64) * len(part) + index[here] - low,
                             None if weights is None else weights[here], rows * len(part))
        total += counts.reshape(rows, len(part)).astype(np.float32) @ bound.astype(np.float32)
    return total


def in_groups(frame: pd.DataFrame, text: str) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about GROUP_CHARS characters together."""
    if len(frame):
        size = frame[text].str.len().cumsum() // GROUP_CHARS
        for _, group in frame.groupby(size.to_numpy()):
            yield group


def language_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language, learnt from all rows that have a language.

    Every text counts alike, however long. Each task sends one vector per
    language, so what reaches the driver is languages x dimensions. Null texts
    and texts without letters teach nothing; without rows there is no prototype.
    """

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for group in in_groups(batch, "text"):
                owner, index, grams = trigrams(list(group["text"]))
                share = 1 / np.maximum(np.bincount(owner, minlength=len(group)), 1)
                langs, of = np.unique(group["lang"].to_numpy(str), return_inverse=True)
                for lang, one in zip(langs, profiles(of[owner], index, grams, len(langs), share[owner])):
                    sums[lang] = sums.get(lang, 0) + one.astype(float)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [v.tolist() for v in sums.values()]})

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sums = (map_batches(rows, bundle, "lang string, profile array<double>")
            .select("lang", F.posexplode("profile").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score``, the cosine (0 where negative), for every row.

    A null text, one without letters, and any text where there are no prototypes is ``und`` with score 0.
    """
    langs, stack = np.array([*prototypes, "und"]), np.array(list(prototypes.values()), np.float32)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in in_groups(batch.assign(text=batch["text"].fillna("")), "text"):
                texts = list(group["text"])
                best, score = np.full(len(texts), len(langs) - 1), np.zeros(len(texts))
                if len(stack):
                    owner, index, grams = trigrams(texts)
                    own = profiles(owner, index, grams, len(texts))
                    cosine = own @ stack.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
                    lettered = np.bincount(owner, grams[index].any(axis=1), len(texts)) > 0
                    best = np.where(lettered, cosine.argmax(axis=1), best)
                    score = np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0.0)
                yield pd.DataFrame({id_col: group["id"], "lang_pred": langs[best], "score": score})

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), predict,
                       f"`{id_col}` {kind}, lang_pred string, score double")
