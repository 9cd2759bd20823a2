"""Ranked lexical search: the best documents for each item, by bounds on document intervals.

Each task indexes its documents a few thousand at a time. A posting list holds
the documents of one term with the term's impact in each, and a sparse table
over it gives the greatest impact within any interval of documents. Summed over
an item's terms these maxima bound every score in the interval. The search
opens the intervals with the greatest bounds first, splits each at its document
of greatest impact, and ends when no interval can hold a better document than
those found. The best documents of an earlier index bound the search in the
next one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import map_batches, stored

#: Bytes of a term are ASCII letters and digits and all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Documents in one index, and the length from which an interval's documents are scored one by one.
INDEX_DOCS = 4096
SHORT = 32
#: Intervals opened at a time.
OPENED = 64
#: Items that one pass over the documents serves.
ITEMS = 4096


def terms(text: bytes) -> list[bytes]:
    """The terms of a text given in UTF-8, repeats included; only A-Z are lower-cased."""
    return text.translate(TERM_BYTES).split()


class ImpactIndex:
    """Posting lists of some documents, with range maxima over the impacts of each list.

    ``owner``, ``term`` and ``impact`` describe the postings; ``owner`` counts
    the documents from 0 to ``size`` - 1.
    """

    def __init__(self, owner: np.ndarray, term: np.ndarray, impact: np.ndarray, size: int):
        order = np.lexsort((owner, term))
        self.size = size
        self.owner, self.impact = owner[order], impact[order]
        self.place = term[order].astype(np.int64) * size + self.owner
        longest = int(np.bincount(term).max(initial=1))
        # Row k holds, for each posting, the place of the greatest impact among the 2 ** k postings from it on.
        best = [np.arange(len(order), dtype=np.int32)]
        while 2 << (len(best) - 1) <= longest:
            here, half = best[-1], 1 << (len(best) - 1)
            later = np.append(here[half:], here[len(here) - half:])
            best.append(np.where(self.impact[later] > self.impact[here], later, here))
        self.best = np.array(best)

    def ranges(self, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each asked term (rows) for each interval (columns) begin and end."""
        first = asked[:, None].astype(np.int64) * self.size
        return np.searchsorted(self.place, first + low), np.searchsorted(self.place, first + high)

    def bounds(self, begin: np.ndarray, end: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval the sum of its terms' greatest impacts, and the document with the greatest one."""
        count = end - begin
        level = np.frexp(np.maximum(count, 1))[1] - 1
        left = self.best[level, np.minimum(begin, len(self.owner) - 1)]
        right = self.best[level, np.maximum(end - (1 << level), 0)]
        top = np.where(self.impact[right] > self.impact[left], right, left)
        worth = np.where(count > 0, self.impact[top] * weight[:, None], 0)
        return worth.sum(axis=0), self.owner[top[worth.argmax(axis=0), np.arange(worth.shape[1])]]

    def scores(self, begin: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores of the documents whose postings are given, by document; 0 for all others."""
        count = (end - begin).ravel()
        ends = count.cumsum()
        postings = np.arange(ends[-1]) + np.repeat(begin.ravel() - ends + count, count)
        worth = self.impact[postings] * np.repeat(np.broadcast_to(weight[:, None], begin.shape).ravel(), count)
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.owner[postings], worth)
        return total

    def search(self, asked: np.ndarray, weight: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``most`` best of those scoring ``least`` or more."""
        found, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high = np.array([0]), np.array([self.size])
        begin, end = self.ranges(asked, low, high)
        bound, split = self.bounds(begin, end, weight)
        while len(low := low[keep := bound >= least]):
            high, bound, split, begin, end = high[keep], bound[keep], split[keep], begin[:, keep], end[:, keep]
            order = np.argsort(-bound, kind="stable")
            now, later = order[:OPENED], order[OPENED:]
            whole = high[now] - low[now] <= SHORT
            short, long = now[whole], now[~whole]
            # Long intervals are split: the document itself is scored, its two sides wait.
            at = split[long]
            one = self.ranges(asked, at, at + 1)
            total = self.scores(np.hstack([begin[:, short], one[0]]), np.hstack([end[:, short], one[1]]), weight)
            new = np.flatnonzero(total >= least)
            found, score = np.append(found, new), np.append(score, total[new])
            if len(score) >= most:
                least = max(least, int(np.partition(score, -most)[-most]))
                found, score = found[score >= least], score[score >= least]
            sides_low, sides_high = np.append(low[long], at + 1), np.append(at, high[long])
            side_begin, side_end = np.hstack([begin[:, long], one[1]]), np.hstack([one[0], end[:, long]])
            side_bound, side_split = self.bounds(side_begin, side_end, weight)
            low, high = np.append(low[later], sides_low), np.append(high[later], sides_high)
            bound, split = np.append(bound[later], side_bound), np.append(split[later], side_split)
            begin, end = np.hstack([begin[:, later], side_begin]), np.hstack([end[:, later], side_end])
        return found, score


def postings(docs: DataFrame, words: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_terms`` and, for the terms in ``words``, ``terms`` and their ``counts``, of documents with any term."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                if text and (found := terms(text)):
                    held = [(words[t], n) for t, n in Counter(found).items() if t in words]
                    rows.append((doc_id, len(found), [t for t, _ in held], [n for _, n in held]))
            yield pd.DataFrame(rows, columns=["id", "n_terms", "terms", "counts"])

    return map_batches(docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text")), read,
                       "id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


def _rank_block(docs: DataFrame, items: list, most: int, id_col: str, text_col: str) -> DataFrame:
    words: dict[bytes, int] = {}
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(words.setdefault(t, len(words)) for t in terms((text or "").encode()))
    held = stored(postings(docs, words, id_col, text_col), "postings")
    n_docs, n_terms = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weight = np.zeros(len(words), np.int64)
    for term, df in held.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row per asked term
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    wanted = [(item, np.fromiter(sorted(found), np.int32, len(found))) for item, found in asked.items() if found]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for batch in indexed(batches):
            # Documents whose chief term is the same stand together, which tightens the bounds.
            chief = [t[np.argmax(n)] if len(t) else -1 for t, n in zip(batch["terms"], batch["counts"])]
            batch = batch.iloc[np.argsort(chief, kind="stable")]
            sizes = batch["terms"].map(len).to_numpy()
            if not sizes.any():
                continue
            owner = np.repeat(np.arange(len(batch)), sizes)
            count = np.concatenate(batch["counts"].tolist()).astype(np.int64)
            damping = 10 + 90 * batch["n_terms"].to_numpy(np.int64) * n_docs // n_terms
            index = ImpactIndex(owner, np.concatenate(batch["terms"].tolist()).astype(np.int64),
                                10 ** 9 * count // (1000 * count + 8 * damping[owner]), len(batch))
            ids = batch["id"].to_numpy()
            for k, (_, found) in enumerate(wanted):
                old_ids, old = best[k]
                places, score = index.search(found, weight[found], most, max(1, int(old[-1])) if len(old) == most else 1)
                new_ids, new = np.append(old_ids, ids[places]), np.append(old, score)
                order = np.lexsort((new_ids, -new))[:most]
                best[k] = new_ids[order], new[order]
        yield pd.DataFrame([(k, doc_id, score) for k, (ids, scores) in enumerate(best) for doc_id, score in zip(ids, scores)],
                           columns=["item", "id", "score"])

    found = map_batches(held, search, "item int, id bigint, score bigint")
    names = docs.sparkSession.createDataFrame([(k, item) for k, (item, _) in enumerate(wanted)], "item int, item_id bigint")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(names), "item")
            .select("item_id", "rank", F.col("id").alias(id_col), "score"))


def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in tables of at most ``INDEX_DOCS``."""
    held, rows = [], 0
    for batch in batches:
        for low in range(0, len(batch), INDEX_DOCS):
            part = batch.iloc[low:low + INDEX_DOCS]
            if rows + len(part) > INDEX_DOCS:
                yield pd.concat(held)
                held, rows = [], 0
            held.append(part)
            rows += len(part)
    if rows:
        yield pd.concat(held)


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` (from 1), id and ``score``.

    ``items`` has ``item_id`` and ``text``. A term counts once for an item and
    more for a document the rarer it is in ``docs``, the oftener the document
    has it and the shorter the document is. Only scores above 0 are returned;
    equal scores go by ascending id. Ids are whole numbers, not null; rows repeated under
    one id rank each. Items that share an id are one item with the terms of all.
    Null and empty texts have no terms: such items get no rows, and such
    documents are neither found nor counted. Texts are read whole, however long.
    Items are served some thousands at a time, each such block by its own pass
    over ``docs``.
    """
    blocks = max(1, -(-items.count() // ITEMS))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = None
    for k in range(blocks):
        some = items.where(block == k).select(F.col("item_id").cast("bigint"), "text").collect()
        part = _rank_block(docs, some, most, id_col, text_col)
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked
