"""The best documents for each of many searches, by the weights of the words that they share."""

from __future__ import annotations

import math
from collections import Counter
from heapq import heappush, heappushpop
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.llm.tables import documents
from furlong.llm.words import words
from furlong.session import ship_package

#: Searches answered in one pass over the documents.
ITEMS = 1024
#: Maxima that a document's sketch holds.
SLOTS = 1 << 12
#: Documents sketched at a time. A term is known by the upper 58 bits of its hash, so that the document's number fits beside it.
TOGETHER, BITS = 64, np.uint64(58)
#: Places of searches looked up at a time, at most, or those of one search.
PLACES = 1 << 14

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[128:] = BETWEEN[48:58] = BETWEEN[65:91] = BETWEEN[97:123] = False


class Terms(NamedTuple):
    """Up to 64 documents' terms: each one's length, and by document and term how often it occurs."""

    length: np.ndarray
    key: np.ndarray
    count: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return (self.key >> BITS).astype(np.int64)

    @property
    def term(self) -> np.ndarray:
        return self.key & np.uint64(2**58 - 1)


def terms_of(texts: pa.Array) -> Terms:
    word, _, _, first = words(texts, BETWEEN)
    length = np.diff(first)
    key = np.sort(np.repeat(np.arange(len(length), dtype=np.uint64) << BITS, length) | (word >> np.uint64(6)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return Terms(length, key[new], np.diff(np.append(new, len(key))))


class Item(NamedTuple):
    """A search: its terms in order and what each adds to a score per unit of impact, then the same by slot."""

    at: int
    name: int | None
    term: np.ndarray
    weight: np.ndarray
    slot: np.ndarray
    slot_weight: np.ndarray


def _item(at: int, name: int | None, repeats: Counter, weights: dict[int, int]) -> Item:
    known = sorted((t, n * weights[t]) for t, n in repeats.items() if weights.get(t))
    term, weight = np.array([t for t, _ in known], np.uint64), np.array([w for _, w in known], np.int64)
    slot, place = np.unique(term % np.uint64(SLOTS), return_inverse=True)
    total = np.zeros(len(slot), np.int64)
    np.add.at(total, place, weight)
    return Item(at, name, term, weight, slot.astype(np.int64), total)


def _batches(batches):
    """Keys and terms of the documents, some at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            yield part.column(0), terms_of(part.column(1))


def _counted(rows: DataFrame, wanted: np.ndarray) -> tuple[int, int, dict[int, int]]:
    """How many documents have terms, how many terms they have, and how many hold each wanted term."""
    def count(batches):
        held, having, total = np.zeros(len(wanted) + 1, np.int64), 0, 0
        for _, terms in _batches(batches):
            having, total = having + int((terms.length > 0).sum()), total + int(terms.length.sum())
            place = np.searchsorted(wanted, terms.term)
            found = np.append(wanted, np.uint64(2**63))[place] == terms.term
            held += np.bincount(place[found], minlength=len(held))
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen], pa.int64()), pa.array([having, total, *held[seen]], pa.int64())], ["what", "n"])

    sums = dict(rows.mapInArrow(count, "what long, n long").groupBy("what").agg(F.sum("n")).collect())
    return sums.pop(-2, 0), sums.pop(-1, 0), {int(wanted[i]): n for i, n in sums.items()}


class Best:
    """The best documents so far for each search, of those that one task has seen."""

    def __init__(self, items: list[Item], having: int, total: int, k: int):
        self.items, self.having, self.total, self.k = items, having, total, k
        self.held, self.least = [[] for _ in items], np.ones(len(items), np.int64)
        self.parts, size = [[]], 0
        for i, item in enumerate(items):
            if self.parts[-1] and size + len(item.slot) > PLACES:
                self.parts.append([])
                size = 0
            self.parts[-1].append(i)
            size += len(item.slot)

    def add(self, ids: list[int | None], terms: Terms) -> None:
        """Scores exactly, by descending bound, the documents that may still be among the best."""
        document, count = terms.document, terms.count
        norm = 25 + 75 * terms.length * self.having // self.total
        impact = 10**9 * count // (1000 * count + 8 * norm[document])
        sketch = np.zeros(SLOTS * TOGETHER, np.int64)
        np.maximum.at(sketch, (terms.term % np.uint64(SLOTS)).astype(np.int64) * TOGETHER + document, impact)
        sketch = sketch.reshape(SLOTS, TOGETHER)
        begin = np.searchsorted(document, np.arange(len(ids) + 1))
        for part in self.parts:
            some = [self.items[i] for i in part]
            found = sketch[np.concatenate([x.slot for x in some])] * np.concatenate([x.slot_weight for x in some])[:, None]
            bounds = np.add.reduceat(found, np.cumsum([0] + [len(x.slot) for x in some[:-1]]), axis=0)
            for row in np.flatnonzero((bounds >= self.least[part][:, None]).any(1)):
                i, item = part[row], some[row]
                for d in np.argsort(-bounds[row], kind="stable").tolist():
                    if bounds[row, d] < self.least[i]:
                        break
                    a, b = begin[d], begin[d + 1]
                    mine = terms.term[a:b]
                    place = np.minimum(np.searchsorted(mine, item.term), b - a - 1)
                    score = int((item.weight * impact[a:b][place])[mine[place] == item.term].sum())
                    self._keep(i, score, ids[d])

    def _keep(self, i: int, score: int, key: int | None) -> None:
        if score > 0:
            entry = (score, -(2**63) if key is None else -key, key is not None)
            (heappush if len(self.held[i]) < self.k else heappushpop)(self.held[i], entry)
            if len(self.held[i]) == self.k:
                self.least[i] = self.held[i][0][0]


def best_documents(docs: DataFrame, searches: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text") -> DataFrame:
    """The k highest-scoring documents for each search: item_id, rank from 1, key and score.

    A term's weight falls with the number of documents that hold it; its share of a score grows
    with how often it occurs, less so in long documents. Scores are whole numbers, so they don't
    depend on the order of adding. Documents that share no weighty term with a search aren't
    listed; of equal scores the smaller key comes first, null keys last. Null and blank texts,
    as documents or searches, match nothing. Rows that repeat a key are ranked each for itself.
    Other columns don't matter.

    One pass counts the searches' terms. A second folds each document's term impacts into a
    sketch of maxima. A sketch gives an upper bound of the document's score for every search;
    documents are scored exactly by descending bound until it falls below the k-th best score.
    Only each task's best are shuffled. More than ITEMS searches take further passes.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    stated = searches.select(F.col(item).cast("long").alias("item"), F.col(item_text).cast("string").alias("text")).filter("text is not null")
    blocks = max(1, -(-stated.count() // ITEMS))
    found = None
    for block in range(blocks):
        part = _search(rows, stated.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect(), k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias(key), "score")


def _search(rows: DataFrame, chosen: list, k: int) -> DataFrame:
    repeats = []
    for x in chosen:
        word = words(pa.array([x["text"]], pa.string()), BETWEEN)[0]
        repeats.append(Counter((word >> np.uint64(6)).tolist()))
    wanted = np.array(sorted(set().union(*repeats)), np.uint64)
    having, total, holding = _counted(rows, wanted)
    weights = {t: math.floor(1000 * math.log((2 * having + 2) / (2 * n + 1))) for t, n in holding.items()}
    items = [_item(i, x["item"], r, weights) for i, (x, r) in enumerate(zip(chosen, repeats))]
    items = [x for x in items if len(x.term)]

    def search(batches):
        best = Best(items, having, total, k)
        for ids, terms in _batches(batches):
            if items and len(terms.key):
                best.add(ids.to_pylist(), terms)
        held = [(x.at, x.name, -key if known else None, score) for x, entries in zip(items, best.held) for score, key, known in entries]
        yield pa.RecordBatch.from_arrays([pa.array([row[c] for row in held], pa.int64()) for c in range(4)], ["at", "item", "id", "score"])

    order = Window.partitionBy("at").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (rows.mapInArrow(search, "at long, item long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def searched_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
