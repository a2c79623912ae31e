"""Benchmark items that turn up in documents, whole or with a few words changed."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents, keep
from furlong.llm.words import text_bytes, words
from furlong.session import ship_package

#: Items searched for at a time; more are searched for in further passes over the documents.
ITEMS = 4096
#: Outputs of a walk that must agree.
SAMPLED = 4
#: Longer items are looked for through parts of half as many to as many words.
LONG = 63
#: More walks than any settings need that can reach their recall.
HOPELESS = 1000
#: Words of documents walked over at a time, so that they stay in a core's cache.
STRETCH = 1 << 16


def distance_within(item: list[int], region: list[int]) -> tuple[int, int]:
    """The least edit distance of an item to any part of a region, and where the first such part ends.

    Myers' bit-vector algorithm over words: one step for each word of the region.
    """
    at = defaultdict(int)
    for i, word in enumerate(item):
        at[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, now, best = full, 0, len(item), (len(item), 0)
    for end, word in enumerate(region, 1):
        match = at.get(word, 0)
        across = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        now += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        match |= minus
        plus, minus = down | (full & ~(match | up)), up & match
        best = min(best, (now, end))
    return best


class Walk(NamedTuple):
    """One hash table of item windows: sorted keys, and each one's part and first word in it."""

    step: int
    sampled: list[int]
    turn: int
    keys: np.ndarray
    part: np.ndarray
    shift: np.ndarray
    mask: np.ndarray
    bits: np.uint64


def walk_keys(text: np.ndarray, starts: np.ndarray, sampled: list[int], turn: int) -> np.ndarray:
    """Walks from each start, staying at a word or moving on by bits of its hash, and hashes the sampled outputs."""
    at, key = starts.copy(), np.zeros(len(starts), np.uint64)
    for i in range(sampled[-1] + 1):
        word = text[at]
        if i in sampled:
            key = (key ^ word) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        at += ((word >> np.uint64((turn * 23 + i) % 64)) & np.uint64(1)).view(np.int64)
    return key


class Search:
    """Looks for items in word sequences by locality-sensitive hashing of edit distance.

    An item of more than LONG words is looked for through its parts: of all of them, one at least
    has no more than its share of the edits. Parts are classed by length. Windows as long as the
    class's shortest part, less a quarter, are taken from documents at every quarter of it, and
    from parts at every word, so that one of each starts at the same word. A random walk over a
    window turns edits into few differing outputs (the CGK embedding); where walks agree in some
    sampled outputs, the whole item is compared exactly. Walks are repeated until they find edited
    copies of the parts themselves with the target recall.
    """

    def __init__(self, items: list[np.ndarray], edits: float, recall: float):
        self.items, self.edits, self.walks = items, edits, []
        self.distinct = [frozenset(item.tolist()) for item in items]
        self.parts, self.owner, self.offset = [], [], []
        for i, item in enumerate(items):
            cuts = np.linspace(0, len(item), -(-len(item) // LONG) + 1).astype(int)
            self.parts += [item[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            self.owner += [i] * (len(cuts) - 1)
            self.offset += cuts[:-1].tolist()
        classes, rng = defaultdict(list), np.random.default_rng(16)
        for i, part in enumerate(self.parts):
            classes[1 << (len(part).bit_length() - 1)].append(i)
        for least, members in classes.items():
            wanted = rng.permutation(np.resize(members, max(200, min(len(members), 1000))))[:1000]
            pieces = []
            for i in wanted:
                pieces += [rng.integers(0, 2**63, rng.integers(least, 2 * least)).astype(np.uint64), self._edited(self.parts[i], rng)]
            begin = np.cumsum([0] + [len(x) for x in pieces])[:-1:2]
            text, found, turn = np.concatenate(pieces), np.zeros(len(wanted), bool), 0
            while found.mean() < recall:
                if turn == HOPELESS:
                    raise ValueError(f"items of {least} words aren't found with recall {recall} when {edits} of them may be edited")
                walk = self._table(members, least, turn, rng)
                for part, at in self._agreeing(walk, text):
                    place = np.searchsorted(begin, at, "right") - 1
                    found[place] |= wanted[place] == part
                self.walks.append(walk)
                turn += 1

    def _edited(self, item: np.ndarray, rng) -> np.ndarray:
        words_ = item.tolist()
        for _ in range(int(self.edits * len(item))):
            i, kind = int(rng.integers(len(words_))), int(rng.integers(3))
            words_[i:i + (kind != 1)] = [int(rng.integers(2**63))] * (kind != 2)
        return np.array(words_, np.uint64)

    def _table(self, members: list[int], least: int, turn: int, rng) -> Walk:
        window = least - least // 4
        sampled = sorted(rng.choice(window, min(SAMPLED, window), replace=False).tolist())
        part = np.concatenate([np.full(len(self.parts[i]) - window + 1, i) for i in members])
        shift = np.concatenate([np.arange(len(self.parts[i]) - window + 1) for i in members])
        begin = np.cumsum([0] + [len(x) for x in self.parts])
        keys = walk_keys(np.concatenate(self.parts), begin[part] + shift, sampled, turn)
        # At most a sixteenth of the mask is set, up to 2^16 windows.
        order, size = np.argsort(keys), min(20, (16 * len(keys)).bit_length())
        mask, bits = np.zeros(1 << size, bool), np.uint64(64 - size)
        mask[keys >> bits] = True
        return Walk(max(1, least // 4), sampled, turn, keys[order], part[order].astype(np.int32), shift[order].astype(np.int32), mask, bits)

    @staticmethod
    def _agreeing(walk: Walk, text: np.ndarray):
        """Parts and the places where they would begin."""
        padded = np.concatenate([text, np.zeros(walk.sampled[-1] + 1, np.uint64)])
        for low in range(0, len(text), STRETCH):
            starts = np.arange(-(-low // walk.step) * walk.step, min(low + STRETCH, len(text)), walk.step)
            keys = walk_keys(padded, starts, walk.sampled, walk.turn)
            some = np.flatnonzero(walk.mask[keys >> walk.bits])
            low_, high_ = np.searchsorted(walk.keys, keys[some]), np.searchsorted(walk.keys, keys[some], "right")
            for start, a, b in zip(starts[some].tolist(), low_.tolist(), high_.tolist()):
                for i in range(a, b):
                    yield int(walk.part[i]), start - int(walk.shift[i])

    def find(self, text: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Per document and item the closest part within the allowed edits: (document, item, edits,
        first word, word after). Document i has the words from first[i] on."""
        maybe, best = {(self.owner[part], at - self.offset[part]) for walk in self.walks for part, at in self._agreeing(walk, text)}, {}
        begin = first.tolist()
        for item, at in sorted(maybe):
            size = len(self.items[item])
            room = int(self.edits * size)
            document = bisect_right(begin, min(max(at + size // 2, 0), len(text) - 1)) - 1
            low, high = max(at - room, begin[document]), min(at + size + room, begin[document + 1])
            region = text[low:high].tolist()
            if len(self.distinct[item].difference(region)) > room:  # each missing word is an edit at least
                continue
            words_ = self.items[item].tolist()
            edits, end = distance_within(words_, region)
            if edits <= room and (edits, low) < best.get((document, item), (room + 1,))[:2]:
                length = distance_within(words_[::-1], region[:end][::-1])[1]
                best[document, item] = (edits, low, low + end - length, low + end)
        return [(*pair, edits, a, b) for pair, (edits, _, a, b) in best.items()]


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
          edits: float = 0.2, recall: float = 0.98, least_words: int = 1) -> DataFrame:
    """Documents that hold a benchmark item, with at most `edits` of its words changed, added or left out.

    Returns a row per document and item: key, item, edits (the least number of words), and start
    and length of that part in characters. Copies with fewer edits than allowed are found more
    surely than `recall`, unchanged ones always. Items of fewer than five words are thus found as
    they are; `least_words` leaves out those that say too little. Null and blank texts hold none. Rows that repeat a key have
    rows of their own. Other columns don't matter.

    Items are searched for in blocks of bounded size, each in one pass over the documents that
    shuffles nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    stated = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).cast("string").alias("text")).filter("text is not null")
    blocks, schema = max(1, -(-stated.count() // ITEMS)), "id long, item long, edits long, start long, length long"
    found = None
    for block in range(blocks):
        chosen = stated.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        word, _, _, first = words(pa.array([x["text"] for x in chosen], pa.string()))
        held = [(x["item"], word[a:b]) for x, a, b in zip(chosen, first[:-1], first[1:]) if b - a >= least_words]
        if held:
            part = rows.mapInArrow(_searcher([x for x, _ in held], Search([x for _, x in held], edits, recall)), schema)
            if blocks > 1:  # so that the driver holds one block's tables at a time
                part = keep(part, "leaks")
            found = part if found is None else found.unionByName(part)
    found = spark.createDataFrame([], schema) if found is None else found
    return found.select(F.col("id").alias(key), F.col("item").alias("item_id"), "edits", "start", "length")


def _searcher(names: list[int], search: Search):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                word, begin, end, first = words(part.column(1))
                hits = search.find(word, first) if len(word) else []
                if hits:
                    raw, texts = text_bytes(part.column(1))
                    length = lambda a, b: len(raw[a:b].tobytes().decode())
                    yield pa.RecordBatch.from_pydict({
                        "id": part.column(0).take(pa.array([d for d, *_ in hits])), "item": pa.array([names[i] for _, i, *_ in hits], pa.int64()),
                        "edits": pa.array([e for _, _, e, _, _ in hits], pa.int64()),
                        "start": pa.array([length(texts[d], begin[a]) for d, _, _, a, _ in hits], pa.int64()),
                        "length": pa.array([length(begin[a], end[b - 1]) for _, _, _, a, b in hits], pa.int64())})
    return run


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return leaks(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
