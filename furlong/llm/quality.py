"""Text quality by a small convolutional network over bytes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents
from furlong.llm.words import text_bytes
from furlong.session import ship_package

#: A filter sees CHUNK blocks of BLOCK bytes; the next chunk begins one block later.
BLOCK, CHUNK = 4, 4
FILTERS, DEPTH = 16, 8
#: Bytes over which repetition is measured, and the distances at which text may repeat.
SPAN, LAGS = 64, range(2, 41)
#: Documents that the network is fitted on, at most, and characters of each, at most: longer ones aren't drawn.
SAMPLE, LONGEST = 3000, 20_000


@dataclass
class Network:
    """Byte embeddings, filters over chunks, and the weights that combine their largest responses."""

    bytes: np.ndarray    # 256 x DEPTH
    filters: np.ndarray  # CHUNK x (BLOCK * DEPTH + 1) x FILTERS
    offset: np.ndarray   # FILTERS
    weights: np.ndarray  # FILTERS
    bias: np.ndarray     # 1


def laid_out(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after another, each padded with zeros to whole spans and a chunk's length more.

    Returns the bytes in blocks, how strongly the span around each block repeats itself (the
    largest share of bytes equal to those some distance before), and each text's first block.
    """
    raw, at = text_bytes(column)
    size = np.diff(at)
    room = np.where(size > 0, (size + SPAN - 1) // SPAN * SPAN + SPAN, 0)
    begin = np.concatenate([[0], np.cumsum(room)])
    out = np.zeros(begin[-1], np.uint8)
    for i in np.flatnonzero(size):
        out[begin[i]:begin[i] + size[i]] = raw[at[i]:at[i + 1]]
    most = np.zeros(len(out) // SPAN, np.uint64)
    live, same = out != 0, np.zeros(len(out), bool)
    for lag in LAGS if len(out) else ():
        np.equal(out[lag:], out[:-lag], out=same[lag:])
        same &= live
        # Sums 64 flags: eight words of eight flags side by side, then across the word.
        lanes = same.view(np.uint64).reshape(-1, SPAN // 8).sum(1, dtype=np.uint64)
        np.maximum(most, (lanes * np.uint64(0x0101010101010101)) >> np.uint64(56), out=most)
    return out.reshape(-1, BLOCK), np.repeat(most.astype(np.float32) / SPAN, SPAN // BLOCK), begin // BLOCK


def _inputs(net: Network, blocks: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    return np.concatenate([net.bytes[blocks].reshape(len(blocks), -1), repeats[:, None]], 1)


def responses(net: Network, blocks: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Each filter's response to the chunk that begins at each block."""
    parts = _inputs(net, blocks, repeats) @ np.concatenate(list(net.filters), 1)
    out = parts[:, :FILTERS] + net.offset
    for k in range(1, CHUNK):
        out[:-k] += parts[k:, k * FILTERS:(k + 1) * FILTERS]
    return out


def combined(net: Network, largest: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(largest, 0) @ net.weights + net.bias, -30, 30)))


def scores(net: Network, column: pa.Array) -> np.ndarray:
    """Probability of good quality for each text; texts without bytes get that of no response at all."""
    out = np.zeros((len(column), FILTERS), np.float32)
    blocks, repeats, begin = laid_out(column)
    full = np.flatnonzero(np.diff(begin))
    step = 1 << 14
    for i in full:
        for low in range(begin[i], begin[i + 1], step):
            part = slice(low, min(low + step + CHUNK - 1, begin[i + 1]))
            np.maximum(out[i], responses(net, blocks[part], repeats[part]).max(0), out=out[i])
    return combined(net, out)


def fit(texts: list[str], labels: list[int], passes: int = 12, batch: int = 50, rate: float = 0.01) -> Network:
    """Fits the network to labelled texts by Adam on the log loss; only chunks with the largest response learn."""
    rng = np.random.default_rng(12)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = Network(normal(256, DEPTH, scale=0.5), normal(CHUNK, BLOCK * DEPTH + 1, FILTERS, scale=0.15), np.zeros(FILTERS, np.float32),
                  normal(FILTERS, scale=0.3), np.zeros(1, np.float32))
    if not texts:
        return net
    names = ["bytes", "filters", "offset", "weights", "bias"]
    state = {n: [np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))] for n in names}
    target, made, turn = np.array(labels, np.float32), {}, 0
    groups = np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch))
    for _ in range(passes):
        for g in rng.permutation(len(groups)):
            if g not in made:
                made[g] = laid_out(pa.array([texts[i] for i in groups[g]], pa.string()))
            blocks, repeats, begin = made[g]
            y, spans = target[groups[g]], list(zip(begin[:-1], begin[1:]))
            out = responses(net, blocks, repeats) if len(blocks) else np.zeros((0, FILTERS), np.float32)
            where = np.array([a + out[a:b].argmax(0) if b > a else np.full(FILTERS, -1) for a, b in spans])
            largest = np.where(where >= 0, out[where, np.arange(FILTERS)] if len(out) else 0, 0)
            error = (combined(net, largest) - y) / len(y)
            down = error[:, None] * net.weights * (largest > 0)
            grad = {"weights": np.maximum(largest, 0).T @ error, "bias": error.sum(keepdims=True), "offset": down.sum(0),
                    "filters": np.zeros_like(net.filters), "bytes": np.zeros_like(net.bytes)}
            d, f = np.nonzero(down)
            for k in range(CHUNK):
                at = np.minimum(where[d, f] + k, len(blocks) - 1)
                x, g_ = _inputs(net, blocks[at], repeats[at]), down[d, f][:, None]
                np.add.at(grad["filters"][k].T, f, g_ * x)
                np.add.at(grad["bytes"], blocks[at], (g_ * net.filters[k].T[f])[:, :-1].reshape(-1, BLOCK, DEPTH))
            turn += 1
            for n in names:
                mean, square = state[n]
                mean += 0.1 * (grad[n] - mean)
                square += 0.001 * (grad[n]**2 - square)
                getattr(net, n)[...] -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return net


def fit_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Network:
    """Fits on at most SAMPLE labelled documents of at most LONGEST characters, drawn by a hash of the key."""
    drawn = (labels.filter(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
             .orderBy(F.xxhash64("_key"), "_key", "_label").limit(SAMPLE))
    rows = (docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
            .join(F.broadcast(drawn), "_key").filter(F.char_length("_text") <= LONGEST).collect())
    rows.sort(key=lambda r: (r["_key"], r["_label"], r["_text"]))
    return fit([r["_text"] for r in rows], [r["_label"] for r in rows])


def scored(docs: DataFrame, net: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and score, the probability of good quality, over its whole text.

    Null counts as the empty text, which gets the same score everywhere. Repeated rows are scored
    alike; other columns don't matter.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for rows in batches:
            for at in range(0, rows.num_rows, 64):
                part = rows.slice(at, 64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(net, part.column(1)).astype(np.float64))], ["id", "score"])

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, score double").withColumnRenamed("id", key)


def passing(docs: DataFrame, net: Network, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores `least` or more, with all their columns, in one pass without a shuffle."""
    ship_package(docs.sparkSession)
    column = docs.columns.index(text)

    def run(batches):
        for rows in batches:
            for at in range(0, rows.num_rows, 64):
                part = rows.slice(at, 64)
                yield part.filter(pa.array(scores(net, part.column(column)) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id"):
    """A third of all documents, by checksum of the key: never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def learnt(spark: SparkSession, sf_dir: str, docs: DataFrame) -> Network:
    """The network fitted on the labelled documents that aren't held out."""
    return fit_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out()))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, by a network fitted on labelled ones outside the held-out third."""
    docs = documents(spark, sf_dir)
    return scored(docs, learnt(spark, sf_dir, docs)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
