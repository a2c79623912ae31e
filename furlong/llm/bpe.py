"""Byte-pair encoding and decoding of whole texts by tree concatenation."""

from __future__ import annotations

import os
import unicodedata
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.llm.tables import documents, keep
from furlong.session import ship_package

TOKENIZER = "word_bpe_49k.json"
#: Characters encoded at once; longer texts are halved until their parts are this short.
PIECE = 4096
#: Texts with more characters than this have their parts encoded in different tasks.
SPREAD = 1 << 16
#: Words that a Python worker remembers, at most: about 150 MB of them, and 20 MB where it also decodes.
REMEMBERED, REMEMBERED_DECODING = 1_000_000, 150_000


def tokenizer_path(path: str | None = None) -> str:
    """The tokenizer file: as given, or the word tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class Encoder:
    """Encodes as the tokenizers library does with this file, without special tokens being added.

    For tokenizers that drop white space, so that words are encoded apart from each other.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        if [x for x, _ in self.library.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError(f"{path} keeps white space in its tokens")
        names = {i: name for name, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.width = [len(name.removesuffix("</w>")) for name in self.names]
        self.words: dict[str, bytes] = {"": b""}
        self.remembered = remembered

    def leaf(self, text: str) -> bytes:
        """Ids of a short text as little-endian unsigned 32-bit numbers, each word looked up or learnt."""
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self.learn(words)
            return b"".join(map(self.words.__getitem__, words))

    def learn(self, words: list[str]) -> None:
        """Adds words, of which the library only encodes those that aren't made of known ones.

        When there are too many, the half learnt first stays: frequent words turn up early.
        """
        if len(self.words) > self.remembered:
            self.words = dict(islice(self.words.items(), self.remembered // 2))
        parts = {word: divided(word) for word in set(words).difference(self.words)}
        new = list({part for pair in parts.values() for part in pair}.difference(self.words))
        for word, got in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
            self.words[word] = np.array(got.ids, "<u4").tobytes()
        for word, (stem, end) in parts.items():
            self.words[word] = self.words[stem] + self.words[end]

    def encode(self, text: str) -> bytes:
        """Ids of a text of any length: both halves are encoded and joined."""
        if len(text) <= PIECE:
            return self.leaf(text)
        cut = seam(text, len(text) // 2)
        if not 0 < cut < len(text):
            return self.leaf(text)
        return self.join(self.encode(text[:cut]), self.encode(text[cut:]), text, cut)

    def weight(self, text: str) -> int:
        """Bytes of a text that its tokens hold."""
        return len(self.library.normalizer.normalize_str(text).replace(" ", "").encode())

    def join(self, left: bytes, right: bytes, text: str, cut: int) -> bytes:
        """Ids of a text from those of its parts before and after a cut.

        A window around the cut is encoded anew and grows until it has a token in common with
        each side, the same id at the same place. A sequence of tokens is the encoding of its text
        exactly if all neighbours in it can stand beside each other, and so the three parts,
        exchanged at common tokens, are the encoding of the whole.
        """
        reach = 32
        while True:
            a, b = max(0, cut - reach), min(len(text), cut + reach)
            window = np.frombuffer(self.leaf(text[a:b]), "<u4").tolist()
            before = self.weight(text[a:cut])
            at, places = -before, []
            for token in window:
                places.append((at, token))
                at += self.width[token]
            index = {place: i for i, place in enumerate(places)}
            first = last = None
            at, i = 0, len(left)
            while i and at > -before and first is None:
                i -= 4
                token = int.from_bytes(left[i:i + 4], "little")
                at -= self.width[token]
                first = index.get((at, token))
            at, j, end = 0, 0, self.weight(text[cut:b])
            while j < len(right) and at < end:
                token = int.from_bytes(right[j:j + 4], "little")
                last = index.get((at, token))
                if last is not None:
                    break
                at += self.width[token]
                j += 4
            if (first is not None or a == 0) and (last is not None or b == len(text)):
                head = left[:i] if first is not None else b""
                tail = right[j:] if last is not None else b""
                return head + np.array(window[first or 0:last], "<u4").tobytes() + tail
            reach *= 2

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included, as the library gives it."""
        if self.library.decoder is None:
            return " ".join(map(self.names.__getitem__, ids))
        return self.library.decode(ids, skip_special_tokens=False)


def divided(word: str) -> tuple[str, str]:
    """A word's Latin letters, in lower case if all are ASCII, and a full stop or comma after them.

    Both parts have the ids that they have in the word. Other words are left whole.
    """
    stem, end = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
    if stem.isalpha() and max(stem) < "\u0250":
        return (stem.lower() if stem.isascii() else stem), end
    return word, ""


def seam(text: str, cut: int) -> int:
    """The first place from `cut` on where normalising both sides apart changes nothing."""
    while cut < len(text):
        pair = text[cut - 1:cut + 1]
        if pair.isascii() or not unicodedata.combining(pair[-1]) and unicodedata.normalize("NFC", pair) == "".join(
                unicodedata.normalize("NFC", c) for c in pair):
            break
        cut += 1
    return cut


@cache
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """One encoder a Python worker, kept with the words it has learnt."""
    return Encoder(path, remembered)


def _result(key, ids: list[bytes], path: str) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
    flat = np.frombuffer(b"".join(ids), "<u4")
    numbers, decode = flat.tolist(), encoder(path, REMEMBERED_DECODING).decode
    texts = [decode(numbers[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return pa.RecordBatch.from_arrays(
        [key, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.astype(np.int32))), pa.array(texts, pa.string())],
        ["id", "ids", "decoded"])


def encoded(docs: DataFrame, path: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every whole text as token ids, and decoded again.

    Returns a row per input row: key, ids (array<int>) and decoded. Null counts as the empty
    text, which has no ids. Rows that repeat a key are encoded each for itself. Other columns
    don't matter.

    Texts are halved until their parts are short, and joined up the tree again (see
    `Encoder.join`). The parts of very long texts are dealt over the cluster.
    """
    spark, path = docs.sparkSession, tokenizer_path(path)
    ship_package(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = "id long, ids array<int>, decoded string"

    def whole(batches):
        encode = encoder(path, REMEMBERED_DECODING).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 32):
                part = batch.slice(at, 32)
                yield _result(part.column(0), [encode(x) for x in part.column(1).to_pylist()], path)

    def pieces(batches):
        for frame in batches:
            for row, number, content in zip(frame["row"], frame["id"], frame["text"]):
                at = 0
                while at < len(content):
                    end = seam(content, min(at + SPREAD // 2, len(content)))
                    yield pd.DataFrame({"row": [row], "id": [number], "at": [at], "text": [content[at:end]]})
                    at = end

    def leaves(batches):
        encode = encoder(path, REMEMBERED_DECODING).encode
        for frame in batches:
            yield frame.assign(ids=[encode(x) for x in frame["text"]])

    def tree(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("at")
        parts = list(zip(frame["text"], frame["ids"]))
        while len(parts) > 1:
            pairs = [(a[0] + b[0], encoder(path, REMEMBERED_DECODING).join(a[1], b[1], a[0] + b[0], len(a[0]))) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[2 * len(pairs):]
        return _result(pa.array(frame["id"].iloc[:1], pa.int64()), [parts[0][1]], path).to_pandas()

    is_long = F.char_length("text") > SPREAD
    apart = keep(rows.filter(is_long).withColumn("row", F.monotonically_increasing_id()), "long")
    joined = (apart.mapInPandas(pieces, "row long, id long, at long, text string").repartition("row", "at")
              .mapInPandas(leaves, "row long, id long, at long, text string, ids binary")
              .groupBy("row").applyInPandas(tree, schema))
    return rows.filter(~is_long).mapInArrow(whole, schema).unionByName(joined).select(F.col("id").alias(key), "ids", "decoded")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded and decoded: the number of tokens, and SHA-256 of ids and decoded text."""
    return encoded(documents(spark, sf_dir)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
