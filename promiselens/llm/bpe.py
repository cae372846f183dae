"""Byte-pair encoding with a forest of segment trees, and decoding.

Each word has a segment tree over its adjacent pairs. A leaf holds the pair's merge rank and position, so the root is
the leftmost pair of the lowest rank. A merge changes three leaves and their ancestors, until no pair can be merged.
The trees of many words are stored as one array and advance together.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split
from unicodedata import category, normalize

from promiselens.llm.vocabularies import tokenizer_file
from promiselens.llm.words import texts

NO_PAIR = np.int64(1) << 62
CACHED_WORDS = 300_000
TREE_CELLS = 4_000_000  # cells of the trees that advance together
TEXT_BYTES = 4_000_000  # bytes of text that are split into words at once
FAST_LEAD_BYTE = 0xD4  # texts of smaller bytes have code points under U+0500 only, where all Unicode versions agree
# These, what they compose to, and their lower case.
FAST_CHARACTERS = {*map(chr, range(0x500)), *map(chr, range(0x1E00, 0x2000)), *"".join(map(chr, range(0x500))).lower()}


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _latin(pattern: str) -> str:
    """A pattern for FAST_CHARACTERS, with letters, numbers and white space written out for ``re``."""
    for escape, kind in ((r"\p{L}", "L"), (r"\p{N}", "N")):
        pattern = pattern.replace(escape, "".join(re.escape(c) for c in sorted(FAST_CHARACTERS) if category(c)[0] == kind))
    return pattern.replace(r"\s", "\t-\r \x85\xa0")


class WordBpe:
    """Encodes and decodes as the tokenizer file at ``path`` (byte-level BPE with an end-of-word suffix) defines."""

    def __init__(self, path: str):
        stated = json.loads(Path(path).read_text())
        model = stated["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        letters = byte_characters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        names = {i: t for t, i in (vocabulary | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        pattern = stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = re.compile(_latin(pattern)).findall
        self.split = Split(Regex(pattern), "removed", invert=True)
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.cache: dict[str, bytes] = {}

    def words(self, data: np.ndarray) -> list[str]:
        """The words of a text, in lower case, with special tokens as they stand."""
        text = data.tobytes().decode()
        latin = not data.size or data.max() < FAST_LEAD_BYTE
        found = []
        for i, part in enumerate(self.find_special.split(text) if "<|" in text else [text]):
            if i % 2:
                found.append(part)
            elif latin:
                found += self.find_words(normalize("NFC", part).replace("Σ", "σ").lower())
            else:
                found += [word for word, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(part))]
        return found

    def encode(self, data: list[np.ndarray]) -> list[np.ndarray]:
        """The token ids of each text."""
        words = [self.words(x) for x in data]
        if len(self.cache) > CACHED_WORDS:
            self.cache = {}
        if not self.cache:
            self.cache = {t: np.int32(i).tobytes() for t, i in self.special.items()}
        cache = self.cache
        new = [w for w in set(chain.from_iterable(words)) if w not in cache]
        cache.update(zip(new, self._encode_words([w.encode() for w in new])))
        return [np.frombuffer(b"".join(map(cache.__getitem__, own)), np.int32) for own in words]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        sizes = np.array([len(w) for w in words], np.int64)
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes - 1, 1))).astype(np.int64)
        found: list[bytes] = [b""] * len(words)
        for width in np.unique(leaves).tolist():
            group = np.flatnonzero(leaves == width)
            step = max(1, TREE_CELLS // (2 * width))
            for start in range(0, group.size, step):
                rows = group[start : start + step]
                for row, ids in zip(rows.tolist(), self._merge([words[i] for i in rows], sizes[rows], width)):
                    found[row] = ids
        return found

    def _ranked(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The leaves of pairs: rank, then position; NO_PAIR if the pair can't be merged."""
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self.pair_keys, key), self.pair_keys.size - 1)
        return np.where(self.pair_keys[place] == key, self.pair_ranks[place] << 32 | at, NO_PAIR)

    def _merge(self, words: list[bytes], sizes: np.ndarray, width: int) -> list[bytes]:
        count, longest = len(words), int(sizes.max())
        place = np.arange(longest)
        inside = place < sizes[:, None]
        letters = np.zeros((count, longest), np.uint8)
        letters[inside] = np.frombuffer(b"".join(words), np.uint8)
        symbols = np.where(place == sizes[:, None] - 1, self.final[letters], self.inner[letters])
        after = np.tile(np.arange(1, longest + 1), (count, 1))
        before = np.tile(np.arange(-1, longest), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR)
        if longest > 1:
            leaves = self._ranked(symbols[:, :-1], symbols[:, 1:], place[:-1])
            tree[:, width : width + longest - 1] = np.where(inside[:, 1:], leaves, NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = tree[:, level : 2 * level].reshape(count, -1, 2).min(2)
            level //= 2
        rows = np.arange(count)
        while (rows := rows[tree[rows, 1] < NO_PAIR]).size:
            best = tree[rows, 1]
            left = best & 0xFFFFFFFF
            right = after[rows, left]
            following, preceding = after[rows, right], before[rows, left]
            symbols[rows, left] = self.merged[best >> 32]
            inside[rows, right] = False
            after[rows, left] = following
            before[rows, following] = left
            self._set(tree, rows, right, np.full(rows.size, NO_PAIR), width)
            more = following < sizes[rows]
            pair = self._ranked(symbols[rows, left], symbols[rows, np.minimum(following, longest - 1)], left)
            self._set(tree, rows, left, np.where(more, pair, NO_PAIR), width)
            some = preceding >= 0
            at, prior = rows[some], preceding[some]
            self._set(tree, at, prior, self._ranked(symbols[at, prior], symbols[at, left[some]], prior), width)
        kept = symbols[inside].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(inside.sum(1))
        return [kept[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @staticmethod
    def _set(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, value: np.ndarray, width: int) -> None:
        """Set one leaf of each row's tree, and the minimum above it on every level."""
        has = leaf < width
        rows, node, value = rows[has], leaf[has] + width, value[has]
        tree[rows, node] = value
        while width > 1:
            node, width = node >> 1, width >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, joined by spaces, as the file states no decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text by the tokenizer file at ``path``; a null text has none."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def ids_of(column: pa.Array) -> pa.Array:
        bpe, found, held, size = word_bpe(path), [], [], 0
        for data in texts(column):
            held.append(data if data is not None else np.zeros(0, np.uint8))
            size += held[-1].size
            if size > TEXT_BYTES:
                found += bpe.encode(held)
                held, size = [], 0
        found += bpe.encode(held)
        ends = np.cumsum([0, *(x.size for x in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return docs.select("doc_id", ids_of("text").alias("ids"))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its token ``ids``; null ids count as none."""

    @F.arrow_udf(T.StringType())
    def text_of(column: pa.Array) -> pa.Array:
        bpe, column = word_bpe(path), column.fill_null([])
        ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
        return pa.array([bpe.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return encoded.withColumn("decoded", text_of("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the text these decode to."""
    path = tokenizer_file("word_bpe_49k.json")
    done = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
