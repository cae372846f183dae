"""Packing token streams into training sequences without changing the order of documents.

The documents of a partition follow each other in one stream of tokens. Dynamic programming over the possible cuts
(ends of documents, ends of sentences, and points inside very long sentences) finds the windows with the least
padding plus penalties for cut documents. The best start of a window comes from a monotone queue, so the work is
linear in the number of cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.vocabularies import byte_encoding, token_ids, tokenizer_file

WINDOW = 2048
PER_SEQUENCE = 8  # costs in tokens of padding: a further sequence,
AT_SENTENCE = 8  # a document cut between sentences,
IN_SENTENCE = 24  # and inside one
LONGEST_UNCUT = 64  # tokens without a possible cut
BLOCK_TOKENS = 1 << 20  # tokens that are packed at once
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def possible_cuts(sentence_ends: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending positions from 0 to the end where the stream may be cut, and the penalty of each."""
    places = np.unique(np.concatenate([[0], sentence_ends, doc_ends]))
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONGEST_UNCUT)
    inner = [np.arange(places[i] + LONGEST_UNCUT, places[i + 1], LONGEST_UNCUT) for i in long]
    cuts = np.union1d(places, np.concatenate(inner)) if inner else places
    penalty = np.where(np.isin(cuts, places), AT_SENTENCE, IN_SENTENCE)
    penalty[np.isin(cuts, doc_ends)] = penalty[0] = 0
    return cuts, penalty


def best_windows(cuts: np.ndarray, penalty: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Starts of the cheapest windows. A window is padded to ``window``, unless its length is a power of two."""
    exact: dict[int, list[int]] = {}
    size = 1
    while size < window:
        at = np.searchsorted(cuts, cuts - size)
        for end in np.flatnonzero(cuts[np.minimum(at, cuts.size - 1)] == cuts - size).tolist():
            exact.setdefault(end, []).append(int(at[end]))
        size *= 2
    place, extra = cuts.tolist(), (penalty + PER_SEQUENCE).tolist()
    cost, before = [0] * len(place), [0] * len(place)
    queue = deque([(0, 0, 0)])  # (cost + position, position, cut), cheapest first
    for end in range(1, len(place)):
        at = place[end]
        while queue[0][1] < at - window:
            queue.popleft()
        least, _, start = queue[0]
        least += window - at
        for other in exact.get(end, ()):
            if cost[other] < least:
                least, start = cost[other], other
        cost[end] = least = least + extra[end]
        before[end] = start
        least += at
        while queue and queue[-1][0] > least:
            queue.pop()
        queue.append((least, at, end))
    starts, end = [], len(place) - 1
    while end:
        end = before[end]
        starts.append(place[end])
    return np.array(starts[::-1], np.int64)


def _pieces(doc_ids: list, tokens: list[np.ndarray], ends_sentence: np.ndarray, first_sequence: int) -> pa.RecordBatch:
    stream = np.concatenate(tokens)
    doc_ends = np.cumsum([x.size for x in tokens])
    doc_starts = np.r_[0, doc_ends[:-1]]
    windows = best_windows(*possible_cuts(np.flatnonzero(ends_sentence[stream]) + 1, doc_ends))
    starts = np.union1d(windows, doc_starts)
    ends = np.r_[starts[1:], stream.size]
    doc = np.searchsorted(doc_starts, starts, "right") - 1
    sequence = np.searchsorted(windows, starts, "right") - 1
    columns = (starts - doc_starts[doc], ends - starts, (doc_ends - doc_starts)[doc], first_sequence + sequence, starts - windows[sequence])
    offsets = np.r_[4 * starts, 4 * stream.size].astype(np.int32)
    ids = pa.BinaryArray.from_buffers(pa.binary(), starts.size, [None, pa.py_buffer(offsets), pa.py_buffer(stream.astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), *(pa.array(c.astype(np.int64)) for c in columns), ids],
        [x.split()[0] for x in PIECES.split(", ")],
    )


def pack(docs: DataFrame, ranks: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence, and its token ids.

    A document is its text's tokens and ``end_id``; a null text has only that. ``ids`` holds little-endian unsigned
    32-bit numbers. Each partition is packed by itself, in its order, so nothing is shuffled; ``sequence_id`` is
    unique, and the same again if a task is repeated. Repeated rows are packed as often as they occur. A text of any length
    is packed whole; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks)
        ends_sentence = np.zeros(max(encoding.n_vocab, end_id + 1), bool)
        last = {i: encoding.decode_single_token_bytes(i)[-1:] for i in range(encoding.n_vocab)}
        ends_sentence[[i for i, byte in last.items() if byte in b".!?\n"]] = True
        doc_ids, tokens, held, sequence = [], [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(encoding, text.as_py())
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, np.uint32(end_id)))
                held += ids.size + 1
                if held >= block_tokens:
                    yield (packed := _pieces(doc_ids, tokens, ends_sentence, sequence))
                    doc_ids, tokens, held, sequence = [], [], 0, packed.column("sequence_id")[-1].as_py() + 1
        if tokens:
            yield _pieces(doc_ids, tokens, ends_sentence, sequence)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece instead of its ids."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
