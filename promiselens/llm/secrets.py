"""Finding secrets in texts with a trigram index.

From each rule's regular expression follows a Boolean query over trigrams that every match must contain. An index of
the texts of a batch, by trigram, answers the queries; only candidate texts are searched with the expression itself.
Rules without a mandatory trigram search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from re import _constants as codes
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promiselens.llm.words import LOWER_ASCII, portions, text_bytes

MAX_STRINGS = 64
MAX_CLASS = 8
SCANNED_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans of ``kind``; a match counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    flags: int = 0
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Key formats that their issuers document.
ISSUED_KEYS = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)
RULES = BASE_RULES + ISSUED_KEYS

# A query is a trigram, ("all", queries), ("any", queries) or None, which every text satisfies.


def _all(queries: list) -> tuple | bytes | None:
    real = [q for q in queries if q is not None]
    return ("all", real) if real else None


def _any(queries: list) -> tuple | bytes | None:
    return None if None in queries else ("any", queries)


def _of_strings(strings: set[str]) -> tuple | bytes | None:
    found = []
    for text in strings:
        data = text.encode().lower()
        found.append(_all([data[i : i + 3] for i in range(len(data) - 2)]))
    return _any(found)


def _strings(op, value) -> set[str] | None:
    """All strings that an item matches, if they are few."""
    if op is codes.LITERAL:
        return {chr(value)}
    if op is codes.IN and len(value) <= MAX_CLASS and all(kind is codes.LITERAL for kind, _ in value):
        return {chr(c) for _, c in value}
    if op is codes.SUBPATTERN:
        return _joined(value[3])
    if op is codes.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if op is codes.MAX_REPEAT and value[:2] == (0, 1) and (once := _joined(value[2])) is not None:
        return {"", *once}
    return None


def _joined(items) -> set[str] | None:
    found = {""}
    for op, value in items:
        more = _strings(op, value)
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _required(items) -> tuple | bytes | None:
    queries, known = [], {""}
    for op, value in items:
        more = _strings(op, value)
        if more is not None and len(known) * len(more) <= MAX_STRINGS:
            known = {a + b for a in known for b in more}
            continue
        queries.append(_of_strings(known))
        known = more or {""}
        if more is None and op is codes.SUBPATTERN:
            queries.append(_required(value[3]))
        elif more is None and op is codes.BRANCH:
            queries.append(_any([_required(x) for x in value[1]]))
        elif more is None and op is codes.MAX_REPEAT and value[0]:
            queries.append(_required(value[2]))
    return _all([*queries, _of_strings(known)])


@lru_cache(maxsize=64)
def trigram_query(pattern: str, flags: int = 0) -> tuple | bytes | None:
    """The trigrams, in lower case, that any match of ``pattern`` contains; None if there are none."""
    return _required(parser.parse(pattern, flags))


def _trigrams(query) -> set[bytes]:
    if query is None or isinstance(query, bytes):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


@lru_cache(maxsize=4)
def _slots(rules: tuple[Rule, ...]) -> tuple[dict[bytes, int], np.ndarray]:
    """A number from 1 for each trigram that some rule needs, and a table from trigram codes to these numbers."""
    slots = {t: i for i, t in enumerate(sorted(set().union(*(_trigrams(trigram_query(r.pattern, r.flags)) for r in rules))), 1)}
    table = np.zeros(1 << 24, np.min_scalar_type(len(slots)))
    for trigram, slot in slots.items():
        table[int.from_bytes(trigram)] = slot
    return slots, table


def _postings(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, count: int) -> np.ndarray:
    """For each trigram number, which texts have it."""
    found = np.zeros((count + 1, offsets.size - 1), bool)
    for start in range(int(offsets[0]), int(offsets[-1]) - 2, SCANNED_BYTES):
        part = LOWER_ASCII[data[start : min(start + SCANNED_BYTES + 2, int(offsets[-1]))]].astype(np.int32)
        slots = table[part[:-2] << 16 | part[1:-1] << 8 | part[2:]]
        at = np.flatnonzero(slots)
        text = np.searchsorted(offsets, at + start, "right") - 1
        inside = at + start + 3 <= offsets[text + 1]
        found[slots[at[inside]], text[inside]] = True
    return found


def _candidates(query, postings: np.ndarray, slots: dict[bytes, int]) -> np.ndarray:
    if query is None:
        return np.ones(postings.shape[1], bool)
    if isinstance(query, bytes):
        return postings[slots[query]]
    combine = np.logical_and if query[0] == "all" else np.logical_or
    return combine.reduce([_candidates(q, postings, slots) for q in query[1]])


def find_spans(column: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, str]]]:
    """(start, end, kind) of each secret of each text, in code points, by start and then in the order of the rules."""
    slots, table = _slots(rules)
    postings = _postings(*text_bytes(column), table, len(slots))
    texts = column.to_pylist()
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for order, rule in enumerate(rules):
        search = re.compile(rule.pattern, rule.flags).finditer
        for i in np.flatnonzero(_candidates(trigram_query(rule.pattern, rule.flags), postings, slots)).tolist():
            for match in search(texts[i] or ""):
                start, end = match.span(rule.group)
                if end - start >= rule.least:
                    found[i].append((match.start(), order, match.end()))
    return [[(start, end, rules[order].kind) for start, order, end in sorted(own)] for own in found]


SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())])
)


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text as an array of (start, end, kind); none in a null text."""

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        found = chain.from_iterable(find_spans(part, rules) for part in portions(column))
        return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in own] for own in found], kind)

    return spans(text)


def _masked(column: pa.Array, rules: tuple[Rule, ...]) -> pa.Array:
    out = []
    for text, spans in zip(column.to_pylist(), find_spans(column, rules)):
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        out.append("".join([*parts, text[done:]]) if parts else text)
    return pa.array(out, pa.string())


def without_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret replaced by its kind in brackets; overlapping ones become one. Null stays null."""

    @F.arrow_udf(T.StringType())
    def cleaned(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([], pa.string()), *(_masked(part, rules) for part in portions(column))])

    return cleaned(text)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda s: s["kind"].isin(*kinds))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a checksum and the list of the secrets in every document."""
    found = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", secret_spans("text").alias("found"))
    base = _of_kinds(*(r.kind for r in BASE_RULES))
    counts = [F.size(_of_kinds(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", without_secrets("text"))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked
