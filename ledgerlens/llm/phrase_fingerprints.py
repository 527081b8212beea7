"""Fingerprints of texts from the phrases a Lempel-Ziv compressor would learn while reading them.

A text is cut into phrases from left to right, each the shortest that has not occurred as a phrase before.  Texts that
compress well together share many phrases.  The phrases are hashed into REGISTERS groups, and the fingerprint keeps one byte
of the least hash in each; the share of equal bytes in two fingerprints estimates the share of common phrases.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import parts_for
from ledgerlens.llm.text_arrays import mix

REGISTERS = 256
CODES = 255  # values of a filled register; 0 stands for an empty one
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_phrases(data: bytes, phrases: dict[int, int], node: int = 0) -> int:
    """Add the phrases of `data` to a dictionary, going on from the unfinished phrase `node`; returns the one left unfinished.

    A phrase is numbered in order of appearance, times 256.  Its key is the number of the phrase it extends plus its last byte.
    """
    known, number = phrases.get, (len(phrases) + 1) << 8
    for byte in data:
        key = node + byte
        node = known(key)
        if node is None:
            phrases[key] = number
            number += 256
            node = 0
    return node


def phrase_hashes(phrases: dict[int, int]) -> np.ndarray:
    """A 64-bit hash of the bytes of each phrase, the same whatever text it comes from."""
    keys = np.fromiter(phrases, np.int64, len(phrases))
    before = np.append(0, keys >> 8)
    value = np.append(np.uint64(0), (keys & 255).astype(np.uint64) + np.uint64(1))
    weight = np.append(np.uint64(1), np.full(len(keys), _BASE))
    while before.any():  # each round doubles the number of bytes a value covers
        value, weight, before = value.take(before) * weight + value, weight.take(before) * weight, before.take(before)
    return mix(value[1:])


def signature(phrases: dict[int, int]) -> np.ndarray:
    """REGISTERS bytes: a code of the least hash among the phrases of each group."""
    hashes = np.sort(phrase_hashes(phrases))
    group = (hashes >> np.uint64(56)).astype(np.int64)  # the first byte, of REGISTERS values
    least = np.flatnonzero(np.diff(group, prepend=-1))
    registers = np.zeros(REGISTERS, np.uint8)
    registers[group[least]] = (hashes[least] & np.uint64(0xFFFF)) % np.uint64(CODES) + np.uint64(1)
    return registers


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of phrases two texts have in common, 0 to 1; 1 for two texts without phrases."""
    filled = np.count_nonzero(a | b)
    if not filled:
        return 1.0
    equal = np.count_nonzero((a == b) & (a > 0)) / filled
    return max(0.0, (equal - 1 / CODES) / (1 - 1 / CODES))  # without the codes that agree by chance


def _text(registers: np.ndarray) -> str:
    return base64.b64encode(registers.tobytes()).decode()


def fingerprint_texts(documents: DataFrame) -> DataFrame:
    """The documents with a column `fingerprint`, a text that is equal for equal texts.  A null text counts as empty."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            phrases: dict[int, int] = {}
            read_phrases(text.encode(), phrases)
            return _text(signature(phrases))

        return texts.map(one)

    return documents.withColumn("fingerprint", fingerprint(F.coalesce("text", F.lit(""))))


def _in_blocks(documents: DataFrame) -> DataFrame:
    """(block, borrowed, doc_id, text): the documents by falling doc_id, cut into blocks that lie in one partition each.

    The first document of every block is also lent to the block before it, that of the first block to the last.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    ids = documents.select(place.alias("id"))
    count = parts_for(ids.count())
    cuts = ids.agg(F.percentile_approx("id", [i / count for i in range(1, count)] or [0.5], 100 * count)).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))  # about sqrt(rows) numbers, like all that is kept per block

    @F.pandas_udf("int")
    def block(id: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, id.to_numpy(), "right")).astype("int32")

    firsts = ids.groupBy(block("id").alias("block")).agg(F.max("id").alias("id")).orderBy("block").toPandas()
    numbers, heads = firsts["block"].to_numpy(), firsts["id"].to_numpy()
    lent_to = dict(zip(heads.tolist(), np.roll(numbers, 1).tolist(), strict=True))

    @F.pandas_udf("array<int>")
    def blocks(id: pd.Series) -> pd.Series:
        own = len(bounds) - np.searchsorted(bounds, id.to_numpy(), "right")
        return pd.Series([[b, lent_to[i]] if i in lent_to else [b] for b, i in zip(own.tolist(), id.tolist(), strict=True)])

    placed = documents.select(place.alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blocks", blocks("id"))
    spread = placed.select("id", "doc_id", "text", F.posexplode("blocks").alias("borrowed", "block"))
    return spread.repartition("block").sortWithinPartitions("block", "borrowed", F.desc("id"), "text").select("block", "borrowed", "doc_id", "text")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """How far fingerprints move when half a text is replaced, next to how alike unrelated texts are.

    The last half of each text (rounded down, in code points) is replaced by as much of the beginning of the next document
    in order of falling doc_id; the first one follows on the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited (likeness to the edited text) and near_next (likeness to the next document).

    A null text is empty; a null doc_id comes last; rows that share a doc_id follow one another by text.  Other columns are
    ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            done = []
            for lent, doc_id, text in zip(*(batch[c] for c in ("borrowed", "doc_id", "text")), strict=True):
                text = text.as_py()
                half = len(text) // 2
                kept = text[: len(text) - half]
                phrases: dict[int, int] = {}
                node = read_phrases(kept.encode(), phrases)
                start = phrases.copy()  # the edited text begins alike
                read_phrases(text[len(kept) :].encode(), phrases, node)
                registers = signature(phrases)
                if waiting:
                    earlier_id, size, beginning, known, unfinished, earlier = waiting
                    filling = text[: size // 2].encode()
                    read_phrases(filling, known, unfinished)
                    edited = signature(known)
                    digest = hashlib.sha256(beginning.encode() + filling).hexdigest()
                    done.append((earlier_id, size, digest, _text(earlier), _text(edited), likeness(earlier, edited), likeness(earlier, registers)))
                waiting = None if lent.as_py() else (doc_id.as_py(), len(text), kept, start, node, registers)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True) if done else [[]] * len(types), types, strict=True)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    rows = _in_blocks(documents).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(compare, schema)
