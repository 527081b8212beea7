"""Removal of word passages that occur more than once anywhere.

Every window of `width` words has a Rabin-Karp hash; windows whose hash is counted twice or more are repeated, and all
words that they cover are removed.  To keep the count small, each window is first known by its anchor, the phrase inside
it with the least hash.  Equal windows have equal anchors, so a window whose anchor occurs once cannot be repeated, and
only the other windows need to be counted.  Neighbouring windows mostly share an anchor, so there are few of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import lookup, row_key, written
from ledgerlens.llm.text_arrays import rolling_hashes, span_hashes, text_bytes, text_slices, window_rows, word_spans

PLACE_BITS = 26


def _least_places(hashes: np.ndarray, span: int, place_bits: int) -> np.ndarray:
    """For every `span` consecutive hashes, the place of the least."""
    mask = np.uint64((1 << place_bits) - 1)
    least, reach = (hashes & ~mask) | np.arange(len(hashes), dtype=np.uint64), 1
    while reach * 2 <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :]) if span > reach else least
    return (least & mask).astype(np.int64)


def window_anchors(words: np.ndarray, first: np.ndarray, width: int, place_bits: int = PLACE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every window within one row: its row, its first word, and the place and hash of its anchor phrase.

    Equal hashes to `place_bits` bits less than 64 are told apart by their place, which is the same in equal windows.
    """
    phrase = max(1, width // 3)
    rows, at = window_rows(first, width)
    if not len(at):
        return rows, at, at, np.zeros(0, np.uint64)
    hashes, span = rolling_hashes(words, phrase), width - phrase + 1
    # Places are numbered within runs that their bits can hold; runs overlap, so every window lies in one.
    step = (1 << place_bits) - span
    places = [begin + _least_places(hashes[begin : begin + step + span - 1], span, place_bits) for begin in range(0, len(hashes) - span + 1, step)]
    place = np.concatenate(places)[at]
    return rows, at, place, hashes[place]


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = text_bytes(texts)
    starts, ends, first = word_spans(raw, offsets)
    return (span_hashes(raw, starts, ends) if len(starts) else np.zeros(0, np.uint64)), first


def repeated_windows(documents: DataFrame, width: int) -> DataFrame:
    """(_k1, _k2, at): for each row of (_k1, _k2, text) with repeated windows, the first words of all of them."""

    def anchors(placed: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    words, first = _hashed_words(part["text"])
                    rows, _, place, anchor = window_anchors(words, first, width)
                    new = np.flatnonzero(np.diff(place, prepend=-1))
                    columns = [pa.array(anchor[new].view(np.int64))]
                    if placed:
                        columns += [part["_k1"].take(pa.array(rows[new])), pa.array(place[new] - first[rows[new]], pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, names=["anchor", "_k1", "place"][: len(columns)])

        return find

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, first = _hashed_words(part["text"])
                rows, at, place, _ = window_anchors(words, first, width)
                counts = np.diff(part["places"].offsets.to_numpy())
                known = part["places"].flatten().to_numpy() + np.repeat(first[:-1], counts)
                wanted = np.zeros(len(words) + 1, bool)
                wanted[known] = True
                keep = wanted[place]
                hashes = rolling_hashes(words, width)[at[keep]] if keep.any() else np.zeros(0, np.uint64)
                row = pa.array(rows[keep])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), part["_k1"].take(row), part["_k2"].take(row), pa.array(at[keep] - first[rows[keep]], pa.int32())], names=["window", "_k1", "_k2", "at"])

    counted = documents.select("text").mapInArrow(anchors(False), "anchor long").groupBy("anchor").count()
    common = written(counted.filter("count > 1").select("anchor"), "repeated-anchors")
    placed = documents.select("_k1", "text").mapInArrow(anchors(True), "anchor long, _k1 long, place int").join(common, "anchor", "left_semi")
    places = placed.groupBy("_k1").agg(F.collect_set("place").alias("places"))
    windows = written(documents.join(lookup(places), "_k1").mapInArrow(suspects, "window long, _k1 long, _k2 long, at int"), "suspect-windows")
    repeated = written(windows.groupBy("window").count().filter("count > 1").select("window"), "repeated-windows")
    return windows.join(repeated, "window", "left_semi").groupBy("_k1", "_k2").agg(F.collect_set("at").alias("at"))


def remove_repeats(documents: DataFrame, width: int = 35) -> DataFrame:
    """The documents with every word removed that a repeated window covers, plus n_words, n_removed and kept_sha256.

    A removed passage goes with the blanks after it; other blanks stay.  A null text stays null and has no words.
    kept_sha256 is the SHA-256 of the kept words joined by single blanks.  Windows are judged on the input, so every
    occurrence of a repeated passage goes.  Rows equal in doc_id and text are separate occurrences.
    """
    repeats = written(repeated_windows(documents.select("text", *row_key("doc_id", "text")), width), "removals")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                raw, offsets = text_bytes(part["text"])
                starts, ends, first = word_spans(raw, offsets)
                nexts = np.append(starts[1:], len(raw))
                nexts[first[1:][np.diff(first) > 0] - 1] = offsets[1:][np.diff(first) > 0]
                texts, removed, digests, data = part["text"].to_pylist(), [], [], raw.tobytes()
                for i, at in enumerate(part["at"].to_pylist()):
                    a, b = first[i], first[i + 1]
                    gone = np.zeros(b - a + 1, np.int64)
                    if at:
                        np.add.at(gone, at, 1)
                        np.add.at(gone, np.array(at) + width, -1)
                    keep = np.cumsum(gone)[:-1] == 0
                    removed.append(int((~keep).sum()))
                    kept = np.flatnonzero(keep) + a
                    if removed[-1]:
                        edges = np.flatnonzero(np.diff(kept) > 1)
                        runs = zip(np.append(kept[:1], kept[edges + 1]), np.append(kept[edges], kept[-1:]), strict=True)
                        texts[i] = b"".join(data[starts[x] : nexts[y]] for x, y in runs).decode()
                    digests.append(hashlib.sha256(b" ".join((texts[i] or "").encode().split())).hexdigest())
                arrays = [part["_row"], pa.array(texts, pa.string()), pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(arrays, names=["_row", "text", *added])

    added = ["n_words", "n_removed", "kept_sha256"]
    others = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("_row"), "text", *row_key("doc_id", "text"))
    schema = others.select("_row", "text", F.lit(0).cast("long").alias(added[0]), F.lit(0).cast("long").alias(added[1]), F.lit("").alias(added[2])).schema
    cleaned = others.join(lookup(repeats), ["_k1", "_k2"], "left").select("_row", "text", "at").mapInArrow(cut, schema)
    return cleaned.select(*["text" if c == "text" else F.col(f"_row.`{c}`") for c in documents.columns if c not in added], *added)
