"""Packing documents into sequences of a fixed number of tokens by bin completion.

Only lengths matter, so the search runs on the number of pieces of each length, at most one number per possible length
whatever the corpus size.  The result is a short list of fillings with repeats; each piece finds its place in it by its
length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import parts_for, running_total, whole_row, written
from ledgerlens.llm.text_arrays import text_slices
from ledgerlens.llm.token_encoder import encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Effort:
    """How long to search: steps for each filling, steps for packing the last bins again, and how many bins that covers.

    More can only lower the number of sequences; `least_sequences` in the result says how far it could fall at most.
    """

    per_filling: int = 3_000
    per_repack: int = 60_000
    repacked: int = 48


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """No packing of `counts[length]` pieces of each length needs fewer bins: their total must fit, and two pieces longer
    than half a bin never share one."""
    total, long = int(np.arange(capacity + 1) @ counts), int(counts[capacity // 2 + 1 :].sum())
    return max(-(-total // capacity), long)


def fillings(room: int, counts: np.ndarray, steps: int) -> Iterator[tuple[int, list[int]]]:
    """Ways to fill `room` from the counted lengths, as (waste, lengths), each with less waste than the one before.

    The first takes the largest length that fits, again and again (best fit).  The search goes on in that order and
    skips a branch whose remaining lengths cannot beat the least waste yet.
    """
    left, least, chosen, visited = counts.copy(), room + 1, [], 0
    stack = [(room, room)]
    while stack and (visited < steps or least > room):
        space, longest = stack[-1]
        options = np.flatnonzero(left[: min(space, longest) + 1])
        if len(options) and options[-1] > 0:
            length = int(options[-1])
            left[length] -= 1
            chosen.append(length)
            stack[-1] = (space, longest)
            stack.append((space - length, length))
            visited += 1
            continue
        if space < least:
            least = space
            yield least, list(chosen)
            if not least:
                return
        while chosen:  # take back the last length and go on with shorter ones
            stack.pop()
            length = chosen.pop()
            left[length] += 1
            space, _ = stack[-1]
            stack[-1] = (space, length - 1)
            shorter = int(np.arange(length) @ left[:length])
            if space - shorter < least and length > 1:
                break
        else:
            return


def completions(room: int, counts: np.ndarray, waste: int) -> Iterator[tuple[int, list[int]]]:
    """Every way to fill `room` from the counted lengths with at most `waste` left, as (waste, lengths), least waste first."""
    lengths = [(int(x), int(counts[x])) for x in np.flatnonzero(counts[: room + 1])]
    sums = [1]  # bit s of sums[i]: the i shortest lengths can add up to s
    for x, n in lengths:
        reached = sums[-1]
        for k in range(1, min(n, room // x) + 1):
            reached |= sums[-1] << k * x
        sums.append(reached & (1 << room + 1) - 1)

    def exact(shortest: int, total: int) -> Iterator[list[int]]:
        if not total:
            yield []
        for i in range(shortest if total else 0, 0, -1):
            x, n = lengths[i - 1]
            for k in range(min(n, total // x), 0, -1):
                if sums[i - 1] >> total - k * x & 1:
                    yield from ([x] * k + rest for rest in exact(i - 1, total - k * x))

    for left in range(min(waste, room) + 1):
        if sums[-1] >> room - left & 1:
            yield from ((left, chosen) for chosen in exact(len(lengths), room - left))


def repack(lengths: list[int], bins: int, capacity: int, steps: int) -> list[list[int]] | None:
    """The lengths in at most `bins` bins, or None if a search of that many steps finds no way.

    Branch and bound around the largest length left: all its fillings in turn that leave enough room for the rest, except
    those that a further length would fit into.  What is left is tried only once, however it came about.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    spare, budget, failed = bins * capacity - sum(lengths), [steps], set()

    def place(spare: int, bins: int) -> list[list[int]] | None:
        if not counts.any():
            return []
        state = counts.tobytes()
        if bins == 0 or budget[0] <= 0 or state in failed:
            return None
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        budget[0] -= np.count_nonzero(counts)
        for waste, rest in completions(capacity - largest, counts, spare):
            budget[0] -= 1
            if budget[0] <= 0:
                break
            np.subtract.at(counts, rest, 1)
            found = None if counts[: waste + 1].any() else place(spare - waste, bins - 1)
            np.add.at(counts, rest, 1)
            if found is not None:
                counts[largest] += 1
                return [[largest, *rest], *found]
        counts[largest] += 1
        failed.add(state)
        return None

    return place(spare, bins) if spare >= 0 else None


def pack_lengths(counts: dict[int, int], capacity: int, effort: Effort = Effort()) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used, for `counts[length]` pieces of each length from 1 to capacity.

    Each bin is completed around the largest length left and repeated while its lengths last, so there are at most a few
    fillings per length.  If the total passes the lower bound, the last bins are packed again by branch and bound.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bound = least_bins(left, capacity)
    plan: list[tuple[list[int], int]] = []
    while left.any():
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        *_, (_, rest) = fillings(capacity - largest, left, effort.per_filling)
        left[largest] += 1
        needs = np.bincount([largest, *rest], minlength=capacity + 1)
        used = needs > 0
        repeats = int((left[used] // needs[used]).min())
        left -= needs * repeats
        plan.append(([largest, *rest], repeats))
    spare = sum(n for _, n in plan) - bound
    while spare > 0:
        tail: list[list[int]] = []
        while plan and len(tail) < effort.repacked:
            lengths, n = plan.pop()
            take = min(n, effort.repacked - len(tail))
            tail += [lengths] * take
            if n > take:
                plan.append((lengths, n - take))
        better = repack([x for lengths in tail for x in lengths], len(tail) - 1, capacity, effort.per_repack)
        plan += [(lengths, 1) for lengths in better or tail]
        if better is None:
            break
        spare -= 1
    return plan


def pack(pieces: DataFrame, length: str, capacity: int, effort: Effort = Effort()) -> DataFrame:
    """Add sequence_id and offset, where each piece goes, with no gap between the pieces of a sequence, and least_sequences, a
    number that no packing can fall below.

    Lengths must lie between 1 and capacity.  Columns of those names are replaced.  Equal rows are separate pieces.  An empty
    frame stays empty.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most `capacity` rows
    if any(not x or not 0 < x <= capacity for x in counts):
        raise ValueError(f"{length} must lie between 1 and {capacity}")
    keys, sequences, offsets, taken, sequence = [], [], [], dict.fromkeys(counts, 0), 0
    for lengths, repeats in pack_lengths(counts, capacity, effort):
        at = 0
        for x in lengths:
            keys.append((x << 48) + taken[x])
            sequences.append(sequence)
            offsets.append(at)
            taken[x] += repeats
            at += x
        sequence += repeats
    order = np.argsort(np.array(keys, np.int64))
    first, sequences, offsets = np.array(keys, np.int64)[order], np.array(sequences, np.int64)[order], np.array(offsets, np.int64)[order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = (batch["_length"].to_numpy() << 48) + batch["_rank"].to_numpy()
            at = np.searchsorted(first, key, side="right") - 1
            yield pa.RecordBatch.from_arrays([batch["_row"], pa.array(sequences[at] + key - first[at]), pa.array(offsets[at])], names=["_row", "sequence_id", "offset"])

    hashed = pieces.select(whole_row(), F.col(f"`{length}`").cast("long").alias("_length")).withColumn("_order", F.xxhash64("_row"))
    part = F.pmod(F.col("_order"), F.lit(parts_for(sum(counts.values()))))
    ranked = running_total(hashed, ["_length"], part, [F.col("_order")], F.lit(1), "_rank").select("_row", "_length", F.col("_rank").cast("long").alias("_rank"))
    schema = hashed.select("_row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    rest = [F.col(f"_row.`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset", "least_sequences")]
    table = np.zeros(capacity + 1, np.int64)
    table[list(counts)] = list(counts.values())
    least = F.lit(least_bins(table, capacity)).cast("long").alias("least_sequences")
    return ranked.mapInArrow(place, schema).select(*rest, "sequence_id", "offset", least)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of every whole text and an end id, cut into pieces of `capacity`; only a document's first piece is shorter.

    One row per piece: doc_id, piece, start (the document's ids before it), length and ids_crc32.  A null text is empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for rows in text_slices(batch):
                ids, first = encode(rows["text"])
                ids, first = np.insert(ids, first[1:], end_id).astype("<u4"), first + np.arange(len(first))
                sizes = np.diff(first)
                n = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                ends = first[1:][row] - (n[row] - 1 - piece) * capacity
                starts = np.maximum(ends - capacity, first[:-1][row])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(starts - first[:-1][row]), pa.array(ends - starts), pa.array(sums, pa.int64()),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, effort: Effort = Effort()) -> DataFrame:
    """Every piece of every document with the sequence and offset it is packed at."""
    return pack(written(token_pieces(documents, tokenizer, end_id, capacity), "pieces"), "length", capacity, effort)
