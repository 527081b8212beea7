"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Each of REGISTERS buckets hashes every shingle in its own way and keeps the
least value, compressed to 16 bits: its count of leading zeros and the 10 bits after the first one.  (Splitting the
shingles over the buckets instead would leave most buckets of a short text empty.)  LANES registers make a band: documents that share a band are candidates, compared first by the
similarity that all their registers suggest, corrected for chance collisions, and then exactly on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import lookup, written
from ledgerlens.llm.text_arrays import lower_ascii, mix, powers, rolling_hashes, span_hashes, text_bytes, text_slices, window_rows, word_spans
from ledgerlens.operators.networks import connected_components

BANDS, LANES = 25, 4
REGISTERS = BANDS * LANES
MANTISSA = 10
SALTS = 256
BLOCK = 4096
PARITY_WORDS = 16  # the JVM does not compile the comparison of 32
ESTIMATE_MARGIN = 0.18  # 4.5 standard deviations at a similarity of 0.8
_SEEDS = np.random.default_rng(7_411).integers(1, 2**32, (2, REGISTERS), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case; a text of fewer words is one shingle."""
    raw, offsets = text_bytes(texts)
    raw = lower_ascii(raw)
    starts, ends, first = word_spans(raw, offsets)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(texts)
    words = span_hashes(raw, starts, ends)
    rows, at = window_rows(first, width)
    hashes = rolling_hashes(words, width)[at] if len(at) else np.zeros(0, np.uint64)
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    sets = []
    for i in range(len(texts)):
        n = first[i + 1] - first[i]
        short = words[first[i] : first[i + 1]]
        sets.append(np.unique(hashes[cuts[i] : cuts[i + 1]]) if n >= width else mix(np.array([n + (short * powers(0xD6E8FEB86659FD93, n)).sum(dtype=np.uint64)], np.uint64))[:n])
    return sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The compressed registers of each non-empty set, one row of REGISTERS 16-bit values per set."""
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum([0, *map(len, sets)])[:-1]
    least = np.column_stack([np.minimum.reduceat(joined * a + b, begins) for a, b in _SEEDS.T])
    zeros = 32 - np.frexp(least.astype(float))[1]
    mantissa = (least.astype(np.uint64) << (zeros + 1).astype(np.uint64) & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - MANTISSA)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA) | mantissa).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> float:
    """Jaccard similarity from the share of equal registers, less the share that would agree by chance.

    Unrelated sets agree in a register when both minima have the same leading zeros and the same mantissa.
    """
    level = 2.0 ** -np.arange(33)
    mass = [level_mass[:-1] - level_mass[1:] for level_mass in (1 - (1 - level) ** n_a, 1 - (1 - level) ** n_b)]
    chance = float(mass[0] @ mass[1]) / 2**MANTISSA
    return (float((a == b).mean()) - chance) / (1 - chance)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a hash of the set; null if empty) and bands, each of four registers."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sets = shingle_sets(rows["text"], width)
                full = np.array([len(s) > 0 for s in sets], bool)
                keys, bands = np.zeros(len(sets), np.uint64), np.zeros((len(sets), BANDS), np.int64)
                if full.any():
                    some = [s for s in sets if len(s)]
                    keys[full] = mix(np.array([mix(s).sum(dtype=np.uint64) for s in some]) ^ np.array([len(s) for s in some], np.uint64))
                    bands[full] = registers(some).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys.view(np.int64), mask=~full),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.reshape(-1))),
                ], names=["doc_id", "n_shingles", "set_key", "bands"])

    narrow = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInArrow(sign, "doc_id long, n_shingles long, set_key long, bands array<long>")


def confirmed_links(pairs: DataFrame, contents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity; contents has node, n_shingles, bands and text.

    b may be the same node in very many pairs.  Its text is sent to up to SALTS groups of them, so no task gets them all.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text_b"):
                sides = [np.array(rows[f"bands_{s}"].flatten()).reshape(-1, BANDS).view(np.uint16) for s in "ab"]
                sizes = [rows[f"n_{s}"].to_numpy() for s in "ab"]
                near = np.array([
                    100 * min(x, y) >= percent * max(x, y) and estimated_similarity(p, q, x, y) >= percent / 100 - ESTIMATE_MARGIN
                    for p, q, x, y in zip(*sides, *sizes, strict=True)
                ], bool)
                rows = rows.filter(pa.array(near))
                sets = [shingle_sets(rows[f"text_{s}"], width) for s in "ab"]
                common = [len(np.intersect1d(p, q, assume_unique=True)) for p, q in zip(*sets, strict=True)]
                links = [100 * c >= percent * (len(p) + len(q) - c) for c, p, q in zip(common, *sets, strict=True)]
                yield rows.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    salted = pairs.withColumn("_salt", F.pmod(F.xxhash64("a"), F.lit(SALTS)))
    side = lambda s: contents.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bands").alias(f"bands_{s}"), F.col("text").alias(f"text_{s}"))
    right = written(salted.select("b", "_salt").distinct(), "pair-salts").join(side("b"), "b")
    return salted.join(side("a"), "a").join(right, ["b", "_salt"]).drop("_salt").mapInArrow(confirm, "a long, b long")


def parity_bits(sets: list[np.ndarray]) -> np.ndarray:
    """One row of PARITY_WORDS words per set: each bit tells whether an odd number of the set's shingles fall on it.

    A shingle that two sets share flips the same bit in both.  So the rows differ in no more bits than the sets differ in
    shingles.
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    at = np.concatenate([*sets, np.zeros(0, np.uint64)]) >> np.uint64(16) & np.uint64(64 * PARITY_WORDS - 1)
    bits = np.zeros((len(sets), PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(bits, (rows, (at >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (at & np.uint64(63)))
    return bits


def with_parity(contents: DataFrame, width: int) -> DataFrame:
    """node and parity, the parity bits of its text's shingle set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                bits = parity_bits(shingle_sets(rows["text"], width)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bits) + 1) * PARITY_WORDS, pa.int32()), pa.array(bits.reshape(-1)))
                yield pa.RecordBatch.from_arrays([rows["node"], lists], names=["node", "parity"])

    return contents.select("node", "text").mapInArrow(measure, "node long, parity array<long>")


def may_link(percent: int) -> Column:
    """False only for pairs whose sets certainly share less than `percent` of their union, by size or by parity bits.

    Sets of x and y shingles that differ in d have (x + y - d) / 2 in common and (x + y + d) / 2 in their union.
    """
    different = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    sizes = F.least("n_shingles", "other_n_shingles") * 100 >= F.greatest("n_shingles", "other_n_shingles") * percent
    return sizes & (different * (100 + percent) <= (F.col("n_shingles") + F.col("other_n_shingles")) * (100 - percent))


def open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one band group that are not yet connected and may link, each once.

    members has band, key, members (the size of the group), node, component, n_shingles and parity.  A large group is cut
    into blocks by node, each compared with the whole group in a task of its own.
    """
    blocks = F.least(F.lit(SALTS), F.ceil(F.col("members") / BLOCK)).cast("int")
    here = members.withColumn("_block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    there = members.select("band", "key", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_block"),
                           *[F.col(c).alias(f"other_{c}") for c in ("node", "component", "n_shingles", "parity")])
    # The rows are few for the work they make; a set number of partitions keeps small ones from being put together.
    tasks, keys = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), ("band", "key", "_block")
    here, there = here.repartition(tasks, *keys), there.repartition(tasks, *keys)
    same = [here[c] == there[c] for c in keys]
    pairs = here.join(there, same[0] & same[1] & same[2] & (F.col("component") > F.col("other_component")) & may_link(percent))
    return pairs.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the least doc_id linked to it by any chain) and kept.

    Documents are linked when their shingle sets share at least `percent` of their union.  Equal sets are merged first.
    Within a group of documents that share a band, all are compared with its hub, the one that shares most bands with
    others, and then only those that are not yet connected with each other and whose parity bits do not rule a link out.
    So a large group of copies costs little more than one comparison per document.  Documents without words, with a null
    text or a null doc_id are linked with nothing.  Rows with the same doc_id are one document.
    """
    signed = written(signatures(documents, width), "signatures")
    usable = signed.filter("set_key is not null and doc_id is not null")
    nodes = written(usable.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "shingle-sets")
    banded = nodes.select("node", F.posexplode(F.slice("bands", 1, BANDS)).alias("band", "key"))
    groups = written(banded.groupBy("band", "key").agg(F.count("*").alias("members"), F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high"), "bands")
    members = written(banded.join(groups.filter("members > 2"), ["band", "key"]).select("band", "key", "node", "members"), "band-members")
    shared = written(members.groupBy("node").agg(F.sum("members").alias("shared")), "band-sharing")
    hubs = written(members.join(shared, "node").groupBy("band", "key").agg(F.max(F.struct("shared", "node"))["node"].alias("hub")), "band-hubs")
    pairs = groups.filter("members = 2").select(F.col("high").alias("a"), F.col("low").alias("b"))
    pairs = pairs.unionByName(members.join(hubs, ["band", "key"]).filter("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    pairs = written(pairs.distinct(), "pairs")
    ends = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), "text")
    contents = written(texts.join(lookup(written(ends.join(nodes, "node"), "candidates")), "node"), "candidate-texts")
    links = written(confirmed_links(pairs, contents, width, percent), "links")
    labels = written(connected_components(links), "components")
    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = written(labelled.groupBy("band", "key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low < _high").select("band", "key"), "open-bands")
    apart = written(labelled.join(open_groups, ["band", "key"]), "open-members")
    parity = written(with_parity(contents.join(apart.select("node").distinct(), "node"), width), "parity-bits")
    measured = apart.join(parity, "node").join(nodes.select("node", "n_shingles"), "node")
    rest = open_pairs(measured, percent)
    more = written(confirmed_links(written(rest, "open-pairs"), contents, width, percent), "more-links")
    joined = connected_components(links.unionByName(more)) if more.take(1) else labels
    by_set = nodes.join(joined, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    named = signed.join(written(by_set, "set-components"), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
