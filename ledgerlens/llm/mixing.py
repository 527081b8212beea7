"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a fixed number of slots.  Slot i is the golden-ratio point frac(i * 0.618...), which falls into one source's
stretch of the cumulative target weights, so any run of slots is mixed nearly to the targets.  Each source's documents,
shuffled by hash, form a cyclic stream of words; its target is cut into as many equal blocks as it has slots, and its
k-th slot takes the k-th block.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import WORDS, lookup, parts_for, row_key, running_total, whole_row, written

SLOTS = 1 << 17
GOLDEN = 0.6180339887498949
CELLS = 4096


def target_sizes(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """One row per source with source_size and target, from rows of (source, size).

    Sources in code point order, null last, take the weights in turn.  They share the total size by weight; a target
    stops at `most_repeats` times its source's size, and what it leaves is shared again by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    full = (F.col("source_size") * most_repeats).cast("double")
    by_room = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(earlier), F.lit(0.0))) / F.sum("_weight").over(onward)
    levelled = weighed.withColumn("_full", full).withColumn("_level", level).withColumn("_stopped", F.col("_level") * F.col("_weight") >= F.col("_full"))
    shared = F.max(F.when(~F.col("_stopped"), F.col("_level"))).over(everything)
    return levelled.withColumn("target", F.when(F.col("_stopped"), F.col("_full")).otherwise(shared * F.col("_weight"))).select("source", "source_size", "target")


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(source, slot, turn, turns): which source each slot draws from, its turn from 0 there and the source's turns.

    A source with a target but too small for any slot gets one after all others.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("target").over(Window.partitionBy())
    ends = targets.filter("target > 0").withColumn("_end", F.sum("target").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) / total)
    stretches = ends.withColumn("_begin", F.coalesce(F.lag("_end").over(ordered), F.lit(0.0))).withColumn("_last", F.lead("_end").over(ordered).isNull())
    cells = F.sequence(F.floor(F.col("_begin") * CELLS), F.least(F.floor(F.col("_end") * CELLS), F.lit(CELLS - 1)))
    stretches = stretches.select("source", "_begin", F.when(F.col("_last"), 2.0).otherwise(F.col("_end")).alias("_end"), F.explode(cells).alias("_cell"))
    point = (F.col("id") * GOLDEN) % 1.0
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("_point"), F.floor(point * CELLS).alias("_cell"))
    drawn = points.join(stretches, "_cell").filter("_point >= _begin and _point < _end").select("source", "slot")
    missed = targets.filter("target > 0").join(drawn.select(F.col("source").alias("_s")).distinct(), F.col("source").eqNullSafe(F.col("_s")), "left_anti")
    drawn = drawn.unionByName(missed.select("source", F.lit(slots).cast("long").alias("slot")))
    turned = running_total(drawn, ["source"], F.floor(F.col("slot") / parts_for(slots)), [F.col("slot")], F.lit(1), "turn")
    turns = drawn.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("turns"))
    return turned.join(F.broadcast(turns) if slots <= SLOTS else turns, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def mix(documents: DataFrame, weights: Sequence[float], most_repeats: int = 3, slots: int = SLOTS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes per document, targets per source, and the mix: which words of which document each slot takes.

    The first frame has _k1, _k2 (the row's key), doc_id, source and size in words; the second is `target_sizes`; the
    third has slot, _k1, _k2, from_word and n_words.  A document of a source whose target passes its size is taken again,
    at most `most_repeats` times.  Texts without words and null texts have size 0 and are never taken.  Rows equal in
    doc_id, source and text count as one document each and are taken alike.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORDS)), F.lit(0)).cast("long")
    sized = written(documents.select(*row_key("doc_id", "source", "text"), "doc_id", "source", size.alias("size")), "mix-sizes")
    targets = written(target_sizes(sized, weights, most_repeats), "mix-targets")
    turns = written(schedule(targets, slots), "mix-schedule")
    part = F.pmod(F.xxhash64("_k1"), F.lit(parts_for(sized.count())))
    placed = running_total(sized.filter("size > 0"), ["source"], part, [F.col("_k1"), F.col("_k2")], F.col("size"), "_at")
    known = targets.join(turns.groupBy(F.col("source").alias("_s")).agg(F.count("*").alias("turns")), F.col("source").eqNullSafe(F.col("_s")))
    known = known.select("_s", "source_size", F.round("target").cast("long").alias("_want"), "turns").filter("_want > 0")
    passes = F.sequence(F.lit(0), F.lit(most_repeats))
    streams = placed.join(known, F.col("source").eqNullSafe(F.col("_s"))).withColumn("_pass", F.explode(passes))
    streams = streams.withColumn("_from", F.col("_at") + F.col("_pass") * F.col("source_size")).withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("_want"))).filter("_from < _to")
    blocks = streams.withColumn("_turn", F.explode(F.expr("sequence(((_from + 1) * turns - 1) div _want, (_to * turns - 1) div _want)")))
    begin, end = F.greatest("_from", F.expr("(_turn * _want) div turns")), F.least("_to", F.expr("((_turn + 1) * _want) div turns"))
    blocks = blocks.select("_s", "_turn", "_k1", "_k2", (begin - F.col("_from")).alias("from_word"), (end - begin).alias("n_words")).filter("n_words > 0")
    taken = blocks.join(turns.select("source", "turn", "slot"), F.col("_s").eqNullSafe(F.col("source")) & (F.col("_turn") == F.col("turn")))
    return sized, targets, taken.select("slot", "_k1", "_k2", "from_word", "n_words")


def mixture_shares(documents: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """Per document: doc_id, size, source_size, its source's target, and taken, the words the mix takes of it in all."""
    sized, targets, taken = mix(documents, weights, most_repeats)
    copies = sized.groupBy("_k1", "_k2").agg(F.count("*").alias("_copies"))
    sums = taken.groupBy("_k1", "_k2").agg(F.sum("n_words").alias("_taken")).join(copies, ["_k1", "_k2"])
    shares = sized.join(sums, ["_k1", "_k2"], "left").join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    return shares.select("doc_id", "size", "source_size", "target", F.coalesce(F.floor(F.col("_taken") / F.col("_copies")), F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[float], most_repeats: int = 3) -> DataFrame:
    """The documents as the mix takes them: one whole row each time the mix takes a document's first word."""
    _, _, taken = mix(documents, weights, most_repeats)
    starts = taken.filter("from_word = 0").groupBy("_k1", "_k2").agg(F.count("*").alias("_times"))
    copies = documents.select(*row_key("doc_id", "source", "text")).groupBy("_k1", "_k2").agg(F.count("*").alias("_copies"))
    times = starts.join(copies, ["_k1", "_k2"]).select("_k1", "_k2", F.ceil(F.col("_times") / F.col("_copies")).cast("int").alias("_times"))
    keyed = documents.select(whole_row(), *row_key("doc_id", "source", "text")).join(lookup(times), ["_k1", "_k2"])
    return keyed.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times")))).select("_row.*")
