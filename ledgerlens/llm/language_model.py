"""Scoring texts by prediction by partial matching over bytes.

The model is a table of runs of bytes (grams) with their counts; a gram is a context and the byte after it.  A byte is
predicted from the longest context that has seen it; each shorter context costs an escape, and bytes that the longer
context has seen are excluded there.  Texts are scored as their words in lower case (A-Z), joined by single blanks, and an
end mark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import row_key, written
from ledgerlens.llm.text_arrays import lower_ascii, span_hashes, text_bytes, text_slices, word_spans

GRAM = 6
START, END = 0xFF, 0xFE  # never part of UTF-8
ESCAPE = 0.3  # how much of each seen byte's count goes to the escape
FREQUENT_GRAMS = 6_000_000
FREQUENT_WORDS = 1_000_000
HELD_GRAMS = 1_500_000


def normal_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, words before each row, and for each symbol of the normal form its GRAM last bytes and its row."""
    raw, offsets = text_bytes(texts)
    raw = lower_ascii(raw)
    starts, ends, first = word_spans(raw, offsets)
    words = span_hashes(raw, starts, ends) if len(starts) else np.zeros(0, np.uint64)
    solid = np.zeros(len(raw) + 1, np.int8)
    solid[starts] += 1
    np.add.at(solid, ends, -1)
    solid = np.cumsum(solid)[:-1].astype(bool)
    gaps = np.setdiff1d(np.arange(len(starts)), first[1:] - 1)
    solid[ends[gaps]] = True  # one blank after each word but a row's last
    kept = np.where(solid, raw, 0)
    kept[ends[gaps]] = 0x20
    kept, sizes = kept[solid], np.add.reduceat(np.append(solid, False), offsets[:-1], dtype=np.int64) * (np.diff(offsets) > 0)
    before = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes + GRAM)
    shift = np.arange(len(sizes)) * GRAM
    stream = np.full(len(row), START, np.uint64)
    text_row = np.repeat(np.arange(len(sizes)), sizes)
    stream[np.arange(len(kept)) + shift[text_row] + GRAM - 1] = kept
    stream[before + sizes + shift + GRAM - 1] = END
    grams = np.zeros(len(stream) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | stream[k : len(stream) - GRAM + 1 + k]
    whole = row[: len(grams)] == row[GRAM - 1 :]
    return words, first, grams[whole], row[: len(grams)][whole]


def count_grams(documents: DataFrame) -> DataFrame:
    """(gram, uses, count): how often each run of GRAM symbols ends somewhere in the texts, and in those not held out."""
    held_bit = 1 << 8 * GRAM

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        flat = lambda: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["gram", "count"])
        for batch in batches:
            for part in text_slices(batch):
                _, _, grams, row = normal_bytes(part["text"])
                held = part["held_out"].to_numpy(zero_copy_only=False).astype(np.uint64) * np.uint64(held_bit)
                new, n = np.unique(grams | held[row], return_counts=True)
                keys, back = np.unique(np.concatenate([keys, new]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n])).astype(np.int64)
                if len(keys) > HELD_GRAMS:
                    yield flat()
                    keys, counts = keys[:0], counts[:0]
        yield flat()

    counted = documents.select("text", "held_out").mapInArrow(count, "gram long, count long")
    learned = F.when(F.col("gram") < held_bit, F.col("count")).otherwise(0)
    return counted.groupBy(F.col("gram").bitwiseAND(F.lit(held_bit - 1)).alias("gram")).agg(F.sum("count").alias("uses"), F.sum(learned).alias("count"))


def _predicted(count: Column, kinds: Column, total: Column, shorter: Column) -> Column:
    """The log10 probability of a byte that a context saw `count` times, among `kinds` bytes seen `total` times in all.

    An unseen byte costs an escape, free if the context has no bytes to offer, and `shorter`: its value after that.
    """
    escape = F.coalesce(F.log10(kinds * ESCAPE) - F.log10(total), F.lit(0.0))
    return F.when(count > 0, F.log10(count - ESCAPE) - F.log10(total)).otherwise(escape + shorter)


def score_grams(grams: DataFrame) -> DataFrame:
    """(gram, uses, score): the log10 probability of each gram's last byte after the bytes before it.

    The rows have distinct grams; those with a count of 0 are only scored.  Counts of shorter grams follow from them.  From
    the shortest on, each gram meets the one without its first byte, and then all grams of its context.  Either way at
    most 256 rows share a key, however common a gram is.
    """
    lengths = F.explode(F.array(*[F.struct(F.lit(n).alias("length"), F.col("gram").bitwiseAND(F.lit((1 << 8 * n) - 1)).alias("gram")) for n in range(1, GRAM)]))
    shorter = written(grams.select(lengths.alias("_g"), "count").groupBy("_g.length", "_g.gram").agg(F.sum("count").alias("count")), "shorter-grams")
    context = Window.partitionBy(F.shiftright("gram", 8))
    seen = F.col("count") > 0
    level = None
    for n in range(1, GRAM + 1):
        rows = grams if n == GRAM else shorter.filter(F.col("length") == n).select("gram", F.lit(0).alias("uses"), "count")
        if level is None:
            rows = rows.select("*", *[F.lit(0).cast("long").alias(c) for c in ("_count", "_kinds", "_total")], F.lit(-math.log10(257)).alias("_shorter"))
        else:
            tail = level.select(F.col("gram").alias("_tail"), *[F.col(c).alias(f"_{c}") for c in ("count", "kinds", "total", "shorter")])
            rows = rows.withColumn("_tail", F.col("gram").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1))).join(tail, "_tail")
        level = rows.select(
            "*", F.sum("count").over(context).alias("total"), F.sum(seen.cast("long")).over(context).alias("kinds"),
            F.sum(F.when(seen, F.col("_count")).otherwise(0)).over(context).alias("_excluded"),
        ).withColumn("shorter", _predicted(F.col("_count"), F.col("_kinds") - F.col("kinds"), F.col("_total") - F.col("_excluded"), F.col("_shorter")))
    return level.select("gram", "uses", _predicted(F.col("count"), F.col("kinds"), F.col("total"), F.col("shorter")).alias("score"))


def frequent_from(counted: DataFrame, count: str, rows: int) -> int:
    """The least power of two that at most `rows` rows reach in the column `count`."""
    sizes = dict(counted.groupBy(F.floor(F.log2(count)).alias("_power")).count().collect())  # at most 64 rows
    power, total = max(sizes, default=0) + 1, 0
    while power > 0 and total + sizes.get(power - 1, 0) <= rows:
        power -= 1
        total += sizes.get(power, 0)
    return 2**power


def _sorted_table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order and their values, from a frame of these two columns."""
    table = rows.toArrow()
    keys, values = (table[c].to_numpy() for c in table.column_names)
    order = np.argsort(keys)
    return keys[order].astype(np.int64), values[order]


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the table has, and the values of those."""
    known, values = table
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    hit = known[at] == keys if len(known) else np.zeros(len(keys), bool)
    return hit, values[at[hit]]


def _lists(keys: np.ndarray, row: np.ndarray, rows: int) -> pa.ListArray:
    """The keys of each row, given in order of rows."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]), pa.int32()), pa.array(keys))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, count) of all words of the texts, A-Z in lower case; a word is known by its 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flat() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts, pa.int64())], names=["word", "count"])

        for batch in batches:
            for part in text_slices(batch):
                raw, offsets = text_bytes(part["text"])
                raw = lower_ascii(raw)
                starts, ends, _ = word_spans(raw, offsets)
                held.append(span_hashes(raw, starts, ends) if len(starts) else np.zeros(0, np.uint64))
                if sum(map(len, held)) > 4 * HELD_GRAMS:
                    yield flat()
        yield flat()

    return documents.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_documents(documents: DataFrame, held_out: str, frequent_grams: int = FREQUENT_GRAMS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Both models learn from the rows where the condition `held_out` is not true.  score is the byte model's log10 probability
    of the text; base_score that of a smoothed word-frequency model, for comparison.  Tokens are the words and one end per
    text; n_known of them occur in the training texts.  A null text is empty.  The most frequent grams and words are looked
    up in tables of bounded size and all others by a join, so these sizes do not change the result.
    """
    spark = documents.sparkSession
    marked = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    training = marked.filter("not held_out")
    grams = written(score_grams(written(count_grams(marked), "byte-grams")), "gram-scores")
    gram_bound = frequent_from(grams, "uses", frequent_grams)
    gram_table = spark.sparkContext.broadcast(_sorted_table(grams.filter(F.col("uses") >= gram_bound).select("gram", "score")))
    words = written(count_words(training), "word-counts")
    texts = training.count()
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    word_bound = frequent_from(words, "count", frequent_words)
    word_table = spark.sparkContext.broadcast(_sorted_table(words.filter(F.col("count") >= word_bound).select("word", "count")))
    floor = float(tokens + 0.1 * (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, first, grams, row = normal_bytes(part["text"])
                n, keys = part.num_rows, words.view(np.int64)
                unique, back = np.unique(grams.view(np.int64), return_inverse=True)
                held, found = _look_up(gram_table.value, unique)
                scores = np.zeros(len(unique))
                scores[held] = found
                late = ~held[back]
                word_row = np.repeat(np.arange(n), np.diff(first))
                hit, counts = _look_up(word_table.value, keys)
                base = np.bincount(word_row[hit], np.log10((counts + 0.1) / floor), n) + np.log10((texts + 0.1) / floor)
                yield pa.RecordBatch.from_arrays([
                    part["_k1"], part["_k2"], part["doc_id"], part["held_out"], pa.array(np.diff(first) + 1, pa.int64()), pa.array(np.bincount(word_row[hit], minlength=n) + (texts > 0), pa.int64()),
                    pa.array(base), pa.array(np.bincount(row, scores[back], n)), _lists(keys[~hit], word_row[~hit], n), _lists(unique[back[late]], row[late], n),
                ], names=["_k1", "_k2", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare_words", "rare_grams"])

    schema = "_k1 long, _k2 long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare_words array<long>, rare_grams array<long>"
    scored = written(marked.select(*row_key("doc_id", "text"), "*").mapInArrow(score, schema), "scores")

    def rare(column: str, key: str, table: DataFrame) -> DataFrame:
        """The table's rows for the keys listed in the column, once for each time a text has them."""
        return scored.filter(F.size(column) > 0).dropDuplicates(["_k1", "_k2"]).select("_k1", "_k2", F.explode(column).alias(key)).join(table, key).groupBy("_k1", "_k2")

    found = rare("rare_words", "word", words.filter(F.col("count") < word_bound)).agg(F.count("*").alias("_known"), F.sum(F.log10((F.col("count") + 0.1) / 0.1)).alias("_gain"))
    late = rare("rare_grams", "gram", grams.filter(F.col("uses") < gram_bound)).agg(F.sum("score").alias("_late"))
    unseen = F.size("rare_words") * F.log10(F.lit(0.1) / F.lit(floor))
    return scored.join(found, ["_k1", "_k2"], "left").join(late, ["_k1", "_k2"], "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base_score") + unseen + F.coalesce("_gain", F.lit(0.0))).alias("base_score"), (F.col("score") + F.coalesce("_late", F.lit(0.0))).alias("score"),
    )
