"""Phrases of several words that occur together more often than their parts suggest.

Texts are read as streams of counted phrases.  Counting is kept small by a fact about frequent phrases: every pair of
neighbouring words in one is frequent too.  A first pass counts word pairs by hash and keeps a bitmap of the frequent
ones; a second pass counts the words themselves, in runs that end where a pair cannot be frequent.  Equal hashes can only
let more runs through, never lose one, so all counts are exact.

The frequent phrases are then kept in two orders, by their words from the front and from the back.  In the first order a
phrase follows directly on its own beginnings, and the phrases that continue it follow directly on the phrase.  So one
pass over the sorted stream knows the counts of all beginnings and of the continuation; the second order gives the same
for endings.  A merge join brings both together.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.order_stats import range_parts
from ledgerlens.llm.tables import written
from ledgerlens.llm.text_arrays import SLICE_BYTES, lower_ascii, mix, span_hashes, text_bytes, word_spans

BITMAP_BITS = 1 << 27
BUCKET_BITS = 1 << 15  # bits in each value of Spark's bitmap aggregate
HELD_PAIRS = 2_000_000
RANKED_PARTS = 1024
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


class _Words:
    """The words of a run of whole pieces: normalised bytes, where words start and end, and what joins neighbours.

    `languages` holds each row's place among the batch's languages, `seeds` a number for each of these.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, languages: np.ndarray, seeds: np.ndarray):
        breaks = _BREAK[raw]
        self.text = np.where(breaks, np.uint8(0x20), lower_ascii(raw))
        self.starts, self.ends, first = word_spans(self.text, offsets)
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.language, self.seeds = languages[rows], seeds
        passed = np.concatenate([[0], np.cumsum(breaks)])
        self.joined = (rows[1:] == rows[:-1]) & (passed[self.starts[1:]] == passed[self.ends[:-1]])

    def pair_hashes(self) -> np.ndarray:
        """A hash of every two neighbouring words and their language."""
        if len(self.starts) < 2:
            return np.zeros(0, np.uint64)
        words = span_hashes(self.text, self.starts, self.ends)
        return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] + self.seeds[self.language[1:]])

    def runs(self, follows: np.ndarray, longest: int) -> tuple[pa.Array, np.ndarray]:
        """For every word, the text of the run that starts there, words joined by single blanks, and its length.

        A run goes on while `follows` holds between neighbours, up to `longest` words.
        """
        count = len(self.starts)
        reach, on = np.zeros(count, np.int64), np.ones(count, bool)
        for k in range(1, longest):
            on[: max(count - k, 0)] &= follows[k - 1 :]
            on[max(count - k, 0) :] = False
            reach += on
        sizes = self.ends - self.starts + 1
        at = np.cumsum(sizes) - sizes
        spaced = np.append(self.text, np.uint8(0x20))[np.arange(sizes.sum()) + np.repeat(self.starts - at, sizes)]
        spaced[at + sizes - 1] = 0x20
        last = np.arange(count) + reach
        lengths = at[last] + sizes[last] - 1 - at
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data = spaced[np.arange(offsets[-1]) + np.repeat(at - offsets[:-1], lengths)]
        return pa.LargeStringArray.from_buffers(count, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)), reach + 1


def _word_runs(batch: pa.RecordBatch) -> Iterator[_Words]:
    """The batch's words, about SLICE_BYTES of text at a time; a cut lies between rows or, in a long text, at a break."""
    raw, offsets = text_bytes(batch["text"])
    coded = batch["lang"].dictionary_encode()
    languages, seeds = coded.indices.to_numpy(), np.array([zlib.crc32(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)
    begin = 0
    while begin < len(raw):
        end = begin + SLICE_BYTES
        border = offsets[min(np.searchsorted(offsets, end), len(offsets) - 1)]
        while end < border:
            found = np.flatnonzero(_BREAK[raw[end : min(end + SLICE_BYTES, border)]])
            if len(found):
                border = end + found[0] + 1
            end += SLICE_BYTES
        low, high = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, border)
        yield _Words(raw[begin:border], np.clip(offsets[low : high + 1], begin, border) - begin, languages[low:high], seeds)
        begin = border


def frequent_pairs(texts: DataFrame, least: int, bits: int = BITMAP_BITS) -> np.ndarray:
    """A bitmap over hashes of two neighbouring words, set for all pairs that occur at least `least` times in a language.

    Its size is fixed.  The more pairs are frequent, the more others it lets through.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flat() -> pa.RecordBatch:
            pairs, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "count"])

        for batch in batches:
            for words in _word_runs(batch):
                held.append(words.pair_hashes()[words.joined])
                if sum(map(len, held)) > HELD_PAIRS:
                    yield flat()
        yield flat()

    bit = F.pmod("pair", F.lit(bits))
    frequent = texts.mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).filter(F.col("count") >= least)
    buckets = frequent.select(F.floor(bit / BUCKET_BITS).alias("bucket"), F.pmod(bit, F.lit(BUCKET_BITS)).alias("bit"))
    bitmap = np.zeros((-(-bits // BUCKET_BITS), BUCKET_BITS // 8), np.uint8)
    for row in buckets.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bytes")).collect():  # at most bits / 8 bytes
        bitmap[row["bucket"]] = np.frombuffer(row["bytes"], np.uint8)
    return bitmap.reshape(-1)


def count_phrases(texts: DataFrame, least: int, longest: int, bits: int = BITMAP_BITS) -> DataFrame:
    """(lang, words, count) of all phrases of up to `longest` words that occur at least `least` times in their language.

    Each language also has a row without words, which counts all of its words.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least, bits))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode().dictionary
            for words in _word_runs(batch):
                bit = (words.pair_hashes().view(np.int64) % bits).astype(np.int64)
                follows = words.joined & ((bitmap.value[bit >> 3] >> (bit & 7)) & 1).astype(bool)
                text, size = words.runs(follows, longest)
                coded = text.dictionary_encode()
                keys = np.stack([words.language, coded.indices.to_numpy()])
                order = np.lexsort(keys)
                new = np.flatnonzero(np.any(np.diff(keys[:, order], prepend=-1), axis=0))
                at = order[new]
                yield pa.RecordBatch.from_arrays([
                    languages.take(pa.array(words.language[at])), coded.dictionary.take(coded.indices.take(pa.array(at))).cast(pa.string()),
                    pa.array(size[at], pa.int32()), pa.array(np.diff(np.append(new, len(order)))),
                ], names=["lang", "run", "size", "count"])

    counted = texts.mapInArrow(runs, "lang string, run string, size int, count long")
    beginnings = counted.select("lang", "run", "count", F.explode(F.sequence(F.lit(0), "size")).alias("size"))
    phrases = beginnings.groupBy("lang", F.expr("substring_index(run, ' ', size)").alias("phrase")).agg(F.sum("count").alias("count"))
    words = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " ")).alias("words")
    return phrases.filter((F.col("count") >= least) | (F.col("phrase") == "")).select("lang", words, "count")


def stream_counts(phrases: DataFrame, longest: int) -> DataFrame:
    """(lang, words, count) with `parts`, the counts of the phrase's first 0, 1, 2, ... words, and `longer`.

    `longer` is the count of the phrase's first continuation by one word, or 0.  All come from one pass over the phrases in
    order: the last phrase of k words seen before a longer one is its beginning.  The stream may be cut anywhere; each part
    takes over what the parts before it saw last and what the next one starts with.  Every beginning of a phrase must be
    among the phrases, the one without words included.
    """
    size, order = F.size("words"), ["lang", "words"]
    ranged = range_parts(phrases, order)
    within = Window.partitionBy("_part").orderBy(*order)
    seen: Callable[[int], Column] = lambda k: F.when(size == k, F.col("count"))
    passed = ranged.select(
        "*", *[F.last(seen(k), ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_seen{k}") for k in range(longest)],
        F.lead(F.struct(size.alias("size"), "count")).over(within).alias("_next"),
    )
    place = F.struct(*order)
    ends = ranged.groupBy("_part").agg(
        F.min_by(F.struct(size.alias("size"), "count"), place).alias("_first"),
        *[F.max_by("count", F.when(size == k, place)).alias(f"_last{k}") for k in range(longest)],
    )
    parts = Window.orderBy("_part")  # one short row per part
    borders = ends.select(
        "_part", F.lead("_first").over(parts).alias("_after"),
        *[F.last(f"_last{k}", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_before{k}") for k in range(longest)],
    )
    following = F.coalesce("_next", "_after")
    counts = F.array(*[F.coalesce(f"_seen{k}", f"_before{k}") for k in range(longest)])
    return passed.join(borders, "_part").select(
        "lang", "words", "count", F.slice(counts, 1, size).alias("parts"),
        F.when(following.getField("size") == size + 1, following.getField("count")).otherwise(0).alias("longer"),
    )


def score_phrases(phrases: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of 2 words and more, without those that only occur inside a longer one.

    `phrases` are as `count_phrases` gives them.
    """
    front = stream_counts(phrases, longest)
    back = stream_counts(phrases.withColumn("words", F.reverse("words")), longest)
    back = back.select("lang", F.reverse("words").alias("words"), F.col("parts").alias("_endings"), F.col("longer").alias("_longer_before"))
    both = front.filter(F.size("words") > 1).join(back.hint("merge"), ["lang", "words"])
    kept = both.filter(F.greatest("longer", "_longer_before") < F.col("count")).withColumn("n", F.col("parts")[0])
    wide = lambda x: x.cast("decimal(19,0)")

    def cut(k: Column) -> Column:
        """The score of the phrase cut after k words; both products are exact decimals."""
        first, rest = F.get("parts", k), F.get("_endings", F.size("words") - k)
        above, below = wide(F.col("count")) * wide(F.col("n")) * F.lit(1000).cast("decimal(4,0)"), wide(first) * wide(rest)
        return F.struct(F.call_function("div", above, below).alias("score"), k.alias("k"), first.alias("l"), rest.alias("r"))

    lowest = F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)).alias("_cut")
    return kept.select("lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "n", lowest).select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")


def mine_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): phrases of 2 to `longest` words that occur at least `least` times.

    Texts are read in lower case (A-Z only) and cut at punctuation and line ends; no phrase crosses such a cut.  a counts the
    phrase, n all words of the language.  Cutting a phrase in two gives parts that occur l and r times, and the score
    floor(1000 * a * n / (l * r)); the cut with the lowest score counts, the first of several.  A phrase that only ever
    occurs inside one longer phrase is left out.

    Null texts have no words; rows without a language belong to `und`; repeated rows count each time.  Other columns are
    ignored.  Without frequent phrases the result is empty.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return score_phrases(written(count_phrases(texts, least, longest), "phrase-counts"), longest)


def top_phrases(phrases: DataFrame, rows: int) -> DataFrame:
    """The `rows` highest-scoring phrases of each language with their rank from 1; ties go to the more frequent, then by text.

    The best of each of RANKED_PARTS parts of a language are found first, so that no task ranks a whole language.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    for group in (["lang", part], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= rows)
    return phrases.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
