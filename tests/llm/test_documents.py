"""Operators on documents against brute-force versions, over small made-up texts with odd rows among them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import jobs, language_model, mixing, near_duplicates, packing, quality, repeated_passages, sharding, token_store

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _k1 string, size string"


def made_up_texts():
    """Invented words; copies, near copies, a shared passage, blank, empty, null and very long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeäñ", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(40), prose(120).split()
    near = [" ".join([*base[:k], "Changed", *base[k + 1:]]) for k in (3, 50, 110)]
    return [prose(n) for n in (5, 30, 80, 300)] + near + [
        " ".join(base), " ".join(base).upper(), f"{prose(20)}\n{passage} {prose(9)}", f"{passage}\t\t{prose(60)}", prose(6_000), "one two", "one two", "x", " \n ", "", None, "a  b\n\n c ", "日本語 テキスト", "<|endoftext|> a",
    ]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i * 7 % 101, t, "en", [None, "b", "a", "ä"][i % 4], 0, "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_shards_are_gapless_and_grow_only_into_the_new_one(documents, rows):
    result = sharding.shard_documents(documents, 4).toPandas()
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert len(result) == len(rows)
    assert all(c == zlib.crc32(texts[i]) and s == len(texts[i]) + 8 for i, c, s in zip(result.doc_id, result.text_crc32, result["size"]))
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in result.groupby("shard"))
    assert set(result.grown_shard[result.grown_shard != result.shard]) <= {4}


def test_shard_weights_are_met(spark):
    shares = sharding.assign_shards(spark.range(20_000), "id", [3.0, 0.0, 1.0]).groupBy("shard").count().toPandas().set_index("shard")["count"]
    assert set(shares.index) == {0, 2}
    assert abs(shares[0] / 20_000 - 0.75) < 0.02


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_all_pairs(documents, rows, width):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    result = near_duplicates.near_duplicate_groups(documents, width, 80).toPandas().set_index("doc_id")
    assert result.component_id.to_dict() == label
    assert result.n_shingles.to_dict() == {i: len(s) for i, s in sets.items()}
    assert (result.kept == (result.component_id == result.index)).all()
    assert 0 < (~result.kept).sum()


def test_token_store_round_trip(spark, documents, rows, tmp_path):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    token_store.write_token_store(documents, str(tmp_path / "store"), jobs.tokenizer_file(), 0)
    stored = token_store.read_token_store(spark, str(tmp_path / "store")).toPandas().set_index("doc_id")
    start = 0
    for i, text in sorted((r[0], r[1] or "") for r in rows):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert tuple(stored.loc[i]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, token_store.BLOCK, token_store.BLOCK + 5])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n).astype("<u4")
    assert (token_store.unpack_planes(n, *token_store.pack_planes(ids)) == ids).all()


def test_repeated_passages_equal_window_counts(documents, rows):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    result = repeated_passages.remove_repeats(documents, 35)
    assert result.columns == [*documents.columns, "n_words", "n_removed", "kept_sha256"]
    found = {r.doc_id: r for r in result.collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert WORD.findall(found[i].text or "") == kept
    assert sum(r.n_removed for r in found.values()) >= 80


def test_packed_pieces_are_whole_and_gapless(documents, rows):
    packed = packing.pack_documents(documents, jobs.tokenizer_file(), 2, 256).toPandas()
    assert set(packed.doc_id) == {r[0] for r in rows}
    for _, pieces in packed.sort_values("piece").groupby("doc_id"):
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert (pieces.length[1:] == 256).all()
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
        assert pieces.length.sum() <= 256


def test_packing_reaches_the_lower_bound_where_it_can():
    lengths = np.random.default_rng(1).integers(1, 400, 5_000)
    counts = Counter(lengths.tolist())
    plan = packing.pack_lengths(counts, 1024)
    placed = Counter()
    for filling, times in plan:
        assert sum(filling) <= 1024
        placed.update({x: n * times for x, n in Counter(filling).items()})
    assert placed == counts
    assert sum(times for _, times in plan) == math.ceil(lengths.sum() / 1024)


def test_packing_tries_equally_good_fillings():
    plan = packing.pack_lengths(Counter([50, 49, 49, 33, 33, 33, 30, 20, 2, 1]), 100)
    assert sum(times for _, times in plan) == 3


def test_mix_meets_targets(documents, rows):
    shares = mixing.mixture_shares(documents, [5.0, 2.0, 1.0], 3).toPandas()
    assert len(shares) == len(rows)
    assert (shares.taken <= 3 * shares["size"]).all()
    source = {r[0]: str(r[3]) for r in rows}
    shares["source"] = shares.doc_id.map(source)
    for _, group in shares.groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 1
        assert group["size"].sum() == group.source_size.iloc[0]
    assert abs(shares.groupby("source").target.first().sum() - shares["size"].sum()) < 1e-6


def test_quality_rules_generalise(spark):
    rng = random.Random(8)
    texts = [(i, " ".join("".join(rng.choices("abcdef", k=4)) + "#%" * (i % 3 == 0) for _ in range(40))) for i in range(400)]
    measured = quality.text_statistics(spark.createDataFrame([*texts, (1_000, None), (1_001, "")], "doc_id long, text string"), ["doc_id"])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 2)] + [(1, None)], "doc_id long, quality int")
    scored = quality.score_quality(measured, labels).toPandas()
    assert len(scored) == 402 and scored.score.between(0, 1).all()
    other = scored[(scored.doc_id % 2 == 1) & (scored.doc_id < 400)]
    assert ((other.score >= 0.5) == (other.doc_id % 3 > 0)).mean() > 0.97


def test_quality_sample_is_the_first_by_hash(spark):
    measured = spark.range(4_000).withColumnRenamed("id", "doc_id")
    labels = measured.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    for rows in (50, 10_000):
        expected = measured.orderBy(F.xxhash64("doc_id")).limit(rows)
        got = quality.training_sample(measured, labels, rows)
        assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in expected.collect())


def test_language_scores(documents, rows):
    tokens = {r[0]: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total, floor = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    result = language_model.score_documents(documents, "doc_id % 5 = 0", frequent_words=50).toPandas().set_index("doc_id")
    assert (result.train_tokens == total).all() and (result.score < 0).all()
    for i, t in tokens.items():
        assert result.n_known[i] == sum(counts[w] > 0 for w in t) and result.n_tokens[i] == len(t)
        assert result.base_score[i] == pytest.approx(sum(math.log10((counts[w] + 0.1) / floor) for w in t))


def test_byte_probabilities_sum_to_at_most_one(spark, documents):
    counted = language_model.count_grams(documents.withColumn("held_out", F.lit(False))).toPandas()
    contexts = {*(np.sort(counted.gram.to_numpy())[:5] >> 8).tolist(), 7, 0x6162636465}
    asked = [(c << 8 | b, 0, 0) for c in contexts for b in range(256)]
    grams = spark.createDataFrame([*counted.itertuples(index=False, name=None), *asked], "gram long, uses long, count long")
    scores = language_model.score_grams(grams.groupBy("gram").agg(F.sum("uses").alias("uses"), F.sum("count").alias("count"))).toPandas()
    for c in contexts:
        mine = scores.score[scores.gram // 256 == c]
        assert len(mine) == 256 and 0.9 < (10.0**mine).sum() <= 1 + 1e-9


@pytest.mark.parametrize("looked_up", [0, 50, 1_000_000])
def test_byte_scores_count_every_run(documents, rows, looked_up):
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    symbols = {r[0]: b"\xff" * 5 + " ".join(WORD.findall(lower(r[1]))).encode() + b"\xfe" for r in rows}
    followers = defaultdict(Counter)
    for i, text in symbols.items():
        for at in range(5, len(text)) if i % 5 else ():
            for n in range(6):
                followers[text[at - n:at]][text[at]] += 1

    def probability(context, byte):
        result, excluded = 1.0, {}
        for start in range(6):
            seen = followers.get(context[start:], {})
            left = {b: c for b, c in seen.items() if b not in excluded}
            if byte in left:
                return result * (left[byte] - 0.3) / sum(left.values())
            result *= 0.3 * len(left) / sum(left.values()) if left else 1
            excluded = seen
        return result / 257

    result = language_model.score_documents(documents, "doc_id % 5 = 0", looked_up).toPandas().set_index("doc_id").score
    for i, text in symbols.items():
        assert result[i] == pytest.approx(sum(math.log10(probability(text[at - 5:at], text[at])) for at in range(5, len(text))))


EMPTY = {
    "shards": lambda d: sharding.shard_documents(d, 4),
    "near duplicates": near_duplicates.near_duplicate_groups,
    "passages": repeated_passages.remove_repeats,
    "packing": lambda d: packing.pack_documents(d, jobs.tokenizer_file()),
    "mix": lambda d: mixing.mixture_shares(d, [1.0]),
    "language": lambda d: language_model.score_documents(d, "false"),
}


@pytest.mark.parametrize("name", EMPTY)
def test_empty_tables_stay_empty(spark, name):
    assert EMPTY[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", EMPTY)
def test_null_and_repeated_ids(spark, name):
    odd = spark.createDataFrame([(None, None, None, None, None, None, None), (None, "a b", None, None, None, None, None)] + [(1, "a b c d", "en", "s", 7, "", "")] * 2, SCHEMA)
    assert EMPTY[name](odd).count() == 4


def test_pipeline_keeps_one_row_of_repeated_documents(spark):
    """Made-up texts: a row given twice, and an id shared by a near copy and a text of its own."""
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (1, first), (2, second), (3, second + " more"), (3, third), (None, third + " more")]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text), "", "") for i, text in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    starts = sorted(r.text[0] for r in corpus_pipeline.drop_repeated_passages(spark, kept, "").collect() if r.text)
    assert starts == ["a", "b", "c"]


def test_tokenizer_path_comes_from_the_environment():
    assert os.path.exists(jobs.tokenizer_file())


def test_parity_bits_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[cut:], rng.integers(0, 2**63, cut, dtype=np.uint64)])) for cut in (0, 1, 20, 399)] + [base[:0]]
    bits = near_duplicates.parity_bits(sets)
    for a, x in zip(bits, sets, strict=True):
        for b, y in zip(bits, sets, strict=True):
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(x, y))
    assert np.bitwise_count(bits[0] ^ bits[1]).sum() == 2 and not bits[-1].any()


def test_anchors_do_not_depend_on_how_places_are_numbered():
    """Long texts are numbered in runs; 6 bits stand for the many a huge text would need."""
    rng = np.random.default_rng(3)
    words = rng.integers(1, 40, 3_000).astype(np.uint64)
    words[2_000:2_100] = words[500:600]
    first = np.array([0, 700, 700, 3_000])
    rows, at, place, anchor = repeated_passages.window_anchors(words, first, 12, place_bits=6)
    whole = repeated_passages.window_anchors(words, first, 12)
    assert (rows == whole[0]).all() and (at == whole[1]).all()
    assert ((place >= at) & (place <= at + 8)).all()
    where = {a: i for i, a in enumerate(at)}
    for k in range(88):
        i, j = where[500 + k], where[2_000 + k]
        assert place[i] - at[i] == place[j] - at[j] and anchor[i] == anchor[j]


def test_packing_reports_what_no_packing_can_beat(spark):
    lengths = [60, 60, 60, 30, 30, 30, 10, 10]
    frame = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    packed = packing.pack(frame, "length", 100).toPandas()
    assert packed.sequence_id.nunique() == 3 and set(packed.least_sequences) == {3}
    hasty = packing.pack(frame, "length", 100, packing.Effort(per_filling=2, per_repack=0, repacked=1)).toPandas()
    assert hasty.groupby("sequence_id").length.sum().max() <= 100 and len(hasty) == len(lengths)
    assert packing.least_bins(np.bincount([51, 51, 51], minlength=101), 100) == 3
