"""Phrase mining and phrase fingerprints against brute-force versions, over small made-up texts with odd rows among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import phrase_fingerprints, phrase_mining

SCHEMA = "doc_id long, text string, lang string, source string, words string, count long, block int"


@pytest.fixture(scope="module")
def rows():
    """Invented words with one phrase repeated often, copies, shared ids, blank, empty, null and very long texts."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeöñ", k=rng.randint(1, 4))) for _ in range(60)]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(n))
    texts = [prose(rng.randint(1, 200)) for _ in range(60)] + ["Red green BLUE. red green blue"] * 30 + ["na na na na na na na"] * 3
    texts += [prose(30_000), "", None, " \n ", "one two", "one two", "日本語 テキスト", "a\x01 a b a\x01 a b"]
    kinds = ["en", "en", "und", None]
    return [(None if i == 70 else i % 95, t, kinds[i % 4], "s", "clash", 7, 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def mined_by_hand(rows, least, longest):
    counts, sizes, result = defaultdict(Counter), Counter(), {}
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + m] for q, b in frequent.items() for m in range(2, len(q)) for i in range(len(q) - m + 1) if b >= count[q[i:i + m]]}
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * sizes[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                result[lang, " ".join(p)] = (a, left, right, sizes[lang], score)
    return result


@pytest.mark.parametrize(("least", "longest"), [(2, 5), (12, 5), (4, 3)])
def test_mined_phrases_equal_brute_force(documents, rows, least, longest):
    found = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrase_mining.mine_phrases(documents, least, longest).collect()}
    assert found == mined_by_hand(rows, least, longest)
    assert len(found) > 10


def test_phrase_scores_are_exact_beyond_64_bits(spark):
    """Counts of a made-up corpus of 10**13 words, put in place of counted ones."""
    big, a, part = 10**13, 3 * 10**11 + 7, 4 * 10**11 + 1
    counted = spark.createDataFrame([("x", [], big), ("x", ["p"], part), ("x", ["p", "q"], a), ("x", ["q"], part + 2)], "lang string, words array<string>, count long")
    row = phrase_mining.score_phrases(counted, 5).first()
    assert (row.a, row.l, row.r, row.n) == (a, part, part + 2, big)
    assert row.score == 1000 * a * big // (part * (part + 2))


def test_top_phrases_are_ranked_per_language(documents):
    mined = phrase_mining.mine_phrases(documents, 3).toPandas()
    top = phrase_mining.top_phrases(phrase_mining.mine_phrases(documents, 3), 4).toPandas()
    for lang, best in top.groupby("lang"):
        order = sorted(mined[mined.lang == lang].itertuples(), key=lambda r: (-r.score, -r.a, r.phrase.encode()))
        assert best.sort_values("rank").phrase.tolist() == [r.phrase for r in order[:4]]
        assert sorted(best["rank"]) == list(range(1, len(best) + 1))


def test_long_texts_are_cut_only_at_breaks():
    texts = ["so it goes. " * 200_000, None, "and on", "x " * 700_000 + "end. again"]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en", "en", "de", "de"]})
    runs = list(phrase_mining._word_runs(batch))
    assert len(runs) > 2
    assert sum(len(r.starts) for r in runs) == 600_000 + 2 + 700_002
    assert sum(int(r.joined.sum()) for r in runs) == 400_000 + 1 + 700_000


def test_no_phrases(spark, documents):
    assert phrase_mining.mine_phrases(documents.limit(0)).count() == 0
    assert phrase_mining.top_phrases(phrase_mining.mine_phrases(documents.filter("text is null")), 5).count() == 0


def lempel_ziv_phrases(text):
    data, phrases, start = text.encode(), set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def test_fingerprints_estimate_the_share_of_common_phrases(documents, rows):
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    ordered = sorted(((-1 if i is None else i, text or "") for i, text, *_ in rows), key=lambda r: (-r[0], r[1].encode()))
    found = defaultdict(list)
    for r in phrase_fingerprints.compare_with_edits(documents).collect():
        found[-1 if r.doc_id is None else r.doc_id, r.edited_sha256].append(r)
    assert sum(map(len, found.values())) == len(rows)
    for k, (doc_id, text) in enumerate(ordered):
        following = ordered[(k + 1) % len(ordered)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        for r in found[doc_id, hashlib.sha256(edited.encode()).hexdigest()]:
            phrases = lempel_ziv_phrases(text)
            assert r.n_chars == len(text)
            assert r.near_edited == pytest.approx(share(phrases, lempel_ziv_phrases(edited)), abs=0.15)
            assert r.near_next == pytest.approx(share(phrases, lempel_ziv_phrases(following)), abs=0.15)


def test_equal_texts_have_equal_fingerprints(documents):
    result = phrase_fingerprints.fingerprint_texts(documents).toPandas()
    by_text = result.fillna({"text": ""}).groupby("text").fingerprint.nunique()
    assert (by_text == 1).all()
    assert result.fingerprint.nunique() == len(by_text)
    assert set(documents.columns) < set(result.columns)


def test_phrases_are_hashed_by_their_bytes():
    tables = [{}, {}]
    phrase_fingerprints.read_phrases(b"abababcabcd", tables[0])  # a b ab abc abcd
    phrase_fingerprints.read_phrases(b"cabaabccd", tables[1])  # c a b aa bc cd
    first, second = (phrase_fingerprints.phrase_hashes(t) for t in tables)
    assert len(first) == 5 and len(second) == 6
    assert len(np.intersect1d(first, second)) == 2


def test_one_and_no_document(documents):
    one = phrase_fingerprints.compare_with_edits(documents.filter("text like 'one%'").limit(1)).first()
    assert one.n_chars == 7 and one.near_next == 1.0
    assert phrase_fingerprints.compare_with_edits(documents.limit(0)).count() == 0
