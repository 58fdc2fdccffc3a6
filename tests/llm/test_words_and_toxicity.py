"""Collocations and spelling neighbours against plain versions; toxicity on made-up texts with disguised words."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from churnlift.llm import collocations, spelling, toxicity
from churnlift.session import build_session


@pytest.fixture(scope="module")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="words-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


def invented_texts() -> list[tuple[str | None, str | None]]:
    """Made-up rows of language and text: few words, so that phrases repeat, and odd rows."""
    pick = random.Random(8)
    words = "One two  thrée\tfour five. six, Seven\n".split(" ")
    texts = [(pick.choice(["en", "fr", None]), " ".join(pick.choices(words, k=pick.randint(0, 60)))) for _ in range(150)]
    return texts + [("en", None), ("en", ""), ("fr", " \t\r\n.,"), ("und", "x" * 5000), ("en", "new york city hall " * 40), (None, "日本 語 " * 9)]


def plain_collocations(rows, least: int, top: int) -> set:
    found, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                found[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = set()
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                 if a >= counts[q[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result |= {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])}
    return result


@pytest.mark.parametrize("most_words", [1000, 2])
def test_collocations_equal_plain_counts(spark, most_words):
    rows = invented_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    found = collocations.collocations(docs, least=12, top=30, most_words=most_words)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 12, 30)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_give_back_every_phrase():
    pick = np.random.default_rng(2)
    for size in (2, 3, 4, 5):
        packing = collocations.Packing(size, 9)
        ids = pick.integers(1, 400, 5000).astype("i4")
        at = np.arange(len(ids) - size)
        lanes, counts = collocations.merge(packing.pack(ids, at), np.full(len(at), 200))
        again, numbers = collocations.read_filter(collocations.write_filter(lanes, counts, 18, 18), 0, 18, 18, len(lanes))
        assert (numbers == counts).all() and all((a == b).all() for a, b in zip(again, lanes))
        expected = Counter(tuple(ids[i:i + size].tolist()) for i in at)
        assert dict(zip(map(tuple, packing.unpack(again).tolist()), (numbers // 200).tolist())) == expected


def test_spelling_groups_equal_all_pairs(spark):
    pick = random.Random(4)
    words = {"".join(pick.choices("abé", k=pick.randint(5, 8))) for _ in range(400)}
    words |= {"x" * 3000, "x" * 2999, "level", "lever", "revel"}
    counts = {w: pick.randint(3, 60) for w in sorted(words)}

    def shorter(word):
        return {word[:i] + word[i + 1:] for i in range(len(word))}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return abs(len(a) - len(b)) == 1 and min(a, b, key=len) in shorter(max(a, b, key=len))

    expected = {}
    for w, n in counts.items():
        others = [o for o in counts if abs(len(o) - len(w)) < 2 and near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form = best if best and counts[best] >= 2 * n else None
        expected[w] = form, n, len(others), counts[form] if form else None
    found = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == expected
    for w, r in found.items():
        while expected[w][0]:
            w = expected[w][0]
        assert r.root == w


def test_word_counts(spark):
    docs = spark.createDataFrame([("Été ÉTÉ d'été",), (None,), ("",), ("日本 Ab-aB",)], "text string")
    expected = {("Été", 1), ("ÉtÉ", 1), ("d", 1), ("été", 1), ("ab", 2)}
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == expected


def test_toxic_texts_are_found_in_disguise(spark):
    # Made-up texts; the mild insults stand for toxic language.
    pick = random.Random(6)
    plain = "the cat sat on this mat and it did not see a dog or idea there today with some of his old toys in the radio".split()
    prose = lambda: pick.choices(plain, k=40)
    texts = [" ".join(prose()) for _ in range(300)] + [" ".join([*prose(), pick.choice(["idiot", "moron"]), *prose()]) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "y"), (1000, "", "z")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    score = model.scorer()
    for word in ("idiot", "1d10t", "i d i o t", "m.o.r.o.n", "idiooooot", "MORON!!"):
        assert score(" ".join([*prose(), word, *prose()])) >= 0.7, word
    for text in (" ".join(prose()), "", None, "x" * 100_000):
        assert score(text) < 0.3
    scored = toxicity.score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "score", "predicted"] and scored.count() == 402
    assert toxicity.learn_toxicity(docs, labels.filter("toxic = 0")) is None
    restored = toxicity.restore_texts(docs.limit(3), model.costs)
    assert restored.columns == ["doc_id", "score", "restored_text"]
