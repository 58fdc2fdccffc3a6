"""Which documents the weighed quality rules keep and reject."""

from __future__ import annotations

import random
import tempfile

import pytest

from churnlift.llm import quality
from churnlift.session import build_session

NAMES = [r[0] for r in quality.RULES]

# Word lists for invented texts.
ENGLISH = ("the river runs past a small town where people work in fields and sell bread on market days while "
           "children walk to school along old stone walls under tall trees that give shade during long summers").split()
HINDI = ("नदी एक छोटे शहर के पास बहती है जहाँ लोग खेतों में काम करते हैं और बाज़ार के दिन रोटी बेचते हैं बच्चे पुरानी "
         "दीवारों के साथ स्कूल जाते हैं").split()
THAI = ("แม่น้ำไหลผ่านเมืองเล็ก ผู้คนทำงานในทุ่งนา ขายขนมปังในวันตลาด เด็กเดินไปโรงเรียน ตามกำแพงหินเก่า "
        "ใต้ต้นไม้สูงที่ให้ร่มเงา ตลอดฤดูร้อนอันยาวนาน").split()


@pytest.fixture(scope="module")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4,
                            checkpoint_dir=tempfile.mkdtemp(prefix="quality-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


def test_plain_prose_stays_in_any_script_and_length(spark):
    pick = random.Random(3)
    vocabulary = ENGLISH + ["".join(pick.choices("aeioulnrst", k=pick.randint(3, 8))) for _ in range(2000)]
    prose = lambda words, n: " ".join(pick.choices(words, k=n)) + "."
    texts = [("plain", prose(vocabulary, pick.randint(40, 300))) for _ in range(300)]
    texts += [("hindi", prose(HINDI, 60)) for _ in range(20)] + [("thai", prose(THAI, 40)) for _ in range(20)]
    texts += [("long", prose(vocabulary, n)) for n in (30_000, 100_000)]
    texts += [("symbols", " ".join(w + pick.choice(["", " ## $$", " && %%"]) for w in pick.choices(vocabulary, k=80)))
              for _ in range(30)]
    texts += [("shouting", " ".join(w.upper() + "!!" for w in pick.choices(vocabulary, k=80))) for _ in range(30)]
    docs = spark.createDataFrame(texts, "kind string, text string").repartition(4)
    kept = {r.kind: r["count"] for r in quality.keep_fit_documents(docs).groupBy("kind").count().collect()}
    assert kept == {"plain": 300, "hindi": 20, "thai": 20, "long": 2}


@pytest.mark.parametrize("unfit", [0, 1, 100, 900, 100_000])
def test_one_vote_never_outweighs_all_others(unfit):
    good = dict.fromkeys(NAMES, 1)
    bad = good | {NAMES[0]: -1, NAMES[1]: -1}
    model = quality.fit_votes([(good, 900), (bad, unfit)])
    assert all(model.log_odds(good | {name: -1}) > 0 for name in NAMES)
    assert model.log_odds(dict.fromkeys(NAMES, 0)) > 0 > model.log_odds(dict.fromkeys(NAMES, -1))
