"""The corpus reports against plain versions of the same rules, and the pipeline from end to end."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tempfile

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from churnlift.llm import bpe, decontamination, licenses, near_duplicates, quality, secrets, sharding, substrings
from churnlift.session import build_session

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="report-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    return session


def invented() -> tuple[list[tuple[int, str | None]], list[tuple[str, str | None]]]:
    """Invented texts and benchmark items; the credentials in them are made up."""
    pick = random.Random(21)
    words = ["".join(pick.choices("aeiorstnlé", k=pick.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    items = [(f"i{i}", prose(12)) for i in range(5)] + [("short", "zyx wvu"), ("none", None), ("empty", " ")]
    shared = prose(60)
    texts = [prose(pick.randint(25, 90)) for _ in range(30)]
    texts += [texts[0], texts[0], f"{prose(30)} {re.sub('[a-z]', lambda m: m[0].upper(), items[0][1])} {prose(30)}", f"{prose(40)} Zyx, wvu {prose(4)}"]
    texts += [f"{prose(25)} {shared} {prose(25)}", f"{prose(5)}\n{shared}"]
    texts += [f"{prose(30)} password: 'abcDEF123456' {prose(5)}", f"{prose(30)} {'0123456789abcdef' * 3} AKIA{'B2' * 8}x {prose(5)}",
              "Api_key=short token = AAAABBBBCCCC.", f"{prose(22)} GNU General Public License, {prose(9)} MIT license",
              "$$ ## " * 40, "same line here\n" * 30, "", "  ", None, "ß é 日本語 " * 9]
    return list(enumerate(texts)), items


@pytest.fixture(scope="module")
def folder(spark):
    target = tempfile.mkdtemp(prefix="report-tables-")
    texts, items = invented()
    spark.createDataFrame([(i, t, None, "s", None) for i, t in texts], DOCS).repartition(3).write.parquet(f"{target}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{target}/benchmark.parquet")
    return target


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def by_id(rows, *columns) -> dict:
    return {r.doc_id: tuple(r[c] for c in columns) for r in rows.collect()}


def test_secret_patterns(spark, folder):
    patterns = [("assign", r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                ("access", "(AKIA[A-Z0-9]+)", 1, 16), ("hex", "([0-9a-f]+)", 1, 32)]
    expected = {}
    for doc, text in invented()[0]:
        found = [(m.start(), i, m.end()) for i, (_, pattern, group, least) in enumerate(patterns)
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts = collections.Counter(i for _, i, _ in found)
        expected[doc] = (counts[0], counts[1], counts[2], sha(",".join(f"{patterns[i][0]}:{s}:{e}" for s, i, e in sorted(found))))
    assert by_id(secrets.secret_report(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_token_digests(spark, folder):
    library, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}
    for doc, text in invented()[0]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected[doc] = (len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
                         sha(library.decode(ids, skip_special_tokens=False)))
    assert by_id(bpe.token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_repeated_passages(spark, folder):
    seen, expected = collections.Counter(), {}
    windows = lambda words: [tuple(words[i:i + 35]) for i in range(len(words) - 34)]
    for _, text in invented()[0]:
        seen.update(windows(split(text)))
    for doc, text in invented()[0]:
        words = split(text)
        gone = {j for i, w in enumerate(windows(words)) if seen[w] > 1 for j in range(i, i + 35)}
        expected[doc] = (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone)))
    assert by_id(substrings.repeated_passage_report(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_contamination(spark, folder):
    texts, items = invented()
    expected = {}
    for doc, text in texts:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            own = plain_words(passage)
            size = min(len(own), 10)
            for at in range(len(own) - size + 1 if own else 0):
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == own[at:at + size]:
                        hit.update(range(i, i + size))
                        found.add(item)
        expected[doc] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert sum(e[-1] for e in expected.values()) == 2
    assert by_id(decontamination.contamination_report(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_fingerprints_and_groups(spark, folder):
    prints = {}
    for doc, text in invented()[0]:
        words = split(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = by_id(near_duplicates.near_duplicate_report(spark, folder), "fingerprint", "component_id")
    assert found == {d: (f"{prints[d]:016x}", group[d]) for d in prints}


def test_license_phrases(spark, folder):
    expected = {}
    for doc, text in invented()[0]:
        words = plain_words(text)
        found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in found]
        expected[doc] = (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))
    assert by_id(licenses.license_report(spark, folder), "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_quality_counts(spark, folder):
    expected = {}
    for doc, text in invented()[0]:
        words = split(text)
        seen = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        expected[doc] = (len(words), len(re.findall("[#*$%&|<>]", text or "")), len(repeated),
                         len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    report = quality.quality_report(spark, folder)
    assert by_id(report, "n_words", "n_symbols", "n_repeat_words", "base_failed") == expected
    assert report.filter("base_failed and kept").count() == 0


def test_shards_hold_even_bytes(spark, folder):
    found = sharding.shard_documents(spark, folder).collect()
    size = {doc: len((text or "").encode()) + 1 for doc, text in invented()[0]}
    assert {r.doc_id: r["size"] for r in found} == size
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_pipeline_keeps_clean_texts_once(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    kept = {d for d in found if d < 32}
    assert len(kept & {0, 30, 31}) == 1 and kept >= set(range(1, 30))
    assert not found.keys() & {32, 33, 40, 41, 42, 43, 44}  # benchmark passages, junk and empty texts
    assert "abcDEF123456" not in found[36].text and "0123456789abcdef" not in found[37].text
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert all(r.token_ids == library.encode(r.text, add_special_tokens=False).ids for r in found.values())


def test_pipeline_on_odd_and_empty_tables(spark):
    odd = [(None, None, None, None, None), (1, None, "en", "s", 3), (1, "word " * 50, "en", "s", 3), (None, "plain words", None, None, None)]
    for rows in ([], odd):
        target = tempfile.mkdtemp(prefix="odd-tables-")
        spark.createDataFrame(rows, DOCS).write.parquet(f"{target}/documents.parquet")
        spark.createDataFrame([], "item_id string, text string").write.parquet(f"{target}/benchmark.parquet")
        result = corpus_pipeline.run(spark, target)
        assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"] and result.count() == 0
