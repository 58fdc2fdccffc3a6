"""Byte-pair encoding with a token automaton compiled from the merge list.

The automaton reads tokens: a path through it spells a tokenization, and only
the tokenization that the merges produce has a path.  It starts as one state
with a loop for every base symbol, and every merge (u, v) adds one gadget:

* the arc v leaves the state that u leads to, because u followed by v no longer
  occurs;
* every state that has an arc u gets an arc uv, which leads to a copy of the
  state that v leads to.

Every token leads to one state, so a state is named by its token and a gadget is
three table entries; whether a state has an arc is read from them (``arc``).
Encoding a word walks arcs from the left, longest token first, and steps back from dead ends;
decoding emits the arcs' labels.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from churnlift.llm.tables import map_text, read_documents

WORD_END = "</w>"
#: Stands for WORD_END inside the tables; no byte is written with it.
END = "\n"
#: Chunks of text and transitions remembered by one Python worker.  Longer chunks hardly come again.
CHUNKS_KEPT, ARCS_KEPT, LONGEST_KEPT = 400_000, 2_000_000, 64
NEVER = 1 << 60

ENCODED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType())])


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class TokenAutomaton:
    """The deterministic automaton of a merge list.

    ``vocabulary`` maps token to id and ``merges`` lists pairs in order.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.label = {i: t for t, i in vocabulary.items()}
        self.token = {self._key(t): i for t, i in vocabulary.items()}
        #: For every beginning of a token, the longest token in it; the next shorter one by token.
        self.longest: dict[str, int] = {}
        self.shorter: dict[int, int | None] = {}
        for key in sorted(self.token, key=len):
            inner = next((self.token[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in self.token), None)
            self.shorter[self.token[key]] = inner
        for key in self.token:
            for n in range(len(key), 0, -1):
                if key[:n] in self.longest:
                    break
                self.longest[key[:n]] = next(
                    (self.token[key[:m]] for m in range(n, 0, -1) if key[:m] in self.token), None)
        self.width = {i: len(key) for key, i in self.token.items()}
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.dead: set[int] = set()
        self.known: dict[tuple[int, int], bool] = {}
        for time, (left, right) in enumerate(merges):
            self._add_gadget(time, vocabulary[left], vocabulary[right], vocabulary[left + right])

    @staticmethod
    def _key(token: str) -> str:
        return token[:-len(WORD_END)] + END if token.endswith(WORD_END) else token

    def _add_gadget(self, time: int, left: int, right: int, merged: int) -> None:
        if merged in self.born:
            raise ValueError(f"two merges make the token {self.label[merged]!r}")
        if {left, right} & self.dead or not self.arc(left, right, time):
            self.dead.add(merged)  # no word ever gets this token
        self.born[merged], self.parts[merged] = time, (left, right)
        self.cut[left, right] = time

    def arc(self, state: int, token: int, time: int = NEVER) -> bool:
        """Whether the state that ``state`` leads to has the arc ``token`` before merge ``time``."""
        while True:
            if self.cut.get((state, token), NEVER) < time:
                return False
            state_born, token_born = self.born.get(state, -1), self.born.get(token, -1)
            if token_born < 0 and state_born < 0:
                return True
            if token_born >= state_born:  # added wherever its left part had an arc
                token, time = self.parts[token][0], token_born + 1
            else:  # the state began as a copy of the right part's
                state, time = self.parts[state][1], state_born

    def _step(self, state: int, token: int) -> bool:
        known = self.known.get((state, token))
        if known is None:
            if len(self.known) >= ARCS_KEPT:
                self.known.clear()
            known = self.known[state, token] = self.arc(state, token)
        return known

    def _first(self, symbols: str, at: int) -> int | None:
        """The longest token that stands at a place."""
        longest, width = self.longest.get, 4
        found = longest(symbols[at:at + 3])
        if found is None:
            found = longest(symbols[at:at + 2])
            return longest(symbols[at:at + 1]) if found is None else found
        size = len(symbols) - at
        while width <= size and (more := longest(symbols[at:at + width])) is not None:
            found, width = more, width + 1
        return found

    def encode(self, symbols: str) -> list[int]:
        """Token ids of one word, given in byte letters with END behind the last."""
        size, path, at, blocked, last = len(symbols), [], 0, set(), None
        shorter, widths, known, step = self.shorter, self.width, self.known, self._step
        token = self._first(symbols, 0)
        while True:
            while token is not None:
                if at + widths[token] not in blocked and token not in self.dead:
                    if last is None or (known[last, token] if (last, token) in known else step(last, token)):
                        break
                token = shorter[token]
            if token is not None:
                path.append(token)
                at += widths[token]
                if at == size:
                    return path
                last, token = token, self._first(symbols, at)
            elif path:
                # All paths to a place end in the same token, so a dead end stays one.
                blocked.add(at)
                token = path.pop()
                at -= widths[token]
                last, token = path[-1] if path else None, shorter[token]
            else:
                raise ValueError(f"the vocabulary cannot spell {symbols!r}")


class Encoder:
    """Whole texts to token ids and back, for a lower-casing word-level BPE file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.label = self.automaton.label | {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.find_words = regex.compile(pattern, regex.V0).findall
        self.normalizer = Tokenizer.from_str(definition).normalizer
        # Composed Latin letters need no Unicode normalization; str.split() also
        # splits at four control characters that the pattern takes as symbols.
        self.unusual = regex.compile("[^\x00-\x1b\x20-ɏ]").search
        self.letters = byte_letters()
        self.chunks: dict[str, tuple[bytes, str]] = {}
        self.short_word = functools.lru_cache(CHUNKS_KEPT // 2)(self._word)

    def _word(self, word: str) -> list[int]:
        return self.automaton.encode(word.encode().decode("latin-1").translate(self.letters) + END)

    def _chunk(self, chunk: str) -> tuple[bytes, str]:
        """Ids and labels of a stretch without white space, remembered for the next time."""
        ids = []
        for word in self.find_words(chunk):
            ids += self.short_word(word) if len(word) <= LONGEST_KEPT else self._word(word)
        made = array("I", ids).tobytes(), " ".join([self.label[i] for i in ids])
        if len(chunk) <= LONGEST_KEPT:
            if len(self.chunks) >= CHUNKS_KEPT:
                self.chunks.clear()
            self.chunks[chunk] = made
        return made

    def pieces(self, text: str | None) -> list[tuple[bytes, str]]:
        """Ids (little-endian, four bytes each) and labels of every word."""
        found, seen = [], self.chunks.get
        for i, part in enumerate(self.split_special.split(text or "")):
            if i % 2:
                found.append((array("I", [self.special[part]]).tobytes(), part))
            elif part:
                if self.unusual(part):
                    chunks = self.find_words(self.normalizer.normalize_str(part))
                else:
                    chunks = part.lower().split()
                found += [seen(c) or self._chunk(c) for c in chunks]
        return found

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join([p[0] for p in self.pieces(text)]), "<u4")

    def decode(self, ids) -> str:
        """The labels of the arcs taken, separated by spaces."""
        return " ".join([self.label[int(i)] for i in ids])


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker; its tables outlive a task."""
    return Encoder(definition)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file, read once and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None,
                     column: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` and an array with the token ids of the whole text.

    A null or empty text has no tokens.  A column of that name is replaced.
    ``tokenizer`` is the path of a tokenizer file.
    """
    definition = read_tokenizer(tokenizer)

    def build():
        coder = encoder(definition)
        return lambda text: (coder.encode(text).astype("i4"),)

    return map_text(docs, build, T.StructType([T.StructField(column, T.ArrayType(T.IntegerType()))]),
                    keep=docs.columns)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document: token count, digest of the ids, digest of the decoded text."""
    definition = read_tokenizer()

    def build():
        coder = encoder(definition)

        def digest(text):
            pieces = coder.pieces(text)
            ids = b"".join([p[0] for p in pieces])
            decoded = " ".join([p[1] for p in pieces])
            return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(decoded.encode()).hexdigest())

        return digest

    return map_text(read_documents(spark, folder), build, ENCODED)
