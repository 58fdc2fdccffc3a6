"""Secrets in texts: fixed patterns, and formats learned from labelled credentials.

The formats are learned by grammar inference.  The examples of a kind form a
prefix tree; states whose continuations do not differ significantly are merged,
which leaves a small probabilistic automaton.  A candidate is any run of credential
characters that is as long as the shortest labelled value.  It is a secret if an
automaton of credentials gives it a much higher likelihood than the automata of
ordinary words and numbers and plain text do.

Long runs without a label may be credentials themselves, in some sources most of them.
So those that look like labelled credentials and unlike plain text are no examples of
ordinary runs.  Plain text is learned from runs too short for a credential.

In source code, names often stand where a pattern expects a credential (``token = self.get_token``).
So labelled values that plain text explains better than random characters teach no format.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlift.llm.tables import map_text, read_documents

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_HEX = 8, 32
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
DIGIT = re.compile("[0-9]")
KEY_PART, REST_OF_KEY = re.compile("[A-Za-z0-9_]"), re.compile("[A-Za-z0-9_]*")
SHORT_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{2,7}(?![A-Za-z0-9+/_.=-])")

#: Documents that ordinary runs are taken from, examples per kind, and characters used of each.
SAMPLE_DOCUMENTS, EXAMPLES, EXAMPLE_CHARS = 20_000, 500, 64
#: Hashes are taken modulo this number, so that a bounded sample of very many documents is not empty.
SHARES = 10 ** 15
#: Natural logarithm of how much likelier a secret must be as a credential than as an ordinary run.
MARGIN = 6.0
#: How far below the worst labelled credential, per character, an unlabelled one may fit its format.
FIT_SLACK = 0.2
#: Probability kept for characters that a state has not seen, shared by 67 characters.
UNSEEN = 0.01 / 67
#: Characters that mostly stand together in plain text, how often the next one is of the
#: same group, and how many observed characters this guess weighs as much as.
GROUPS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "+/_.=-")
SAME_GROUP, GUESS_WEIGHT = 0.9, 20
#: Verdicts on runs that a task remembers, since words come again and again.
REMEMBERED = 200_000

REPORT = T.StructType([
    T.StructField("n_assign", T.LongType()), T.StructField("n_access", T.LongType()),
    T.StructField("n_hex", T.LongType()), T.StructField("base_sha256", T.StringType()),
    T.StructField("spans", T.StringType()), T.StructField("n_format", T.LongType())])


class FormatAutomaton:
    """A probabilistic automaton inferred from strings by merging compatible prefix-tree states."""

    def __init__(self, examples: list[str], significance: float = 0.05):
        self.visits, self.ends, self.arcs = [0], [0], [{}]
        self.bound = math.sqrt(0.5 * math.log(2 / significance))
        for text in examples:
            self._add(text[:EXAMPLE_CHARS])
        self._merge_states()

    def _add(self, text: str) -> None:
        state = 0
        self.visits[0] += 1
        for letter in text:
            if letter not in self.arcs[state]:
                self.arcs[state][letter] = len(self.arcs)
                self.visits.append(0)
                self.ends.append(0)
                self.arcs.append({})
            state = self.arcs[state][letter]
            self.visits[state] += 1
        self.ends[state] += 1

    def _differ(self, a: int, of_a: int, b: int, of_b: int) -> bool:
        """Hoeffding's bound on two observed shares."""
        return abs(a / of_a - b / of_b) > self.bound * (of_a ** -0.5 + of_b ** -0.5)

    def _compatible(self, a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for letter in self.arcs[a].keys() | self.arcs[b].keys():
                x, y = self.arcs[a].get(letter), self.arcs[b].get(letter)
                if self._differ(self.taken[a].get(letter, 0), n, self.taken[b].get(letter, 0), m):
                    return False
                if x is not None and y is not None and x != y:
                    waiting.append((x, y))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add a tree state and all below it to another state."""
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for letter, target in self.arcs[state].items():
                count = self.taken[state][letter]
                if letter in self.arcs[into]:
                    self.taken[into][letter] += count
                    waiting.append((self.arcs[into][letter], target))
                else:
                    self.arcs[into][letter], self.taken[into][letter] = target, count

    def _merge_states(self) -> None:
        self.taken = [{c: self.visits[t] for c, t in arcs.items()} for arcs in self.arcs]
        settled = [0]
        while True:
            border = [(s, c, t) for s in settled for c, t in sorted(self.arcs[s].items()) if t not in settled]
            if not border:
                break
            source, letter, state = max(border, key=lambda x: self.visits[x[2]])
            for old in settled:
                if self._compatible(old, state):
                    self.arcs[source][letter] = old
                    self._fold(old, state)
                    break
            else:
                settled.append(state)
        number = {s: i for i, s in enumerate(settled)}
        #: By state: logarithm of the probability to end, and of every arc with its target.
        self.table = [(
            math.log(max(self.ends[s] / max(self.visits[s], 1), UNSEEN)),
            {c: (math.log(n / self.visits[s]), number[self.arcs[s][c]]) for c, n in self.taken[s].items()})
            for s in settled]
        del self.visits, self.ends, self.arcs, self.taken  # tasks need the table only

    def log_likelihood(self, text: str) -> float:
        state, total, missing = 0, 0.0, (math.log(UNSEEN), None)
        for letter in text:
            step, target = self.table[state][1].get(letter, missing)
            total += step
            state = state if target is None else target
        return total + self.table[state][0]


class PlainText:
    """Likelihood of a run as plain text, where a character depends on the one before it."""

    def __init__(self, examples: list[str]):
        pairs = Counter(p for text in examples for p in zip(" " + text, text))
        seen = Counter()
        for (before, _), n in pairs.items():
            seen[before] += n
        group = {c: g for g in GROUPS for c in g}
        self.table = {}
        for before in [" ", *group]:
            for letter, own in group.items():
                if before == " ":
                    guess = 1 / len(GROUPS)
                else:
                    guess = SAME_GROUP if before in own else (1 - SAME_GROUP) / (len(GROUPS) - 1)
                self.table[before, letter] = math.log(
                    (pairs[before, letter] + GUESS_WEIGHT * guess / len(own)) / (seen[before] + GUESS_WEIGHT))

    def log_likelihood(self, text: str) -> float:
        return sum(map(self.table.__getitem__, zip(" " + text, text)))

    def explains(self, text: str) -> bool:
        """Whether the run is likelier as plain text than as random characters of the groups it has."""
        letters = sum(len(g) for g in GROUPS if not set(g).isdisjoint(text))
        return self.log_likelihood(text) > -len(text) * math.log(letters)


@dataclass(frozen=True)
class Formats:
    """Automata of credentials by kind, and models of what is no credential."""

    credentials: dict[str, FormatAutomaton]
    ordinary: list[FormatAutomaton | PlainText]
    verdicts: dict[str, bool] = field(default_factory=dict, compare=False)

    def is_secret(self, run: str) -> bool:
        if not self.credentials:
            return False
        verdict = self.verdicts.get(run)
        if verdict is None:
            likelihood = max(a.log_likelihood(run) for a in self.credentials.values())
            verdict = all(likelihood - a.log_likelihood(run) >= MARGIN for a in self.ordinary)
            if len(run) <= EXAMPLE_CHARS:
                if len(self.verdicts) >= REMEMBERED:
                    self.verdicts.clear()
                self.verdicts[run] = verdict
        return verdict


def least_fit(examples: list[str]) -> float:
    """Likelihood per character that a new credential of the examples' kind hardly falls below.

    Each half of the examples is judged by the automaton of the other half.
    """
    halves = examples[::2], examples[1::2]
    automata = [FormatAutomaton(half) for half in halves]
    return min(automaton.log_likelihood(v) / len(v)
               for automaton, new in zip(automata, halves[::-1]) for v in new) - FIT_SLACK


def infer_formats(examples: list[tuple[str, str]]) -> Formats:
    """Automata from (kind, value) pairs.

    The kind ``short`` holds runs too short for a credential.  ``word`` and ``ordinary`` hold
    longer ones without a label, credentials among them: those without a digit, and those with
    one, which would be lost among the words.  Kinds with under five examples are left out;
    without credentials nothing is found by format.
    """
    values = defaultdict(list)
    for kind, value in examples:
        values[kind].append(value)
    plain = PlainText(values.pop("short", []))
    unlabelled = [values.pop(kind, []) for kind in ("word", "ordinary")]
    values = {k: [v for v in found if not plain.explains(v)] for k, found in values.items()}
    made = {k: FormatAutomaton(sorted(v)) for k, v in sorted(values.items()) if len(v) >= 5}
    least = {k: least_fit(sorted(values[k])) for k in made}

    def like_credential(run: str) -> bool:
        needed = plain.log_likelihood(run)
        return any(a.log_likelihood(run) >= max(needed, least[k] * len(run)) for k, a in made.items())

    ordinary = [sorted(v for v in runs if not like_credential(v)) for runs in unlabelled]
    return Formats(made, [plain, *[FormatAutomaton(runs) for runs in ordinary if len(runs) >= 5]])


def base_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Pattern matches as (start, kind, end, start of the value), in no order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text)
                  if m.end() - m.start(1) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    return found


def candidate_runs(text: str) -> list[tuple[int, int]]:
    """Places of all runs that may be credentials, without the full stop of a sentence."""
    places = [(m.start(), m.start() + len(m[0].rstrip("."))) for m in RUN.finditer(text)]
    return [(start, end) for start, end in places if end - start >= MIN_VALUE]


def find_secrets(text: str | None, formats: Formats) -> list[tuple[int, int, int, int]]:
    """All secrets of a text as (start, kind, end, start of the value), by start and kind.

    A run that holds or touches a pattern match is not reported again by format.
    """
    text = text or ""
    found, formatted = base_spans(text), []
    for start, end in candidate_runs(text):
        if end - start >= MIN_HEX:
            found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text, start, end)]
        if formats.is_secret(text[start:end]):
            formatted.append((start, end))
    known = [(s, e) for s, _, e, _ in found]
    found += [(s, 3, e, s) for s, e in formatted if not any(s < b and a < e for a, b in known)]
    return sorted(found)


def labelled_runs(docs: DataFrame, limit: int = SAMPLE_DOCUMENTS) -> list[tuple[str, str]]:
    """Examples for ``infer_formats``: credentials that the patterns label in any document, and other runs.

    The other runs come from about ``limit`` documents, chosen by a hash of the text, and count as
    ordinary until ``infer_formats`` looks at them.
    At most ``EXAMPLES`` different values per kind reach the driver.
    """
    texts, total = docs.select("text"), docs.count()
    chosen = texts if total <= limit else texts.filter(
        F.pmod(F.xxhash64("text"), F.lit(SHARES)) < SHARES * limit // total)

    def label():
        def runs(text):
            text = text or ""
            return ([{"kind": KINDS[k], "value": text[v:e][:EXAMPLE_CHARS]}
                     for _, k, e, v in find_secrets(text, Formats({}, []))],)
        return runs

    def leave():
        def runs(text):
            text = text or ""
            taken = [(s, e) for s, _, e, _ in find_secrets(text, Formats({}, []))]
            values = [("ordinary" if DIGIT.search(text, s, e) else "word", text[s:min(e, s + EXAMPLE_CHARS)])
                      for s, e in candidate_runs(text) if not any(s < b and a < e for a, b in taken)]
            values += [("short", run) for run in set(SHORT_RUN.findall(text))]
            return ([{"kind": k, "value": v} for k, v in values],)
        return runs

    kind = T.StructType([T.StructField("kind", T.StringType()), T.StructField("value", T.StringType())])
    found = T.StructType([T.StructField("runs", T.ArrayType(kind))])
    # Kept for the choice by kind, so that the texts are searched once.
    examples = (map_text(texts, label, found).unionByName(map_text(chosen, leave, found))
                .select(F.inline("runs")).distinct().persist())
    try:
        parts = [examples.filter(F.col("kind") == name).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES)
                 for name in ("assign", "access", "hex", "word", "ordinary", "short")]
        return [(r.kind, r.value) for r in reduce(DataFrame.unionByName, parts).collect()]
    finally:
        examples.unpersist()


def mask_text(text: str, formats: Formats) -> str:
    """The text with every secret value replaced by ``[secret]``.

    Letters, digits and underscores that touch a value belong to it, since a pattern may
    match the middle of a key only.
    """
    parts, at = [], 0
    for start, end in sorted((value, end) for _, _, end, value in find_secrets(text, formats)):
        if start >= at:
            while start > at and KEY_PART.match(text, start - 1):
                start -= 1
            parts += [text[at:start], "[secret]"]
        if end > at:
            at = REST_OF_KEY.match(text, end).end()
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, formats: Formats | None = None) -> DataFrame:
    """``docs`` with every secret value in ``text`` masked; all other columns stay.

    Overlapping secrets become one mark.  A null text stays null.
    """
    formats = infer_formats(labelled_runs(docs)) if formats is None else formats

    def build():
        return lambda text: (None if text is None else mask_text(text, formats),)

    return map_text(docs, build, T.StructType([T.StructField("text", T.StringType())]), keep=docs.columns)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and the places of all of them."""
    docs = read_documents(spark, folder)
    formats = infer_formats(labelled_runs(docs))

    def build():
        def report(text):
            spans = find_secrets(text, formats)
            counts = [sum(s[1] == k for s in spans) for k in range(4)]
            places = [(k, f"{KINDS[k]}:{s}:{e}") for s, k, e, _ in spans]
            base = ",".join([p for k, p in places if k < 3])
            return (*counts[:3], hashlib.sha256(base.encode()).hexdigest(),
                    ",".join([p for _, p in places]), counts[3])
        return report

    return map_text(docs, build, REPORT)
