"""Document quality by weak supervision: rules vote or abstain, no single rule decides.

Every rule looks at one measure of the text and votes that the document is fit
to train on (1) or is not (-1), or abstains (0).  Expectation-maximisation over
the votes of all documents estimates, without labels, how far each
rule's votes can be trusted; the posterior probability of a fit document then weighs the votes.
A single vote against never outweighs the votes of all other rules for a document, and a rule that
abstains says nothing.

Everything that touches documents is a Spark expression.  Only the counts of
distinct vote patterns reach the driver: at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlift.llm.tables import read_documents
from churnlift.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Different words are counted in stretches of so many words, since long texts repeat more of theirs.
STRETCH = 500
#: Scripts written without spaces, where the length of a run says nothing.
UNSPACED = r"[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"

#: Name, measure (an expression over the measures below), highest value of a fit
#: document, lowest value of an unfit one; between the two the rule abstains.
#: Every kind of fault shows in two measures or more, so that rules can confirm
#: each other.
RULES = (
    ("symbols", "n_symbols / n_words", 0.05, 0.2),
    ("other_characters", "n_others / word_chars", 0.05, 0.12),
    ("marks", "n_marks / n_words", 0.2, 0.5),
    ("capitals", "n_capitals / word_chars", 0.15, 0.4),
    ("repeated_words", "n_repeat_words / n_words", 0.02, 0.2),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, 0.4),
    ("vocabulary", "1 - n_distinct / n_words", 0.75, 0.9),
    ("word_length", "n_spaced / n_words", 10.0, 14.0),
)


def text_measures(docs: DataFrame, prefix: str = "") -> DataFrame:
    """All columns of ``docs`` and counts over its ``text``, named with ``prefix``.

    Words are runs without ASCII white space.  A word is repeated if it lies in
    a window of eight words that occurs twice or more in the text.  A null text
    has no words, and all counts are 0.
    """
    at = {k: f"`{prefix}{k}`" for k in (
        "words", "hashes", "windows", "sorted", "places", "lines", "n_words", "word_chars",
        "n_symbols", "n_others", "n_marks", "n_capitals", "n_lines", "n_dup_lines", "n_distinct", "n_spaced",
        "n_repeat_words")}
    name = lambda k: f"{prefix}{k}"
    size = at["n_words"]

    step = docs.withColumn(name("words"), F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACES), ""))
    step = step.withColumns({
        name("n_words"): F.size(F.expr(at["words"])).cast("long"),
        name("word_chars"): F.char_length(F.array_join(F.expr(at["words"]), "")).cast("long"),
        name("n_symbols"): F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]")).cast("long"),
        # Neither letters, with the vowel signs of many scripts, nor white space.
        name("n_others"): F.regexp_count(
            F.coalesce("text", F.lit("")), F.lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")).cast("long"),
        name("n_marks"): F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[!?]")).cast("long"),
        name("n_capitals"): F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[A-Z]")).cast("long"),
        name("lines"): F.expr(
            r"filter(split(coalesce(text, ''), '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"),
        name("hashes"): F.expr(f"transform({at['words']}, x -> xxhash64(x))"),
    })
    step = step.withColumns({
        name("n_lines"): F.size(F.expr(at["lines"])).cast("long"),
        name("n_dup_lines"): F.expr(f"cast(size({at['lines']}) - size(array_distinct({at['lines']})) as long)"),
        name("n_distinct"): F.expr(
            f"aggregate(sequence(0, cast({size} as int), {STRETCH}), 0L, (a, i) -> "
            f"a + size(array_distinct(slice({at['hashes']}, i + 1, {STRETCH}))))"),
        name("n_spaced"): F.expr(at["word_chars"]) - F.regexp_count(F.coalesce("text", F.lit("")), F.lit(UNSPACED)),
    }).drop(name("words"), name("lines"))
    # Hashes of 2, 4 and then 8 words, each from two of the step before.
    for reach in (1, 2, 4):
        step = step.withColumn(name("hashes"), F.expr(
            f"zip_with({at['hashes']}, slice({at['hashes']}, {reach + 1}, cast({size} as int)), "
            "(x, y) -> xxhash64(x, y))"))
    step = step.withColumn(name("windows"), F.expr(
        f"slice({at['hashes']}, 1, cast(greatest({size} - {WINDOW - 1}, 0) as int))")).drop(name("hashes"))
    # Most texts repeat nothing; only the others are sorted.
    step = step.withColumn(name("sorted"), F.expr(
        f"case when size(array_distinct({at['windows']})) < size({at['windows']}) then "
        f"array_sort(transform({at['windows']}, (x, i) -> struct(x as h, i as i))) end")).drop(name("windows"))
    step = step.withColumn(name("places"), F.expr(
        f"array_sort(transform(filter({at['sorted']}, (x, i) -> "
        f"x.h <=> get({at['sorted']}, i - 1).h or x.h <=> get({at['sorted']}, i + 1).h), x -> x.i))"
    )).drop(name("sorted"))
    # A place covers the words up to the next place, eight at most.
    return step.withColumn(name("n_repeat_words"), F.expr(
        f"coalesce(aggregate(transform({at['places']}, (p, i) -> "
        f"least({WINDOW}, coalesce(get({at['places']}, i + 1) - p, {WINDOW}))), 0L, (a, x) -> a + x), 0L)"
    )).drop(name("places"))


def fails_base(prefix: str = "") -> Column:
    """Too few words, or too many of them in repeated windows."""
    words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < MIN_WORDS) | (repeated * 100 > words * MAX_REPEATED_PERCENT)


def votes(prefix: str = "") -> dict[str, Column]:
    """One column per rule: 1, -1 or 0.  A measure that does not exist (no words) abstains."""
    made = {}
    for name, measure, fit, unfit in RULES:
        for part in ("n_symbols", "n_others", "n_marks", "n_capitals", "word_chars", "n_repeat_words", "n_dup_lines",
                     "n_lines", "n_distinct", "n_spaced", "n_words"):
            measure = measure.replace(part, f"`{prefix}{part}`")
        # try_divide: a text without words has no share of anything.
        left, _, right = measure.rpartition(" / ")
        offset, _, left = left.rpartition("1 - ")
        value = f"try_divide({left}, {right})"
        value = f"1 - {value}" if "1 - " in measure else value
        made[name] = F.expr(f"case when {value} <= {fit} then 1 when {value} >= {unfit} then -1 else 0 end")
    return made


@dataclass(frozen=True)
class VoteModel:
    """Logarithm of the odds of a fit document before any vote, and what each rule's votes for and against add."""

    prior: float
    weights: dict[str, dict[int, float]]

    def log_odds(self, vote: dict[str, int]) -> float:
        return self.prior + sum(self.weights[k][v] for k, v in vote.items() if v)

    def probability(self, vote: dict[str, Column]) -> Column:
        """Posterior probability that a document is fit, as a Spark expression."""
        total = F.lit(self.prior)
        for name, column in vote.items():
            total = total + (F.when(column == 1, self.weights[name][1]).when(column == -1, self.weights[name][-1])
                             .otherwise(0.0))
        return 1 / (1 + F.exp(-total))


#: Where expectation-maximisation starts: how likely each vote is for fit and for
#: unfit documents.  A fit document is rarely voted against, while an unfit one
#: passes most rules, since each looks for one kind of fault.
START = {1: (0.9, 0.5), 0: (0.08, 0.2), -1: (0.02, 0.3)}
#: A vote against weighs at most this share of what all other rules and the prior say for a document.
MOST_AGAINST = 0.9


def weigh(prior: float, likelihood: dict[str, dict[int, tuple[float, float]]]) -> VoteModel:
    """Weights from the share of fit documents and how likely each vote is for fit and unfit ones.

    A vote for a document never counts against it, nor the other way round, and documents without
    a vote against are fit.
    """
    before = max(math.log(prior / (1 - prior)), 0.1)
    odds = {k: {v: math.log(votes[v][0] / votes[v][1]) for v in (1, -1)} for k, votes in likelihood.items()}
    good = {k: max(o[1], 0.0) for k, o in odds.items()}
    whole = before + sum(good.values())
    return VoteModel(before, {
        k: {1: good[k], -1: min(max(o[-1], -MOST_AGAINST * (whole - good[k])), 0.0)} for k, o in odds.items()})


def fit_votes(patterns: list[tuple[dict[str, int], int]], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over counted vote patterns.

    The start values weigh as much as ten documents, so that few or no documents
    leave the model near them.
    """
    names = [r[0] for r in RULES]
    model = weigh(0.8, {k: START for k in names})
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        seen = {k: {v: [10 * p for p in START[v]] for v in START} for k in names}
        classes = [10.0, 10.0]
        for vote, n in patterns:
            fit = 1 / (1 + math.exp(-model.log_odds(vote)))
            for i, weight in enumerate((n * fit, n * (1 - fit))):
                classes[i] += weight
                for k, v in vote.items():
                    seen[k][v][i] += weight
        model = weigh(classes[0] / sum(classes), {
            k: {v: (seen[k][v][0] / classes[0], seen[k][v][1] / classes[1]) for v in START} for k in names})
    return model


def learn(measured: DataFrame, prefix: str = "") -> VoteModel:
    """Fit the vote model on all rows of a table with measures."""
    names = [r[0] for r in RULES]
    counted = measured.select(*[c.alias(k) for k, c in votes(prefix).items()]).groupBy(*names).count()
    return fit_votes([({k: row[k] for k in names}, row["count"])
                      for row in sorted(counted.collect(), key=lambda r: tuple(r))])


def keep_fit_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base limits and are fit by the weighed votes.

    Needs a ``text`` column; all columns are returned unchanged.  A null or
    empty text has too few words and goes.  Repeated rows are judged alike.
    """
    prefix = "_quality_"
    model = learn(text_measures(docs.select("text"), prefix), prefix)
    # Spark does not move a filter below a row number.  Further down, it would repeat
    # every measure for each of its uses.
    row = f"{prefix}row"
    measured = text_measures(docs, prefix).withColumn(row, F.monotonically_increasing_id())
    fit = ~fails_base(prefix) & (model.probability(votes(prefix)) >= threshold) & (F.col(row) >= 0)
    return measured.filter(fit).select(*[F.col(f"`{c}`") for c in docs.columns])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, base limits and verdict for every document, with its posterior probability."""
    ensure_checkpoint_dir(spark)
    # A few numbers per document: written once, for the fit and for the verdicts.
    measured = text_measures(read_documents(spark, folder)).drop("text").checkpoint()
    probability = learn(measured).probability(votes())
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails_base().alias("base_failed"),
        (~fails_base() & (probability >= 0.5)).alias("kept"), probability.alias("probability"))
