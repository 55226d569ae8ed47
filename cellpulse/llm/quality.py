"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0).  How far each rule can be trusted is estimated from how the rules
agree over all documents, by expectation-maximisation: a rule has its own
probabilities of each vote for good and for bad documents.  A document is kept
if the posterior probability that it is good is at least one half.

Documents are counted by vote pattern first.  There are at most 3 to the power
of the number of rules patterns, so the fit reads a small table however many
documents there are, and the posterior is a sum of one learned weight per vote.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.text import SPACE_CHARS, let, stored, words

WINDOW = 8
SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_distinct_words", "n_marks", "n_stutters"]


def repeated_words(found: Column) -> Column:
    """Number of words inside ``WINDOW``-word windows that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def repeats(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == after, F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["at"]))

    def search(hashes: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        slow = let(let(F.sort_array(marked), repeats), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(slow)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    word_hashes = F.transform(found, lambda w: F.xxhash64(w))
    return F.when(F.size(found) <= WINDOW, F.lit(0)).otherwise(let(let(word_hashes, windows), search))


def signals(documents: DataFrame) -> DataFrame:
    """Add the columns ``SIGNALS`` (all long) that the rules look at.

    Null, empty and blank texts have 0 everywhere.  Same-named input columns
    are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = documents.drop(*SIGNALS).withColumn("__words", words(F.col("text")))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(SPACE_CHARS)) != "")
    found = F.col("__words")
    measured = {
        "n_words": F.size(found),
        "word_chars": F.length(F.array_join(found, "")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(found),
        "n_upper": F.length(F.regexp_replace(text, r"[^A-Z]+", "")),
        "n_distinct_words": F.size(F.array_distinct(found)),
        "n_marks": F.length(F.regexp_replace(text, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", "")),
        "n_stutters": F.size(F.filter(found, lambda word, i: F.coalesce(word == F.get(found, i - 1), F.lit(False)))),
    }
    return with_words.withColumns({name: value.cast("long") for name, value in measured.items()}).drop("__words")


def too_plain() -> Column:
    """Fewer than 20 words, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 no opinion."""

    def rule(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    symbols, upper = share("n_symbols", "n_words"), share("n_upper", "word_chars")
    distinct, repeats = share("n_distinct_words", "n_words"), share("n_repeat_words", "n_words")
    length, marks = share("word_chars", "n_words"), share("n_marks", "word_chars")
    stutters = share("n_stutters", "n_words")
    return {
        "symbols": rule(symbols, symbols < 0.05, symbols > 0.3),
        "capitals": rule(upper, upper < 0.15, upper > 0.4),
        "variety": rule(distinct, distinct > 0.4, distinct < 0.15),
        "repeats": rule(repeats, repeats < 0.02, repeats > 0.25),
        "word_length": rule(length, length.between(3, 8), (length < 2.5) | (length > 12)),
        "marks": rule(marks, marks < 0.06, marks > 0.1),
        "stutters": rule(stutters, stutters < 0.05, stutters > 0.2),
        "lines": rule(F.col("n_dup_lines"), F.lit(False), F.col("n_dup_lines") > 3),
    }


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of a good document: ``prior`` plus one weight for each rule's vote."""

    prior: float
    weights: dict[str, dict[int, float]]

    def log_odds(self) -> Column:
        total = F.lit(self.prior)
        for name, vote in votes().items():
            weight = self.weights[name]
            total = total + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        return total


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], names: list[str], rounds: int = 50) -> RuleModel:
    """Expectation-maximisation over (votes, number of documents).

    Starts from a document being good unless rules object, since a text is
    usually spoilt in one way only and most rules have nothing against it.
    Half a document is added to every count, so unanimous rules and tiny
    tables keep finite weights.
    """
    good = [0.95 * 0.25 ** pattern.count(-1) for pattern, _ in patterns]
    prior, weights = 0.0, {name: {1: 0.0, 0: 0.0, -1: 0.0} for name in names}
    for _ in range(rounds):
        n_good = sum(p * n for p, (_, n) in zip(good, patterns))
        n_bad = sum((1 - p) * n for p, (_, n) in zip(good, patterns))
        prior = math.log((n_good + 0.5) / (n_bad + 0.5))
        for k, name in enumerate(names):
            for vote in (1, 0, -1):
                here = [(p, n) for p, (pattern, n) in zip(good, patterns) if pattern[k] == vote]
                if_good = (sum(p * n for p, n in here) + 0.5) / (n_good + 1.5)
                if_bad = (sum((1 - p) * n for p, n in here) + 0.5) / (n_bad + 1.5)
                weights[name][vote] = math.log(if_good / if_bad)
        odds = [prior + sum(weights[name][v] for name, v in zip(names, pattern)) for pattern, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    return RuleModel(prior, weights)


def fit(measured: DataFrame) -> RuleModel:
    """The model learned from a table with ``SIGNALS``."""
    rules = votes()
    counted = measured.groupBy(*[vote.alias(name) for name, vote in rules.items()]).count().collect()
    patterns = sorted((tuple(r[name] for name in rules), r["count"]) for r in counted)
    return fit_rules(patterns, list(rules))


def judge(measured: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to a table with ``SIGNALS``."""
    quality = 1 / (1 + F.exp(-model.log_odds()))
    return measured.withColumns({"base_failed": too_plain(), "quality": quality}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )


def document_quality(documents: DataFrame) -> DataFrame:
    """Signals, posterior quality and verdict of every document."""
    measured = stored(signals(documents.select("doc_id", "text")).drop("text"), "quality_signals")
    return judge(measured, fit(measured)).select("doc_id", *SIGNALS[:5], "base_failed", "kept", "quality", *SIGNALS[5:])


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, in their own columns.

    Rows with the same id are judged by their own texts.
    """
    measured = stored(signals(documents.select(F.struct(*documents.columns).alias("row"), "text")).drop("text"), "quality_signals")
    return judge(measured, fit(measured)).where("kept").select("row.*")
