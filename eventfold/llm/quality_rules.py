"""Quality rules as weak supervision: rules vote or abstain, and a posterior decides instead of all-must-pass.

Every rule looks at one measure of a text and votes good (+1), bad (-1) or abstains (0). Expectation-maximisation
over the counts of vote patterns estimates, without labels, how often each rule is right about good and about bad texts.
So a rule that passes nearly every text says little by passing one, while its rare objections count. There are at most
3^rules patterns, whatever the number of documents, so only that small table reaches the driver. A document is kept when
its posterior probability of being good is at least one half and it passes the base conditions.

All measures are built-in expressions inside one scan: no text is shuffled and no Python runs on executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfold.llm.texts import SPACES, read_documents, staged, words

SYMBOLS = "#*$%&|<>"
LOUD = "!ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rule: (measure, good up to, bad from); a measure in between abstains. Each kind of fault that is common shows in two
# rules: without labels, a rule's objections can only be believed where another rule shares them.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.01, 0.05),
    "symbol_runs": ("n_symbol_runs / greatest(n_words, 1)", 0.05, 0.2),
    "loud": ("n_loud / greatest(word_chars, 1)", 0.1, 0.5),
    "repeated_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.1, 0.4),
    "repeated_words": ("n_repeat_words / greatest(n_words, 1)", 0.1, 0.35),
    "long_words": ("word_chars / greatest(n_words, 1)", 8.0, 12.0),
}

# Good texts that may reach a rule's "bad from", at most: a property of the thresholds above.
MOST_WRONG_OBJECTIONS = 0.01


def _count_chars(text: Column, chars: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id and the measures the rules read; a null text counts as empty.

    word_chars: characters in words. n_symbols, n_loud: characters of the two sets above. n_symbol_runs: runs
    of symbols. n_lines: lines that hold a
    word; n_dup_lines: those equal to an earlier line. n_repeat_words: words inside a 3-word window that occurs at
    least twice in the text, the first occurrence included.

    Repeated windows are found by sorting one number per window. It holds the window's hash with its last digits, in
    base n, replaced by the window's position, so equal windows become neighbours and keep their places. In very long
    texts few digits are left, so the windows found are compared again by their whole 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    base = documents.select("doc_id", text.alias("text"), words(text).alias("words"), lines.alias("lines"))
    hashed = base.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        _count_chars(F.col("text"), SYMBOLS).alias("n_symbols"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]+")).cast("long").alias("n_symbol_runs"),
        _count_chars(F.col("text"), LOUD).alias("n_loud"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.greatest(F.size("words") - 2, F.lit(0)).cast("long").alias("n"),
        "words",
        F.expr(
            """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
                 (shiftrightunsigned(xxhash64(w, words[i + 1], words[i + 2]), 2)
                  div (size(words) - 2)) * (size(words) - 2) + i))"""
        ).alias("windows"),
    )
    alike = hashed.withColumn(
        "alike",
        F.expr(
            """sort_array(transform(
                 filter(windows, (v, i) -> v div n = get(windows, i - 1) div n or v div n = get(windows, i + 1) div n),
                 v -> struct(xxhash64(words[int(v % n)], words[int(v % n) + 1], words[int(v % n) + 2]) as h, v % n as place)))"""
        ),
    )
    repeated = alike.withColumn(
        "places",
        F.expr(
            """sort_array(transform(
                 filter(alike, (w, i) -> w.h = get(alike, i - 1).h or w.h = get(alike, i + 1).h), w -> w.place))"""
        ),
    )
    covered = F.expr(
        "aggregate(transform(places, (p, i) -> least(3, coalesce(get(places, i + 1) - p, 3))), 0L, (a, x) -> a + x)"
    )
    return repeated.withColumn("n_repeat_words", covered).drop("n", "words", "windows", "alike", "places")


def rule_votes(measures: DataFrame) -> DataFrame:
    """Add one column per rule, named vote_<rule>: 1 good, -1 bad, 0 abstains. Texts without a word abstain."""
    votes = {}
    for name, (measure, good, bad) in RULES.items():
        value = F.expr(measure)
        vote = F.when(F.col("n_words") == 0, 0).when(value >= bad, -1).when(value <= good, 1).otherwise(0)
        votes[f"vote_{name}"] = vote.cast("int")
    return measures.withColumns(votes)


def fit_accuracies(
    patterns: list[tuple[tuple[int, ...], int]], least: float = 0.5, rounds: int = 50
) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents and, per rule, how often its votes are right about good and about bad documents.

    Expectation-maximisation over vote patterns and their counts. It starts from rules that are right nine times in ten,
    which fixes the meaning of "good". `least` is how often every rule is known to be right about good documents. One right
    and one wrong vote are added to each count, so no rule becomes certain.
    Without any votes the start values are returned.
    """
    good, right = 0.8, [(max(least, 0.9), 0.9)] * (len(patterns[0][0]) if patterns else len(RULES))
    total = sum(n for votes, n in patterns if any(votes))
    for _ in range(rounds if total else 0):
        good_docs, counts = 0.0, [{(c, v): 1.0 for c in "gb" for v in (1, -1)} for _ in right]
        for votes, n in patterns:
            if any(votes):
                p = 1 / (1 + math.exp(-log_odds(votes, good, right)))
                good_docs += n * p
                for count, v in zip(counts, votes, strict=True):
                    if v:
                        count["g", v] += n * p
                        count["b", v] += n * (1 - p)
        good = min(0.99, max(0.5, good_docs / total))
        right = [
            (max(least, c["g", 1] / (c["g", 1] + c["g", -1])), c["b", -1] / (c["b", 1] + c["b", -1])) for c in counts
        ]
    return good, right


def vote_weights(right: tuple[float, float]) -> dict[int, float]:
    """What each vote of a rule adds to the log odds of "good". Approval never counts against a text, nor objection for it."""
    on_good, on_bad = right
    return {1: max(0.0, math.log(on_good / (1 - on_bad))), 0: 0.0, -1: min(0.0, math.log((1 - on_good) / on_bad))}


def log_odds(votes, good: float, right: list[tuple[float, float]]) -> float:
    """Log odds that a document with these votes is good."""
    return math.log(good / (1 - good)) + sum(vote_weights(r)[v] for v, r in zip(votes, right, strict=True))


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: its measures, base_failed, the posterior probability `p_good`, and `kept`.

    base_failed: fewer than 50 words, or over half of the words in repeated windows. Such documents are not kept.
    Rows are judged one by one: repeated rows and null ids each give a row. An empty table gives an empty result.
    """
    voted = staged(rule_votes(text_measures(documents)), "quality-votes")
    names = [f"vote_{r}" for r in RULES]
    counts = voted.groupBy(*names).count().collect()  # at most 3^rules rows
    good, right = fit_accuracies(sorted((tuple(r[:-1]), r[-1]) for r in counts), 1 - MOST_WRONG_OBJECTIONS)
    odds = F.lit(math.log(good / (1 - good)))
    for name, r in zip(names, right, strict=True):
        weights = vote_weights(r)
        odds = odds + F.when(F.col(name) > 0, weights[1]).when(F.col(name) < 0, weights[-1]).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.withColumns({"base_failed": failed, "p_good": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5))


def quality_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and the weakly supervised verdict for every document."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_quality(read_documents(spark, data_dir)).select(*first, "p_good")
