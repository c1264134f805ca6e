"""Quality by weak supervision: rules vote or abstain, and their accuracies are estimated without labels.

Each rule looks at one statistic of a text and votes good, bad, or not at all.
Expectation-maximisation (Dawid and Skene, 1979) finds how often each rule votes each
way on good and on bad texts, and from that the probability that a text is good.
All work is done with built-in functions of Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import written

SPACES = r"\x20\x09-\x0D"
LEAST_WORDS = 50
PASS_STEPS = 30
GOOD, ABSTAIN, BAD = 1, 0, -1

# Statistic, range that votes good, range that votes bad. Where a defect is absent, its rule abstains: many poor
# texts have one defect only, and being free of the others says little for them.
RULES = {
    "length": ("n_words", "n_words >= 100", "n_words < 20"),
    "word_length": ("word_chars / n_words", "value between 3.5 and 9", "value < 2.5 or value > 12"),
    "symbols": ("n_symbols / n_words", "false", "value >= 0.1"),
    "repeated_lines": ("n_dup_lines / n_lines", "false", "value >= 0.3"),
    "repeated_words": ("n_repeat_words / n_words", "false", "value >= 0.3"),
    "word_endings": ("n_plain_endings / n_words", "false", "value < 0.8"),
    "sentences": ("n_ended_lines / n_lines", "false", "value < 0.95"),
    "capitals": ("n_capitals / word_chars", "false", "value >= 0.3"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of every document; a null text counts as empty.

    n_repeat_words counts the words in three-word windows that the text has twice or more.
    """
    spaces = " \t\n\x0b\f\r"
    text = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "trimmed", F.btrim("text", F.lit(spaces)))
    words = text.select("doc_id", "text", F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(
        F.split("trimmed", f"[{SPACES}]+")).alias("words"), F.expr(
        f"filter(split(text, '\\n'), line -> line rlike '[^{SPACES}]')".replace("\\x", "\\\\x")).alias("lines"))
    windows = words.select("*", F.expr("""
        case when size(words) > 2 then transform(
            sequence(0, size(words) - 3), k -> xxhash64(words[k], words[k + 1], words[k + 2]))
        else cast(array() as array<bigint>) end""").alias("windows"))
    ordered = windows.select("*", F.expr("""
        case when size(array_distinct(windows)) < size(windows)
        then sort_array(transform(windows, (w, k) -> struct(w, k)))
        else cast(array() as array<struct<w: bigint, k: int>>) end""").alias("ordered"))
    repeated = F.expr("""
        aggregate(
            array_sort(transform(
                filter(ordered, (x, i) -> x.w = get(ordered, i - 1).w or x.w = get(ordered, i + 1).w), x -> x.k)),
            struct(0L as words, -3 as last),
            (a, k) -> struct(a.words + least(3, k - a.last) as words, k as last),
            a -> a.words)""")
    return ordered.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"),
        F.expr(f"size(filter(lines, line -> line rlike '[.!?][{SPACES}]*$'))".replace("\\x", "\\\\x")).cast("long")
        .alias("n_ended_lines"),
        F.regexp_count("text", F.lit(rf"[\p{{L}}\p{{M}}][.,;:!?]?(?=[{SPACES}]|$)")).cast("long").alias("n_plain_endings"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def vote(rule: str) -> Column:
    """The rule's vote on a row of text_statistics; a ratio over zero abstains."""
    value, good, bad = RULES[rule]
    if "/" in value:
        over, under = value.split("/")
        value = f"try_divide({over}, {under})"
    return F.expr(f"case when {good} then {GOOD} when {bad} then {BAD} else {ABSTAIN} end".replace("value", value))


def good_probability(prior: float, rates: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Posterior probability of a good text, from how often each rule votes each way on good and bad texts."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, by_vote in rates.items():
        column = F.col(f"vote_{rule}")
        odds = odds + F.when(column == GOOD, math.log(by_vote[GOOD][0] / by_vote[GOOD][1])).when(
            column == BAD, math.log(by_vote[BAD][0] / by_vote[BAD][1])).otherwise(
            math.log(by_vote[ABSTAIN][0] / by_vote[ABSTAIN][1]))
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(patterns: DataFrame) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over the vote patterns and their counts (column n).

    There are at most three to the number of rules patterns, however many texts there are.
    """
    prior, rates = 0.8, {r: {GOOD: (0.6, 0.4), ABSTAIN: (0.38, 0.3), BAD: (0.02, 0.3)} for r in RULES}
    for _ in range(PASS_STEPS):
        share = good_probability(prior, rates)
        sums = patterns.withColumn("_good", share * F.col("n")).agg(
            F.sum("n").alias("n"), F.sum("_good").alias("good"),
            *[F.sum(F.when(F.col(f"vote_{r}") == v, F.col(c)).otherwise(0)).alias(f"{r} {v} {c}")
              for r in RULES for v in (GOOD, ABSTAIN, BAD) for c in ("n", "_good")]).first()
        if not sums.n:
            break
        before, prior = prior, min(max((sums.good + 1) / (sums.n + 2), 1e-6), 1 - 1e-6)
        rates = {r: {v: ((sums[f"{r} {v} _good"] + 1) / (sums.good + 3),
                         (sums[f"{r} {v} n"] - sums[f"{r} {v} _good"] + 1) / (sums.n - sums.good + 3))
                     for v in (GOOD, ABSTAIN, BAD)} for r in RULES}
        if abs(prior - before) < 1e-4:
            break
    return prior, rates


def judge_quality(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every document: base_failed, quality (probability of a good text) and kept.

    base_failed: under 50 words, or over half of the words in repeated windows. Such a
    text is never kept; others are kept from a probability of one half on. Null and empty
    texts have no words. Repeated rows are judged alike, and other columns are ignored.
    """
    voted = written(spark, text_statistics(docs).select("*", *[vote(r).alias(f"vote_{r}") for r in RULES]), "votes")
    patterns = written(spark, voted.groupBy(*[f"vote_{r}" for r in RULES]).agg(F.count("*").alias("n")).coalesce(1),
                       "patterns")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = good_probability(*estimate_accuracies(patterns))
    return voted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (quality >= 0.5)).alias("kept"), quality.alias("quality"))
