"""Word search over news stories.

An index is two tables: ``stories`` with one row per story and its number of words, and
``words`` with one row per story and distinct word. The words are written in order of the word, so a
search reads only the parts of the files that can hold its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.accounts import earliest_per_key
from marketframe.operators.research import words

# How soon further occurrences of a word stop adding to a score, and how much long stories are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def news_stories(news: DataFrame) -> DataFrame:
    """One row per story, its earliest ingested copy, with its words in ``words``."""
    told = earliest_per_key(news.select("news_id", "ingested_at", "published_at", "headline", "body"), "news_id", ["ingested_at"])
    return told.select("news_id", "published_at", "headline", F.concat(words(F.col("headline")), words(F.col("body"))).alias("words"))


def story_lengths(stories: DataFrame) -> DataFrame:
    return stories.select("news_id", "published_at", "headline", F.size("words").alias("length"))


def word_counts(stories: DataFrame) -> DataFrame:
    """How often each word occurs in each story, in order of the word.

    Rows are spread by word and story, so a word that most stories hold fills several files.
    """
    counts = stories.select("news_id", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
        "news_id", "length", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("word", "news_id", "occurrences", "length").repartitionByRange("word", "news_id").sortWithinPartitions(
        "word", "news_id")


def search(stories: DataFrame, index: DataFrame, questions: list[str], k: int = 10) -> DataFrame:
    """The ``k`` stories that answer each question best, by the rare words they share with it (Okapi BM25).

    Case, order and repetition of a question's words do not matter. Stories without any of them never appear,
    and ties go to the smaller ``news_id``. ``questions`` is a list that a caller types in, not a table.
    """
    spark = stories.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions)], "question string").select(
        "question", F.explode(F.array_distinct(words(F.col("question")))).alias("word"))
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]
    found = index.where(F.col("word").isin(wanted))
    total = stories.agg(F.count(F.lit(1)).alias("stories"), F.avg("length").alias("mean_length"))      # one row
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))                                  # one row per asked word
    rarity = F.log(1 + (F.col("stories") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    terms = asked.join(holding, "word").crossJoin(F.broadcast(total)).select("question", "word", "mean_length", rarity.alias("rarity"))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    score = F.col("rarity") * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + held_back)
    # The terms are as many as the words typed in, whatever the number of stories.
    scores = found.join(F.broadcast(terms), "word").groupBy("question", "news_id").agg(F.round(F.sum(score), 6).alias("score"))
    best = Window.partitionBy("question").orderBy(F.col("score").desc(), "news_id")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return stories.join(F.broadcast(top), "news_id").select(
        "question", "rank", "news_id", "published_at", "headline", "score")
