"""What buyers complain about: words and short phrases that bad reviews hold more often than good ones."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.typing import typed
from strata.sources.tables import TableFolder

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SPACE = r"\p{IsWhite_Space}+"
LONGEST = 3
FEWEST_REVIEWS = 5


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def _phrases(text: str) -> str:
    """SQL for all phrases of a text, repeats included: runs of words with only white space between them, cut to one to three words."""
    runs = f"regexp_extract_all({text}, r'{WORD}(?:{SPACE}{WORD})*', 0)"
    cut = f"flatten(transform(sequence(1, {LONGEST}), n -> transform(filter(sequence(1, size(w)), i -> i + n <= size(w) + 1), i -> array_join(slice(w, i, n), ' '))))"
    return f"flatten(transform(transform({runs}, r -> split(r, r'{SPACE}')), w -> {cut}))"


def complaint_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of the stored reviews with the bad and good reviews that hold them, and their lift."""
    return phrases_by_score(TableFolder(root).read(spark, "order_reviews"))


def phrases_by_score(reviews: DataFrame) -> DataFrame:
    """One row per phrase of up to three words that at least five scored reviews hold: bad_reviews, good_reviews, lift.

    Scores 1 and 2 are bad, 4 and 5 good; others are left out. A review on several orders counts once. ``lift`` is the share of bad
    reviews among those with the phrase, divided by the share among all; NULL if no review is bad. Case is ignored, accents are not.
    """
    texts = ["review_comment_title", "review_comment_message"]
    score = typed("review_score", "int")
    once = reviews.select("review_id", score.alias("score"), *texts).filter(F.col("score").isin(1, 2, 4, 5)).distinct()
    is_bad = F.col("score") <= 2
    bad, rated = once.agg(F.count_if(is_bad), F.count(F.lit(1))).first()
    held = once.select(is_bad.alias("bad"), *[_composed(F.col(t)).alias(t) for t in texts])
    both = ", ".join(f"coalesce({_phrases(t)}, array())" for t in texts)
    counts = (
        held.select("bad", F.explode(F.expr(f"array_distinct(concat({both}))")).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews"))
        .filter(F.col("bad_reviews") + F.col("good_reviews") >= FEWEST_REVIEWS)
    )
    share = F.col("bad_reviews") / (F.col("bad_reviews") + F.col("good_reviews"))
    lift = share / F.lit(bad / rated) if bad else F.lit(None).cast("double")
    return counts.withColumn("lift", lift)
