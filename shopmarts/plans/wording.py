"""Free text in the exports: spellings of cities and words of reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopmarts.functions.columns import ratio

# Every character with the Unicode property White_Space.
SPACES = r"(?U)\s+"
LETTERS = r"[\p{L}\p{M}]+"


def without_accents(text: str) -> str:
    """Lower-cased text without the combining marks of its canonical decomposition."""
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(without_accents, na_action="ignore")


def city_name_mapping(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Map every spelling of a city to the most common one of its state.

    Spellings that differ in case, accents or white space are one city. ``standard_city``
    has no spare white space; where two spellings are equally common the last in byte order
    wins. Rows are counted per spelling first, so only distinct spellings are folded. A null
    state or city is a spelling of its own and keeps a null standard name.
    """
    places = customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")).unionAll(
        sellers.select("seller_state", "seller_city"))
    spellings = places.groupBy("state", "city").agg(F.count("*").alias("row_count")).withColumn(
        "tidy", F.trim(F.regexp_replace("city", SPACES, " "))).withColumn("folded", folded("tidy"))
    common = spellings.groupBy("state", "folded", "tidy").agg(F.sum("row_count").alias("n")).groupBy(
        F.col("state").alias("of_state"), F.col("folded").alias("of_city")).agg(
        F.max(F.struct("n", "tidy")).alias("best"))
    return spellings.join(common, F.col("state").eqNullSafe(F.col("of_state")) & F.col("folded").eqNullSafe(
        F.col("of_city"))).select("state", "city", F.col("best.tidy").alias("standard_city"), "row_count")


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Reviews that use each word in their title or message, and their mean score.

    A word is a run of letters with their accents, in any script, lower-cased. A review
    counts once per word; reviews without text have none.
    """
    found = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(LETTERS), F.lit(0))
             for c in ("review_comment_title", "review_comment_message")]
    words = F.array_distinct(F.transform(F.concat(*found), F.lower))
    return reviews.select(F.explode(words).alias("word"), "review_score").groupBy("word").agg(
        F.count("*").alias("reviews"), ratio(F.sum("review_score"), F.count("review_score")).alias("average_review_score"))


CITY_NAME_MAPPING_SQL = r"""
WITH r AS (SELECT customer_state AS state, customer_city AS city FROM customers
           UNION ALL SELECT seller_state, seller_city FROM sellers),
s AS (SELECT state, city, COUNT(*) AS row_count, trim(regexp_replace(city, '\s+', ' ', 'g')) AS tidy FROM r GROUP BY 1, 2),
f AS (SELECT *, strip_accents(lower(tidy)) AS folded, SUM(row_count) OVER (PARTITION BY state, tidy) AS n FROM s)
SELECT state, city, FIRST_VALUE(tidy) OVER (PARTITION BY state, folded ORDER BY n DESC, tidy DESC) AS standard_city, row_count
FROM f
"""

REVIEW_WORD_SCORES_SQL = r"""
WITH w AS (
  SELECT review_score, unnest(list_distinct(list_transform(
    regexp_extract_all(COALESCE(review_comment_title, ''), '[\p{L}\p{M}]+')
    || regexp_extract_all(COALESCE(review_comment_message, ''), '[\p{L}\p{M}]+'), lambda x: lower(x)))) AS word
  FROM order_reviews)
SELECT word, COUNT(*) AS reviews, AVG(review_score) AS average_review_score FROM w GROUP BY word
"""
