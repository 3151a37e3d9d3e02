"""Words of review texts and how they go with bad scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A letter with the letters and combining marks directly after it.
WORD = r"\p{L}[\p{L}\p{M}]*"
#: Scores up to this one are low.
LOW_SCORE = 2


def review_terms_by_score(order_reviews: DataFrame) -> DataFrame:
    """Per lower-case word, the reviews that contain it, those with a low score, their share and its lift.

    Counts each distinct review once per word of its title or message.  Reviews
    without a score or without words are left out.  Terms are counted before
    the shuffle, so a word of nearly every review is no hot key.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    counted = order_reviews.distinct().where(F.col("review_score").isNotNull()).select(
        (F.col("review_score") <= LOW_SCORE).alias("low"), words.alias("terms")).where(F.size("terms") > 0)
    low_share = F.count_if("low") / F.count("*")
    overall = counted.agg(low_share).scalar()
    terms = counted.select("low", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("reviews"), F.count_if("low").alias("low_reviews"), low_share.alias("low_share"))
    return terms.withColumn("lift", F.try_divide("low_share", overall))


REVIEW_TERMS_BY_SCORE_SQL = r"""
WITH counted AS (
    SELECT review_score <= 2 AS low, list_distinct(list_transform(regexp_extract_all(
        concat_ws(chr(10), review_comment_title, review_comment_message), '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w))) AS terms
    FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IS NOT NULL
), kept AS (SELECT * FROM counted WHERE len(terms) > 0),
overall AS (SELECT count(*) FILTER (low) / count(*) AS share FROM kept)
SELECT term, count(*) AS reviews, count(*) FILTER (low) AS low_reviews, count(*) FILTER (low) / count(*) AS low_share,
       count(*) FILTER (low) / count(*) / nullif((SELECT share FROM overall), 0) AS lift
FROM (SELECT low, unnest(terms) AS term FROM kept) GROUP BY term
"""
