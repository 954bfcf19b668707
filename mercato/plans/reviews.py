"""What buyers write about, and how content those are who do."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.dedup import keep_first
from mercato.plans.model import SOURCE_ORDER_SQL
from mercato.sources.tables import ORD, Sources

#: A letter and all letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"
#: Scores up to this one are complaints.
LOW_SCORE = 2


def review_words_by_score(src: Sources) -> DataFrame:
    """Every word of the review messages: how many reviews have it, their mean score and the share of low ones."""
    reviews = keep_first(src.order_reviews.select("review_id", "review_score", "review_comment_message", ORD), ["review_id"])
    said = reviews.where("review_score is not null and review_comment_message is not null")
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    return said.select("review_score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg((F.col("review_score") <= LOW_SCORE).cast("int")).alias("low_share"),
    )


REVIEW_WORDS_BY_SCORE_SQL = f"""
WITH {SOURCE_ORDER_SQL},
one AS (SELECT * FROM r_raw QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ord) = 1),
words AS (SELECT DISTINCT review_id, review_score, lower(unnest(regexp_extract_all(review_comment_message, '\\p{{L}}[\\p{{L}}\\p{{M}}]*'))) AS word
          FROM one WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL)
SELECT word, count(*), avg(review_score), avg(CAST(review_score <= 2 AS INTEGER)) FROM words GROUP BY word
"""
