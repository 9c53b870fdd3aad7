"""Review labelling and tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.functions.text import (
    contains_token,
    default_stop_words,
    flag_to_int,
    remove_stop_words,
    tokenize,
)


def positive_review(
    text: str = "review_str", keyword: str = "good", stop_words: list[str] | None = None
) -> Column:
    """The 0/1 keyword label of a text column (see :func:`label_reviews`)."""
    return flag_to_int(contains_token(F.col(text), keyword, stop_words))


def label_reviews(
    reviews: DataFrame,
    text: str = "review_str",
    keyword: str = "good",
    stop_words: list[str] | None = None,
) -> DataFrame:
    """Stage ``cid``, ``id_review`` and ``positive_review`` for every review row.

    A review is positive (1) when its tokens, after stop-word removal, contain
    ``keyword`` exactly; otherwise, and for NULL or blank text, it is 0.
    Repeated rows and ids are kept.
    """
    if stop_words is None:
        stop_words = default_stop_words()
    label = positive_review(text, keyword, stop_words)
    return reviews.select("cid", "id_review", label.alias("positive_review"))


def review_tokens(reviews: DataFrame, text: str = "review_str") -> DataFrame:
    """``id_review`` with the lower-case ``tokens`` the sentiment rule sees."""
    return reviews.select("id_review", tokenize(F.col(text)).alias("tokens"))


def review_clean_tokens(reviews: DataFrame, text: str = "review_str") -> DataFrame:
    """``id_review`` with tokens minus the default English stop words."""
    words = default_stop_words()
    clean = remove_stop_words(tokenize(F.col(text)), words)
    return reviews.select("id_review", clean.alias("clean_tokens"))
