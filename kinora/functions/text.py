"""Review text: tokens, stop words and the keyword sentiment rule.

All of it stays in JVM expressions (regular expressions and higher-order array
functions), so it runs inside whole-stage code generation with no Python hop.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters a token boundary is made of: space, tab, line feed,
# vertical tab, form feed and carriage return (Java's \s).  No-break spaces and
# punctuation are not separators.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(text: Column) -> Column:
    """Lower-case ``text`` and split it at every single separator character.

    Empty pieces at the end are dropped while leading and inner ones are kept,
    so ``' a  b  '`` gives ``['', 'a', '', 'b']``; a text made only of separators
    gives ``[]``; the empty text gives ``['']``; NULL stays NULL.
    """
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, SEPARATOR_CLASS + "+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when((lowered != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR_CLASS, -1))
    )


@lru_cache(maxsize=8)
def _stop_words(language: str) -> tuple[str, ...]:
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def default_stop_words(language: str = "english") -> list[str]:
    """Spark ML's default stop-word list for ``language`` (181 words for English).

    The list is loaded from Spark ML through the active session's JVM.
    """
    return list(_stop_words(language))


def remove_stop_words(tokens: Column, stop_words: list[str]) -> Column:
    """Drop every token equal to a stop word, ignoring case; order and repeats stay."""
    words = [w.lower() for w in stop_words]
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def contains_token(text: Column, keyword: str, stop_words: list[str] | None = None) -> Column:
    """True when the tokens of ``text`` (see :func:`tokenize`) include ``keyword``.

    Evaluated as one regular expression over the lower-cased text instead of
    materialising token arrays, which matters for reviews tens of thousands of
    characters long.  A keyword that is itself a stop word, or that is not in
    lower case, can never survive tokenisation and stop-word removal, so the
    result is then false.  NULL text gives NULL.
    """
    never = keyword != keyword.lower() or (
        stop_words is not None and keyword.lower() in {w.lower() for w in stop_words}
    )
    if never or keyword == "":
        return F.when(text.isNull(), F.lit(None)).otherwise(F.lit(False))
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in keyword)
    pattern = "(?:^|" + SEPARATOR_CLASS + ")" + escaped + "(?:" + SEPARATOR_CLASS + "|\\z)"
    return F.lower(text).rlike(pattern)


def flag_to_int(flag: Column) -> Column:
    """Boolean to 0/1 with NULL as 0."""
    return F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("int")
