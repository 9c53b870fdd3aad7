"""Tokens, stop words and the keyword rule, including a differential check against Spark ML's Tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from kinora.functions.text import contains_token, default_stop_words, remove_stop_words, tokenize
from kinora.operators.reviews import label_reviews

NBSP = " "

CASES = [
    ("A GOOD film", ["a", "good", "film"], 1),
    ("good.", ["good."], 0),
    ("not good", ["not", "good"], 1),
    ("x\tgood\ny", ["x", "good", "y"], 1),
    ("so" + NBSP + "good", ["so" + NBSP + "good"], 0),
    (" a  b  ", ["", "a", "", "b"], 0),
    ("", [""], 0),
    ("   ", [], 0),
    ("goodness (good)", ["goodness", "(good)"], 0),
    ("GOOD\x0b\x0cend\r", ["good", "", "end"], 1),
    (None, None, 0),
]


def test_tokens_and_labels(spark):
    df = spark.createDataFrame([(str(i), "1", t) for i, (t, _, _) in enumerate(CASES)], "id_review string, cid string, review_str string")
    tokens = {r.id_review: r.tokens for r in df.select("id_review", tokenize(F.col("review_str")).alias("tokens")).collect()}
    labels = {r.id_review: r.positive_review for r in label_reviews(df).collect()}
    for i, (_, expected_tokens, expected_label) in enumerate(CASES):
        assert tokens[str(i)] == expected_tokens, (CASES[i], tokens[str(i)])
        assert labels[str(i)] == expected_label, CASES[i]


ALPHABET = st.sampled_from(list("aGoOdD .,\t\n\r\x0b\x0c") + [NBSP, "é", "Ü"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=12))
def test_tokenize_matches_spark_ml_tokenizer(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, review_str string")
    ml = Tokenizer(inputCol="review_str", outputCol="words").transform(df)
    got = ml.select("i", "words", tokenize(F.col("review_str")).alias("mine")).collect()
    for row in got:
        assert row.words == row.mine, (texts[row.i], row.words, row.mine)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=8))
def test_keyword_rule_matches_token_membership(spark, texts):
    df = spark.createDataFrame([(i, t + " GOOD" if i % 2 else t) for i, t in enumerate(texts)], "i int, review_str string")
    words = default_stop_words()
    rows = df.select(
        tokenize(F.col("review_str")).alias("tokens"), contains_token(F.col("review_str"), "good", words).alias("hit")
    ).collect()
    for row in rows:
        assert row.hit == ("good" in row.tokens)


def test_stop_words_match_spark_ml_remover(spark):
    words = default_stop_words()
    assert len(words) == 181 and "good" not in words
    df = spark.createDataFrame([("The film and I were GOOD the end",), ("",), ("a a b",)], "review_str string")
    tokenized = Tokenizer(inputCol="review_str", outputCol="words").transform(df)
    ml = StopWordsRemover(inputCol="words", outputCol="clean").transform(tokenized)
    rows = ml.select("clean", remove_stop_words(F.col("words"), words).alias("mine")).collect()
    for row in rows:
        assert row.clean == row.mine
