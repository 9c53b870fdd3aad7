import random
import re

from pyspark.sql import functions as F

from kinora.llm.repeated_lines import without_repeated_lines
from tests.llm.corpus import frame, odd_texts, prose


def sentences(text):
    """The sentences of a text, each as a list of lines of up to 16 words with the blanks after them."""
    words, found, sentence, line = re.findall(r"\s*[^ \t\r\n]+[ \t\r\n]*", text), [], [], []
    for i, word in enumerate(words):
        line.append(word)
        ends = "\n" in word.lstrip() or word.strip()[-1] in ".!?" or i == len(words) - 1
        if ends or len(line) == 16:
            sentence.append("".join(line))
            line = []
        if ends:
            found.append(sentence)
            sentence = []
    return found


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        parts = sentences(text)
        lines = [line for sentence in parts for line in sentence]
        gone = set()
        for a in range(len(lines) - 2):
            window = tuple(line.strip() for line in lines[a : a + 3])
            if window in seen:
                gone.update((a, a + 1, a + 2))
            seen.add(window)
        kept, removed, at = "", 0, 0
        for sentence in parts:
            if gone.issuperset(range(at, at + len(sentence))):
                removed += len(sentence)
            else:
                kept += "".join(sentence)
            at += len(sentence)
        out.append((kept.rstrip("\n") if removed else text, removed))
    return out


def simple_prose(rng, words):
    return prose(rng, words).replace("\t", " ")


def test_later_windows_go_and_the_first_stays(spark):
    rng = random.Random(3)
    passages = ["\n".join(simple_prose(rng, 6).replace("\n", " ") for _ in range(4)) for _ in range(5)]
    passages += [simple_prose(rng, 70).replace("\n", " ") for _ in range(5)]
    texts = []
    for _ in range(60):
        parts = [simple_prose(rng, rng.randrange(1, 60)) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passages))
        texts.append("\n".join(parts))
    texts += ["same\n" * 9, "a\n\nb\n\nc\nd", "x\na\n\nb\n\nc\ny", texts[0]]
    found = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in without_repeated_lines(frame(spark, texts)).collect()}
    assert found == dict(enumerate(plain_removal(texts)))


def test_passages_are_found_at_any_place_in_a_line(spark):
    """Passages begin and end inside other sentences; all their whole sentences go, and no sentence is cut."""
    rng = random.Random(5)

    def words(n):
        return re.sub(r"[.\s]+", " ", simple_prose(rng, n + 9)).split()[:n]

    def sentence(n):
        return " ".join(words(n)) + rng.choice(".!?")

    texts, expected = [], []
    for i in range(40):
        begin, whole, end = " ".join(words(9)), " ".join(sentence(n) for n in rng.choice([(5, 9, 4), (40,), (20, 15)])), " ".join(words(8))
        for copy in range(2):
            before, after = f"{sentence(20)} {' '.join(words(1 + i % 15))} {begin} so.", f"{end} {' '.join(words(7))}."
            texts.append(f"{before} {whole} {after}")
            expected.append(f"{before} {after}" if copy else texts[-1])
    found = {r["doc_id"]: r["text"] for r in without_repeated_lines(frame(spark, texts)).collect()}
    assert found == dict(enumerate(expected))
    assert expected == [text for text, _ in plain_removal(texts)]


def test_long_sentences_and_clashing_names(spark):
    texts = ["word " * 200_000, "word " * 200_000 + "\nend", "a b.\nc d.\ne f.\ng", "a b. c d. e f. h"]
    docs = frame(spark, texts).withColumn("_tail", F.lit(1)).withColumn("_kept", F.lit("k")).withColumn("window", F.lit(0))
    rows = {r["doc_id"]: r for r in without_repeated_lines(docs).collect()}
    assert [rows[i]["text"] for i in range(4)] == [text for text, _ in plain_removal(texts)]
    assert rows[3]["text"] == "h" and rows[3]["_tail"] == 1 and rows[3]["n_removed_lines"] == 3


def test_odd_rows_stay(spark):
    docs = frame(spark, odd_texts() + ["p\nq\nr"] * 3, [*range(11), 20, 20, None])
    result = without_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    rows = [(r["doc_id"], r["text"]) for r in result.collect()]
    assert len(rows) == 14
    assert rows.count((20, "p\nq\nr")) == 2 and (None, "") in rows and (0, None) in rows
    assert without_repeated_lines(docs.limit(0)).count() == 0
