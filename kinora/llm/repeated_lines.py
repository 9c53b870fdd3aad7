"""Line deduplication over a whole corpus, by overlapping windows of three lines.

Text is read in sentences: they end at line ends and after full stops,
exclamation and question marks.  A sentence of more than ``LINE_WORDS`` words
is wrapped into several lines, as on a page, so lines fall alike in every copy
of a sentence, wherever it stands.  Every three consecutive lines make a window.

Of windows with the same lines, the first in the order of document ids stays;
the lines that later ones cover are merged into runs, and the sentences that lie
wholly inside a run are removed.  No sentence is ever cut.  A short sentence
is found only together with its neighbours, which keeps common phrases in
place.  All that is removed has an equal earlier in the corpus.

Both joins are merge joins by hint: what repeats grows with the corpus, so the
plan is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.rows import read_table, stored, text_key

LINE_WORDS = 16
WINDOW_LINES = 3
_BLANKS = " \t\r\n"
# Words that are followed by another one of their sentence, and the word after them.
_WITHIN = r"(?:[^ \t\r\n]++(?<![.!?])[ \t\r]++(?=[^ \t\r\n]))"
_LINE, _SENTENCE = (
    rf"[ \t\r\n]*+{_WITHIN}{{0,{most}}}+[^ \t\r\n]++[ \t\r\n]*+" for most in (LINE_WORDS - 1, "")
)


def _pieces(text: str | Column, pattern: str) -> Column:
    """The lines or sentences of ``text`` with the blanks and line ends after them; joined, they give the text again."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _windows(documents: DataFrame) -> DataFrame:
    """``(row, windows)``: for each row with enough lines, the hash of the window that begins at each line."""
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key("text").alias("text_key"))
    hashes = F.transform(_pieces("text", _LINE), lambda line: F.xxhash64(F.btrim(line, F.lit(_BLANKS))))
    lines = documents.select(row.alias("row"), hashes.alias("lines")).where(F.size("lines") >= WINDOW_LINES)
    windows = F.transform(
        F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES),
        lambda i: F.xxhash64(*[F.get("lines", i + k) for k in range(WINDOW_LINES)]),
    )
    return lines.select("row", windows.alias("windows"))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """``(row, kept, tail)`` of rows with lines that repeat earlier ones.

    ``kept`` lists the runs ``(begin, length)`` of other lines before the last
    repeated one, ``tail`` is the first line after it.
    """
    # Both steps below read the windows, which cost more to find than to store.
    windows = stored(_windows(documents), "windows").select("row", F.posexplode("windows").alias("first", "window"))
    repeated = (
        windows.groupBy("window")
        .agg(F.count("*").alias("n"), F.min(F.struct("row", "first")).alias("earliest"))
        .where("n > 1")
        .select("window", "earliest")
    )
    later = (
        windows.join(stored(repeated, "repeated-windows").hint("merge"), "window")
        .where(F.struct("row", "first") > F.col("earliest"))
        .select("row", "first", (F.col("first") + WINDOW_LINES).alias("end"))
        .distinct()
    )
    before = Window.partitionBy("row").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = later.withColumn("next", F.coalesce(F.max("end").over(before), F.lit(0)))
    gap = F.when(
        F.col("first") > F.col("next"),
        F.struct(F.col("next").alias("begin"), (F.col("first") - F.col("next")).alias("length")),
    )
    return covered.groupBy("row").agg(F.array_sort(F.collect_list(gap)).alias("kept"), F.max("end").alias("tail"))


def without_repeated_lines(documents: DataFrame, removed: str = "n_removed_lines") -> DataFrame:
    """``documents`` without the sentences that repeat earlier ones, and a column with the number of their lines.

    Every row stays, if need be with an empty text; null texts stay null, and
    texts of fewer than three lines are never changed.  Rows equal in
    ``doc_id`` and text are one document: they lose the same lines.  Null ids
    come last in the order.  Other columns pass through.
    """
    # Longer than the names of all other columns, so none is the same.
    own = max(documents.columns, key=len)
    names = {c: f"{own}_{c}" for c in ("row", "kept", "tail", "sentences", "of_line", "gone")}
    runs = stored(repeated_runs(documents), "repeated-lines").withColumnsRenamed(names)
    # Each is a column of its own, so that it is computed once however often it is used.
    row, kept, tail, sentences, of_line, gone = map(F.col, names.values())
    match = documents["doc_id"].eqNullSafe(row["doc_id"]) & (text_key(documents["text"]) == row["text_key"])
    joined = documents.join(runs.hint("merge"), match, "left")
    joined = joined.withColumn(names["sentences"], F.when(tail.isNotNull(), _pieces(F.col("text"), _SENTENCE)))
    # The sentence of each line.
    numbers = F.transform(sentences, lambda text, i: F.array_repeat(i, F.regexp_count(text, F.lit(_LINE))))
    joined = joined.withColumn(names["of_line"], F.flatten(numbers))
    # Repeated lines lie between the kept runs: each run of them ends where the next of those begins, the last at the tail.
    ends = F.concat(F.transform(kept, lambda run: run["begin"]), F.array(tail))
    begins = F.concat(F.array(F.lit(0)), F.transform(kept, lambda run: run["begin"] + run["length"]))

    def whole(begin: Column, end: Column) -> Column:
        """The sentences that lie in these lines as a whole: the first one, and that after the last."""
        cut = F.coalesce((F.get(of_line, begin - 1) == F.get(of_line, begin)).cast("int"), F.lit(0))
        after = F.coalesce(F.get(of_line, end), F.size(sentences))
        return F.struct((F.get(of_line, begin) + cut).alias("first"), after.alias("after"))

    found = F.filter(
        F.zip_with(begins, ends, lambda begin, end: F.when(begin < end, whole(begin, end))),
        lambda run: run["first"] < run["after"],
    )
    joined = joined.withColumn(names["gone"], found)

    def text_of(first: Column, after: Column) -> Column:
        return F.array_join(F.slice(sentences, first + 1, F.greatest(after - first, F.lit(0))), "")

    lines = F.aggregate(gone, F.lit(0), lambda n, run: n + F.regexp_count(text_of(run["first"], run["after"]), F.lit(_LINE)))
    stays = F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform(gone, lambda run: run["after"])),
        F.concat(F.transform(gone, lambda run: run["first"]), F.array(F.size(sentences))),
        text_of,
    )
    text = F.when(F.size(gone) > 0, F.rtrim(F.array_join(stays, ""), F.lit("\n"))).otherwise(F.col("text"))
    columns = [text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return joined.select(*columns, F.coalesce(lines, F.lit(0)).cast("long").alias(removed))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents of the corpus with their text after line deduplication."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    return without_repeated_lines(documents)
