"""Recurring lines: a tree of line templates over the whole corpus.

A line's place in the tree is its number of words and its leading words, with
every word that has a digit taken as a variable field. At a place, a word
belongs to a line's template if about as many texts have it there as have the
line's other words; words that are much rarer there are fields. So a place has
as many templates as its lines need, and a template any number of fields.
Templates that recur across documents are dropped from the texts.

Near copies repeat each other's lines without any of them being boilerplate.
So a text has several marks, each taken from one of its lines by a hash that
favours long ones. Near copies share most marks, and texts that share marks
hardly add to the number of texts that a template needs. All of it is built-in
functions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.llm.membership import likely
from realgains.llm.quality import bind
from realgains.llm.tables import documents, save

FIELD = "<*>"
#: Leading words that a place in the tree depends on.
DEPTH = 3
#: Up to so many words a line needs the full number of texts to recur; a longer one needs fewer.
SHORT_LINE = 4
#: A word is a field if less than this share of the texts has it that has the line's middle word in frequency.
AGREEMENT = 0.5
#: The least share of a template's words that are no fields.
SIMILARITY = 0.5
WORD = r"[^\x20\x09-\x0D]"
#: Marks of a text.
MARKS = 8


def text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def split_lines(docs: DataFrame) -> DataFrame:
    """A row per line that has a word: its text, number, masked text, hash and place in the tree.

    Words are what single spaces separate.
    """
    lines = docs.select(text_hash().alias("text_hash"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", "[^ ]*[0-9][^ ]*", FIELD)).otherwise(F.col("line"))
    spaces = F.length("masked") - F.length(F.replace("masked", F.lit(" "), F.lit("")))
    return (
        lines.where(F.col("line").rlike(WORD)).select("text_hash", "line_no", masked.alias("masked"))
        .withColumns({"n_words": spaces + 1, "place": F.xxhash64(spaces, F.substring_index("masked", " ", DEPTH)), "line": F.xxhash64("masked")})
    )


def at_places(lines: DataFrame, places: DataFrame) -> DataFrame:
    """The lines at distinct ``places``; most others are set aside where they are read, not moved.

    The second join is no semi-join, as Spark would do that first and move all lines.
    """
    return likely(lines, places, "place").join(places, "place")


def text_marks(docs: DataFrame) -> DataFrame:
    """The marks of each text: hashes of the two words that begin or end a line, a long line being chosen more often."""

    def mark(k: int) -> Column:
        def chance(line: Column) -> Column:
            words = F.xxhash64(F.substring_index(line, " ", 2 if k % 2 else -2), F.lit(k))
            even = (F.shiftrightunsigned(words, 11) + 1) / F.lit(float(2**53))
            return F.struct((-F.ln(even) / F.length(line)).alias("late"), words.alias("words"))

        return F.array_min(F.transform("lines", chance))["words"]

    lines = F.filter(F.split("text", "\n"), lambda line: F.length(line) > 0)
    return docs.select(text_hash().alias("text_hash"), lines.alias("lines")).select("text_hash", F.array(*map(mark, range(MARKS))).alias("marks"))


def needed(least: int) -> Column:
    """How many texts a line of ``n_words`` words must stand in: ``least`` if it is short, down to 2 if it is long."""
    return F.greatest(F.lit(2), F.least(F.lit(least), F.ceil(F.lit(least * SHORT_LINE) / F.col("n_words"))))


def generalise(lines: DataFrame, least: int) -> DataFrame:
    """The template of each line that follows one: ``line`` and ``template``.

    ``lines`` are distinct, with the number of ``texts`` that have each.
    """
    words = lines.select("line", "place", "n_words", "texts", F.posexplode(F.split("masked", " ")).alias("at", "word"))
    words = save(words.select("line", "n_words", "texts", F.xxhash64("place", "at", "word").alias("word"), "at"), "line-words")
    counted = words.groupBy("word").agg(F.sum("texts").alias("n"))
    whole = words.join(counted, "word").groupBy("line", "n_words").agg(F.sort_array(F.collect_list(F.struct("at", "word", "n"))).alias("words"))
    usual = F.sort_array("words.n")[F.floor(F.col("n_words") / 2).cast("int")]
    fixed = bind(usual, lambda n: F.when(n >= needed(least), F.filter("words", lambda w: w["n"] >= AGREEMENT * n)["word"]))
    found = whole.select("line", "n_words", fixed.alias("fixed"))
    return found.where(F.size("fixed") >= SIMILARITY * F.col("n_words")).select("line", F.xxhash64("n_words", "fixed").alias("template"))


def recurring(placed: DataFrame, least: int) -> DataFrame:
    """The templates that enough texts have, near copies aside.

    Of the texts needed, over half must remain when near copies are set off: a
    mark that one text has counts 1, and one that n texts have counts 1 - n / 2,
    which makes up for those of their near copies that lost it. The mean over
    all marks is the number of texts that remain.
    """
    marks = placed.select("template", "n_words", F.posexplode("marks").alias("k", "mark")).groupBy("template", "n_words", "k", "mark").agg(F.count("*").alias("n"))
    worth = F.when(F.col("n") == 1, 1.0).otherwise(1 - F.col("n") / 2)
    spread = marks.groupBy("template", "n_words").agg((F.sum("n") / MARKS).alias("texts"), (F.sum(worth) / MARKS).alias("apart"))
    return spread.where((F.col("texts") >= needed(least)) & (F.col("apart") > needed(least) / 2)).select("template")


def drop_recurring_lines(docs: DataFrame, least_documents: int = 20) -> DataFrame:
    """Drop the lines whose template recurs in ``least_documents`` or more different texts, or in fewer if it is long.

    ``docs`` has ``text``; its other columns stay. Equal texts count once, and
    a group of near copies hardly more. Null and empty texts stay, and so do
    lines without words. Repeated rows are treated alike. Adds
    ``n_dropped_lines`` (an input column of that name is replaced).
    """
    docs = docs.drop("n_dropped_lines")
    lines = split_lines(docs)
    slim = save(lines.drop("masked"), "lines")
    several = slim.groupBy("place", "n_words").agg(F.min("text_hash").alias("a"), F.max("text_hash").alias("b"), F.count("*").alias("n"))
    busy = save(several.where((F.col("a") != F.col("b")) & (F.col("n") >= needed(least_documents))).select("place").distinct(), "busy-places")
    shared = save(at_places(slim, busy).drop("line_no", "place").distinct(), "shared-lines")
    texts = shared.groupBy("line").agg(F.count("*").alias("texts"))
    distinct = at_places(lines, busy).select("line", "place", "n_words", "masked").dropDuplicates(["line"])
    templates = save(generalise(distinct.join(texts, "line"), least_documents), "templates")
    placed = shared.join(templates, "line").select("text_hash", "template", "n_words").distinct()
    marks = text_marks(docs).join(save(placed.select("text_hash").distinct(), "texts-with-templates"), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    repeated = recurring(placed.join(marks, "text_hash"), least_documents)
    dropped = (
        slim.join(save(templates.join(repeated, "template", "left_semi").select("line"), "recurring-lines"), "line", "left_semi")
        .groupBy("text_hash").agg(F.collect_set("line_no").alias("__numbers")).withColumnRenamed("text_hash", "__hash")
    )
    joined = docs.join(dropped, text_hash() == F.col("__hash"), "left")
    # Mark the dropped lines by number; array_except would also drop equal lines that stay.
    flagged = F.transform(F.split("text", "\n"), lambda line, k: F.when(~F.array_contains(F.col("__numbers"), k), line))
    kept = F.array_join(F.filter(flagged, lambda line: line.isNotNull()), "\n")
    return joined.withColumns({
        "text": F.when(F.col("__numbers").isNull(), F.col("text")).otherwise(kept),
        "n_dropped_lines": F.coalesce(F.when(F.col("__numbers").isNotNull(), F.size("__numbers")), F.lit(0)),
    }).select(*docs.columns, "n_dropped_lines")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(documents(spark, data_dir))
