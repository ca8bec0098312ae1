"""Delete later copies of repeated runs of lines.

A corpus is a set of sequences of line ids.  Prefix doubling over them groups
the suffixes that begin with the same 1, 2, 4 … lines: each group is an interval
of the suffix array whose longest common prefix is that long or longer.  Two
overlapping runs of one length name the runs of all lengths up to its double.
Only suffixes in a group of two or more go on to the next length.  Groups get
hashes as names instead of ranks, which needs no global sort.  All of it is built
from SQL expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleweed.session import materialize, settled

DOC = ["doc_id", "text_key"]


def same_doc(left: str, right: str) -> Column:
    return (F.col(f"{left}.text_key") == F.col(f"{right}.text_key")) \
        & F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))


SPACE = " \t\r\x0b\f"


def line_blocks(rows: DataFrame) -> DataFrame:
    """One row per line that is not blank: its place ``at`` among all lines,
    ``pos`` among those that are not blank, the hash ``name`` and its words."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("name"),
        F.size(F.split(F.btrim(line, F.lit(SPACE)), r"\s+")).alias("words"),
        (F.btrim(line, F.lit(SPACE)) == "").alias("blank"))),
        lambda x: ~x["blank"])
    return rows.select(*DOC, F.posexplode(lines).alias("pos", "line")).select(
        *DOC, "pos", "line.at", "line.name", "line.words")


def repeated(blocks: DataFrame) -> DataFrame:
    """The blocks whose name occurs more than once, with where it occurs first."""
    groups = blocks.groupBy("name").agg(
        F.count("*").alias("members"), F.min(F.struct(*DOC, "pos")).alias("first"))
    return blocks.join(groups.where("members > 1").drop("members"), "name")


def repeated_runs(rows: DataFrame, min_words: int) -> DataFrame:
    """The lines to delete, as intervals: ``doc_id``, ``text_key`` and ``cuts``."""
    # Words up to each line's end, so that the words of overlapping runs count once.
    in_order = Window.partitionBy(*DOC).orderBy("pos")
    level = materialize(repeated(line_blocks(rows)).distinct().withColumns(
        {"lines": F.lit(1), "end": F.sum("words").over(in_order)}), "lines")
    places, copies, length = level.select(*DOC, "pos", "at"), [], 1
    while True:
        later = level.where((F.col("words") >= min_words)
                            & ~F.struct(*DOC, "pos").eqNullSafe(F.col("first")))
        copies.append(later.select(*DOC, F.explode(F.sequence(
            F.col("pos"), F.col("pos") + F.col("lines") - 1)).alias("pos")))
        if length >= min_words:  # such a run has enough words, so longer ones add nothing
            break
        longest = level.where(F.col("lines") == length)
        left = longest.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(length)))).alias("l")
        # Where both runs have enough words, they cover all lines of the longer one.
        joined = left.join(longest.alias("r"), same_doc("l", "r") & (F.col("r.pos") == F.col("l.pos") + F.col("l.step"))
                           & (F.least("l.words", "r.words") < min_words)) \
            .select("l.doc_id", "l.text_key", "l.pos", F.xxhash64("l.step", "l.name", "r.name").alias("name"),
                    (F.col("r.end") - F.col("l.end") + F.col("l.words")).alias("words"),
                    (F.col("l.step") + length).alias("lines"), "r.end")
        length *= 2
        level = materialize(repeated(joined.where(
            (F.col("lines") == length) | (F.col("words") >= min_words))), "lines")
        if not level.head(1):
            break
    deleted = reduce(DataFrame.union, copies).distinct()
    found = deleted.alias("d").join(places.alias("p"), same_doc("d", "p")
                                    & (F.col("d.pos") == F.col("p.pos"))).select("p.*")
    run = F.col("pos") - F.row_number().over(Window.partitionBy(*DOC).orderBy("pos"))
    cuts = found.withColumn("run", run).groupBy(*DOC, "run").agg(
        F.min("at").alias("from"), F.max("at").alias("to"), F.count("*").alias("lines"))
    return cuts.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("from", "to", "lines"))).alias("cuts"))


def without_cuts(text: str, cuts: Column) -> Column:
    """The text without the lines of ``cuts``, which are in order and apart."""
    ends = F.concat(F.array(F.lit(-1)), F.transform(cuts, lambda s: s["to"]))

    def joined(lines: Column) -> Column:
        starts = F.concat(F.transform(cuts, lambda s: s["from"]), F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(
            ends, starts, lambda end, start: F.slice(lines, end + 2, start - end - 1))), "\n")

    # As an argument, the list of lines is made once.
    return F.transform(F.array(F.split(text, "\n")), joined)[0]


def dedup_lines(docs: DataFrame, min_words: int = 8, count: str = "lines_cut") -> DataFrame:
    """Texts without later copies of repeated runs of lines.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per row of ``docs``:
    all its columns, with ``text`` cut, and the column ``count``, how many lines went.
    A run of consecutive lines that holds ``min_words`` words or more and occurs more
    than once stays where it occurs first, by ``doc_id`` and then by place, and goes
    everywhere else; blank lines within it go too.  Words stand between runs of white
    space, and lines of white space only are blank and never count as repeated.  Null and empty texts stay as they are, null
    ids come first in order, and repeated rows count as one document.
    """
    text_key = F.xxhash64(F.col("text"))
    rows = docs.select("doc_id", "text", text_key.alias("text_key"))
    cuts = settled(docs.sparkSession, lambda: repeated_runs(rows, min_words), "cuts")
    joined = docs.alias("d").join(
        cuts.alias("c"), (F.xxhash64(F.col("d.text")) == F.col("c.text_key"))
        & F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")), "left")
    spans = F.col("c.cuts")
    text = F.when(spans.isNull(), F.col("d.text")).otherwise(without_cuts("d.text", spans))
    return joined.select(
        *(text.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in docs.columns),
        F.coalesce(F.aggregate(spans, F.lit(0).cast("long"), lambda a, s: a + s["lines"]),
                   F.lit(0)).alias(count))


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` with texts cut, less the documents of which only blank lines are left."""
    count = "lines_cut"
    while count in docs.columns:
        count += "_"
    cut = dedup_lines(docs, min_words, count)
    emptied = (F.col(count) > 0) & ~F.col("text").rlike(r"\S")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(*(f"`{c}`" for c in docs.columns))
