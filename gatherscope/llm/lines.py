"""Remove lines that recur across documents, found with a tree of line templates.

The tree has a fixed depth: a line goes first by its number of words and then by
its leading words to a leaf.  Words that hold a digit are variable fields from
the start.  A leaf has as many templates as its lines need: in the order of their first documents,
each line that fits no earlier template closely becomes one.  The first document
that holds a template keeps its lines, and all later ones lose theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import broadcast_if_small, stored

LEADING = 3
FIELD = "<*>"
MAX_BROADCAST_LINES = 500_000


def _without_fields(line: Column) -> Column:
    field = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
    return F.when(line.rlike("[0-9]"), F.regexp_replace(F.trim(line), field, FIELD)).otherwise(F.trim(line))


def _long_enough(line: Column, min_words: int) -> Column:
    return line.rlike(rf"^(?:\s*+\S++){{{min_words}}}")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line of at least ``min_words`` words: its place, its leaf, its text without variable fields, and a hash of that."""
    each = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    plain = each.where(_long_enough(F.col("line"), min_words)).withColumn("line", _without_fields(F.col("line")))
    n_blanks = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    leaf = F.xxhash64(n_blanks, F.substring_index("line", " ", LEADING))
    return plain.select("doc_id", "text_key", "at", leaf.alias("leaf"), F.xxhash64("line").alias("template"), "line")


def _segments(variants: DataFrame, fit: float) -> DataFrame:
    """(template, rank, key): each line under the parts of its words, one part more than it may have differing words.

    Two lines that fit each other have at least one part in common.
    """
    size = F.size("words")
    spare = (size - F.ceil(fit * size)).cast("int")

    def part(at: Column) -> Column:
        begin, end = ((F.floor((at + more) * size / (spare + 1))).cast("int") for more in (0, 1))
        return F.xxhash64("leaf", at, F.slice("words", begin + 1, end - begin))

    return variants.where(spare > 0).select("template", "rank", F.explode(F.transform(F.sequence(F.lit(0), spare), part)).alias("key"))


def _fitting(pairs: DataFrame, variants: DataFrame, fit: float) -> DataFrame:
    """Those (template, rank, first) whose line fits the line of rank ``first``."""
    words = variants.select("template", "words")
    firsts = variants.select(F.col("rank").alias("first"), F.col("words").alias("others"))
    agreeing = F.size(F.filter(F.zip_with("words", "others", lambda a, b: a == b), lambda same: same))
    return pairs.distinct().join(words, "template").join(firsts, "first").where(agreeing >= F.ceil(fit * F.size("words"))).select("template", "rank", "first")


def _shared(posted: DataFrame) -> DataFrame:
    several = posted.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1").select("key")
    return stored(posted.join(several, "key").select("template", "rank", "key"), "line-parts")


def _fitted(lines: DataFrame, templates: DataFrame, fit: float) -> DataFrame:
    """template, leaf and keeper of lines that differ from an earlier template of their leaf but fit it; keeper is its first document.

    A line that is the first under all its keys is a template, and takes the lines that fit it.  This is repeated with the others.
    Once that settles few of them, they are compared in pairs, and each fitting pair becomes a key.
    """
    busy = templates.groupBy("leaf").agg(F.count("*").alias("variants")).where("variants > 1").select("leaf")
    carriers = templates.join(busy, "leaf").select("leaf", "template", F.col("first_doc").alias("doc_id"))
    words = F.split("line", " ")
    variants = (
        lines.join(broadcast_if_small(carriers, MAX_BROADCAST_LINES), ["leaf", "template", "doc_id"])
        .dropDuplicates(["leaf", "template"])
        .select("leaf", "template", F.struct("doc_id", "template").alias("rank"), F.slice(words, LEADING + 1, F.size(words)).alias("words"))
    )
    variants = stored(variants, "line-variants")
    taken = variants.select("template", "rank", F.col("rank").alias("first")).limit(0)
    left, paired = _shared(_segments(variants, fit)), False
    n_left = left.count()
    while n_left:
        ranked = left.join(left.groupBy("key").agg(F.min("rank").alias("first")), "key")
        starts = ranked.groupBy("rank").agg(F.bool_and(F.col("rank") == F.col("first")).alias("starts")).where("starts").select("rank")
        later = ranked.where("rank != first").select("template", "rank", "first")
        found = _fitting(later.join(starts.withColumnRenamed("rank", "first"), "first", "left_semi"), variants, fit)
        found = stored(found.groupBy("template", "rank").agg(F.min("first").alias("first")), "fitted-lines")
        taken = taken.unionByName(found)
        left = _shared(left.join(starts.unionByName(found.select("rank")), "rank", "left_anti"))
        before, n_left = n_left, left.count()
        if n_left > before / 2 and not paired:
            pairs = left.join(left.select("key", F.col("rank").alias("first")), "key").where("first < rank").select("template", "rank", "first")
            pairs = _fitting(pairs, variants, fit).withColumn("key", F.xxhash64("rank", "first"))
            ends = pairs.select(F.explode(F.array("rank", "first")).alias("rank"), "key")
            left, paired = stored(ends.select("rank.template", "rank", "key"), "line-pairs"), True
            n_left = left.count()
    return taken.join(variants.select("leaf", "template"), "template").select("leaf", "template", F.col("first.doc_id").alias("keeper"))


def drop_recurring_lines(docs: DataFrame, min_words: int = 5, fit: float = 0.8) -> DataFrame:
    """The rows of ``docs`` with recurring lines removed from ``text``, and the numbers n_lines, n_dropped and n_left.

    When several documents hold a template, the one with the smallest doc_id keeps it.
    Lines of fewer than ``min_words`` words always stay, and n_left counts the others that stay.  A line fits a
    template of its leaf when the share ``fit`` of the words after the leading ones agrees.  Only the columns
    doc_id and text are looked at and all are returned, so ``docs`` must not already have columns of the three new names.
    Rows that repeat a doc_id count as one document.  A null text stays null and has no lines.
    """
    lines = stored(_lines(docs, min_words), "lines")
    templates = stored(
        lines.groupBy("leaf", "template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc")), "templates"
    )
    fitted = _fitted(lines, templates, fit)
    grouped = templates.join(fitted.withColumn("fits", F.lit(True)), ["leaf", "template"], "left").where("fits or n > 1")
    recurring = grouped.select("leaf", "template", F.when(F.col("fits"), F.col("keeper")).otherwise(F.col("first_doc")).alias("keeper"))
    dropped = (
        lines.join(recurring, ["leaf", "template"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("at").alias("places"))
        .select(F.struct(F.col("doc_id").alias("doc"), "text_key", "places").alias("dropped"))
    )
    # The rows travel as one column, so that their names can't clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("dropped.doc")) & (F.xxhash64("row.text") == F.col("dropped.text_key"))
    # Texts are only split after the join, so that they are shuffled once.
    joined = rows.join(dropped.hint("shuffle_hash"), same, "left").withColumn("all_lines", F.split("row.text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), F.col("dropped.places"))
    rest = F.array_join(F.transform(places, lambda at: F.get("all_lines", at)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(rest)
    lost = F.coalesce(F.array_size("dropped.places"), F.lit(0))
    long_lines = F.array_size(F.filter("all_lines", lambda line: _long_enough(line, min_words)))
    return joined.select(
        *[(text if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns],
        F.coalesce(F.array_size("all_lines"), F.lit(0)).alias("n_lines"),
        lost.alias("n_dropped"),
        (F.coalesce(long_lines, F.lit(0)) - lost).alias("n_left"),
    )


def dedupe_lines(docs: DataFrame, min_words: int = 5, fit: float = 0.8) -> DataFrame:
    """``docs`` without recurring lines, and without the documents that hold nothing but blank lines after that."""
    marked = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    cleaned = drop_recurring_lines(marked, min_words, fit).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return cleaned.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
