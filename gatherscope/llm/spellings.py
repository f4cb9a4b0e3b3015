"""Group words that are spelling variants of more common ones.

Two words are near each other when one inserted, deleted or replaced letter
turns one into the other.  Seen as sets of letters, with repeated letters
numbered, near words differ in at most two members.  So if all possible members
are dealt to four parts, near words agree on two of them, and each pair of parts
gives an exact signature under which they meet.  The signature also holds the
length of the shorter word and the half that the two have in common, as one edit leaves the first or the
second half as it is.  Words that meet are then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherscope.llm.shared import ascii_lower, stored

LETTERS = r"A-Za-zÀ-ÿ"
PARTS = 4
#: Words under one signature that are compared with each other; more are first split by what is left of them without one letter.
MOST_COMPARED = 200


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) of the lower-cased words of ``text``: runs of Latin letters as long and as frequent as asked for."""
    runs = F.regexp_extract_all("text", F.lit(f"([{LETTERS}]{{{least_length},}}+)"), F.lit(1))
    # Only A-Z are lower-cased, which is done once for each way of writing.
    written = docs.select(F.explode(runs).alias("written")).groupBy("written").agg(F.count("*").alias("n"))
    return written.groupBy(ascii_lower(F.col("written")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _letter_parts(word: Column) -> list[Column]:
    """The word's letters, sorted and with repeats numbered, dealt to ``PARTS`` parts."""
    letters = F.array_sort(F.split(word, ""))
    members = F.transform(letters, lambda letter, at: F.concat(letter, at - F.array_position(letters, letter)))
    return [F.array_join(F.filter(members, lambda m: F.pmod(F.xxhash64(m), F.lit(PARTS)) == part), "") for part in range(PARTS)]


def signatures(words: DataFrame) -> DataFrame:
    """(key, shorter, word, n): each word under its signatures, both as the shorter (or equally long) and as the longer of two."""
    parts = words.select("word", "n", F.length("word").alias("length"), F.array(*_letter_parts(F.col("word"))).alias("parts"))
    roles = F.explode(F.array(F.col("length"), F.col("length") - 1)).alias("shorter")
    half = F.floor(F.col("shorter") / 2).cast("int")
    halves = F.array(
        F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
        F.concat(F.lit(">"), F.substring("word", F.col("length") - F.col("shorter") + half + 1, F.col("shorter") - half)),
    )
    kept = parts.select("*", roles).select("*", F.explode(halves).alias("half"))
    keys = [
        F.xxhash64(F.lit(f"{a}{b}"), F.col("parts")[a], F.col("parts")[b], "shorter", "half") for a, b in combinations(range(PARTS), 2)
    ]
    return kept.select(F.explode(F.array(*keys)).alias("key"), "shorter", "word", "n")


def _split_by_rest(crowded: DataFrame) -> DataFrame:
    """Crowded signatures split so that only words meet that are equal once a letter is left out of one or both."""
    places = F.sequence(F.lit(1), F.length("word"))
    rests = F.transform(places, lambda at: F.concat(F.substring("word", F.lit(1), at - 1), F.substring("word", at + 1, F.length("word"))))
    numbered = F.zip_with(places, rests, lambda at, rest: F.concat(at, F.lit(" "), rest))
    rest = F.when(F.length("word") > F.col("shorter"), rests).otherwise(F.concat(F.array("word"), numbered))
    return crowded.select("key", "word", "n", F.explode(F.array_distinct(rest)).alias("rest")).select(
        F.xxhash64("key", "rest").alias("key"), "word", "n"
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n), in both directions, of words that differ by exactly one inserted, deleted or replaced letter."""
    posted = stored(signatures(words), "spelling-signatures")
    crowded = posted.groupBy("key").agg(F.count("*").alias("words")).where(F.col("words") > MOST_COMPARED).select("key")
    crowded = stored(crowded, "crowded-signatures")
    meeting = posted.select("key", "word", "n")
    if not crowded.isEmpty():
        split = _split_by_rest(posted.join(crowded, "key"))
        meeting = meeting.join(crowded, "key", "left_anti").unionByName(split)
    others = meeting.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = meeting.join(others, "key").where((F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    turned = pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select("word", "other", "other_n").unionByName(turned)


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of the words in ``forms`` (word, form): where following forms ends.

    Every word takes the root of its root, which doubles the steps followed each time.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = roots.join(further, "root", "left")
        if jumped.where("further is not null").isEmpty():
            return roots
        roots = stored(jumped.select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word in the ``text`` of ``docs``.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``least_length`` letters and ``least_count``
    occurrences (n).  ``form`` is the most frequent of its n_near near words (of equally frequent ones the first in code-point
    order), if it occurs at least ``times`` times as often; null otherwise.  ``root`` is reached by following forms, and
    is the word itself if it has none.  Null texts have no words, repeated rows count each time, and other columns are not looked at.
    """
    words = stored(word_counts(docs, least_length, least_count), "word-counts")
    # Of equally frequent words the smallest wins, so the count is turned round and the least pair taken.
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form"))).alias("best")
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    judged = words.join(found, "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    common = F.col("form_n") >= times * F.col("n")
    judged = judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"),
    )
    judged = stored(judged, "word-forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
