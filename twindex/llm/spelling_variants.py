"""Grouping spelling variants: words one letter apart, tied to the commonest form.

Two words are near if one inserted, deleted or replaced letter makes them equal. Each word gives two
disjoint chunks, its halves. One edit changes one of them at most, so the other stands in any near
word of the same length or one more, at its own place or one place on. Every word therefore also gives
its grams at the places where a half of such a word could stand; grams elsewhere can meet nothing.
Chunks are joined with equal grams, and the pairs are checked.

Some halves are shared by a great many words. Their rows are told apart by a half of what remains,
which again holds the edit in one of its halves only, and so on while a group stays crowded. No
near pair is lost, and the pairs to check stay in proportion to the words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twindex import session
from twindex.llm import tables

#: Letters and occurrences that a word needs.
LEAST_LETTERS, LEAST_TIMES = 6, 5
#: A near word is a word's form if it occurs so many times as often.
FORM_RATIO = 5
#: Words that may share a chunk before it is told apart further.
CROWD = 50
LETTERS = "([A-Za-zÀ-ÿ]+)"


def _lower(word: Column) -> Column:
    """Lower-case A-Z alone."""
    slow = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(slow)


def words_of(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the whole texts, A-Z lower-cased: ``doc_id`` and ``word``,
    a row per occurrence. A null text has none; other columns are ignored."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(1))).alias("word"))
    return found.select("doc_id", _lower(F.col("word")).alias("word"))


def _halves(rows: DataFrame) -> DataFrame:
    """Split what remains of each word: one half joins the ``key``, the other is the new ``rest``.

    A word is split as one with ``more`` letters fewer would be, so that it meets those.
    """
    size = F.char_length("rest") - F.col("more")
    first = F.floor(size / 2).cast("int")
    last = (size - first).cast("int")
    chosen = F.explode(F.array(
        F.struct(F.lit("<").alias("side"), F.left("rest", first).alias("chunk"), F.expr("substring(rest, cut + 1)").alias("rest")),
        F.struct(F.lit(">").alias("side"), F.right("rest", last).alias("chunk"), F.left("rest", F.char_length("rest") - last).alias("rest")),
    ))
    split = rows.withColumn("cut", first).select("word", "n", "more", "key", chosen.alias("half"))
    return split.select("word", "n", "more", F.concat("key", "half.side", "half.chunk").alias("key"), "half.rest")


def near_words(vocabulary: DataFrame, folder: str) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and the latter's ``near_n``.

    ``vocabulary`` has distinct words of two letters at least, and their counts ``n``. Results between
    the steps are kept under ``folder``, the shared work folder of this run.
    """
    more = F.explode(F.array(F.lit(0), F.lit(1))).alias("more")
    rows = vocabulary.select("word", "n", more, F.col("word").alias("rest"))
    rows = rows.withColumn("key", (F.char_length("word") - F.col("more")).cast("string"))
    ready = None
    for level in range(64):
        rows = tables.settle(_halves(rows), folder, f"chunks-{level}")
        counts = rows.where("more = 0 and char_length(rest) > 1").groupBy("key").agg(F.count(F.lit(1)).alias("words"))
        crowded = tables.settle(counts.where(F.col("words") > CROWD).select("key"), folder, f"crowded-{level}")
        found = _meet(rows.join(crowded, "key", "left_anti"))
        ready = found if ready is None else ready.unionByName(found)
        if crowded.isEmpty():
            break
        rows = rows.join(crowded, "key", "left_semi")
    return tables.settle(ready.distinct(), folder, "near")  # both halves may have found a pair


def _meet(rows: DataFrame) -> DataFrame:
    """Pairs of near words among those that share a key; a word with one letter more meets
    the shorter ones, and words of one length meet once."""
    chunks = rows.where("more = 0").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = rows.select("key", "more", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = chunks.join(grams, "key").where("(more = 1 or a < b) and levenshtein(a, b, 1) = 1")
    both = F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    ))
    return pairs.select(both.alias("pair")).select("pair.*")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """The last word reached from each by following forms; every pass doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for step in range(64):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.settle(
            roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            folder, f"roots-{step}",
        )
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return roots.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """Tie each word to its commonest spelling.

    ``words`` has a ``word`` per occurrence. Words of at least 6 letters that occur 5 times or more
    count. Returns, for each: ``word``; ``form``, its near word of largest count (the first in code-point
    order of equals), if that occurs at least 5 times as often, else null; ``root``, the last word when
    forms are followed, or the word itself; its count ``n``; ``n_near``, the number of near words;
    and ``form_n``, the form's count. Null words and other columns are ignored.
    """
    folder = session.work_dir(words.sparkSession, "spelling-variants")
    counted = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = tables.settle(counted.where(F.col("n") >= LEAST_TIMES), folder, "vocabulary")
    near = near_words(vocabulary, folder).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    best_n = -F.col("best.less")
    common = best_n >= FORM_RATIO * F.col("n")
    tied = tables.settle(vocabulary.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, best_n).alias("form_n"),
    ), folder, "forms")
    roots = _roots(tied.where("form is not null"), folder)
    return tied.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
