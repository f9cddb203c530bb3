"""License scans with a positional index of rare words, in DataFrame functions alone.

Licenses are known by their names and by passages of their texts. Of each passage the index holds
the words that the fewest documents contain, with their places in it. Every occurrence of such a word
in a document says where the passage would begin. Where several words say the same, give or take a few
words for edits, the passage is taken as found if its key phrase stands there word for word. Names are
short: one rare word tells where a name would begin, and the whole name must stand there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twindex.llm import tables
from twindex.llm.license_texts import LICENSES, WORDINGS, License, Wording

#: Indexed words of a passage, their least length, how many must agree, and by how many words they
#: may differ on where the passage begins.
RARE_WORDS, LEAST_LETTERS, AGREEING, SLACK = 8, 7, 3, 6
#: Everything in ASCII but digits and letters separates words; other characters belong to them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words() -> Column:
    return F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS), "")


def _candidates(wording: Wording) -> set[str]:
    return {w for w in wording.text.split() if len(w) >= LEAST_LETTERS}


def document_counts(docs: DataFrame, licenses: tuple[License, ...], wordings: tuple[Wording, ...]) -> dict[str, int]:
    """How many of ``docs`` contain each word that the index may hold.

    One row per such word reaches the driver, however many documents there are.
    """
    known = sorted({w for x in licenses for w in x.phrase.split()}.union(*map(_candidates, wordings)))
    held = docs.select(F.explode(F.array_intersect(F.transform(_words(), F.lower), F.lit(known))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    return {w: counts.get(w, 0) for w in known}


def scan_licenses(
    docs: DataFrame, licenses: tuple[License, ...] = LICENSES, wordings: tuple[Wording, ...] = WORDINGS
) -> DataFrame:
    """The licenses that each whole text names or quotes.

    Returns for each row ``doc_id``, ``n_words``, ``n_base`` (places where a base phrase
    stands), ``first_word`` and ``last_word`` (the first and last of these places, in
    words from 0, or null), ``base_labels`` and ``labels`` (distinct, sorted and joined by
    commas; empty if there are none) and ``score``, the largest share of a notice or passage
    found in place, 0 without a license. A null text counts as empty. Rows may
    repeat; other columns are ignored.
    """
    counts = document_counts(docs, licenses, wordings)
    rarest = lambda found: sorted(found, key=lambda w: (counts[w], w))
    rare = {x.phrase: rarest(x.phrase.split())[0] for x in licenses}
    postings = F.array(*(_posting(x, rare[x.phrase]) for x in licenses))
    passages = F.array(*map(_passage, wordings))
    indexed = [(w, number) for number, x in enumerate(wordings) for w in rarest(_candidates(x))[:RARE_WORDS]]
    seeds = F.array(*(
        F.struct(F.lit(w).alias("word"), F.lit(number).alias("passage"), F.lit(offset).alias("offset"))
        for w, number in indexed for offset, other in enumerate(wordings[number].text.split()) if other == w
    ))
    anchors = sorted({*rare.values(), *(w for w, _ in indexed)})

    def word(at: Column) -> Column:
        return F.lower(F.get("words", at))

    def in_place(phrase: Column, start: Column) -> Column:
        """How many words of ``phrase`` stand where they would if it began at ``start``."""
        places = F.sequence(F.lit(0), F.size(phrase) - 1)
        return F.size(F.filter(places, lambda k: F.when(start + k >= 0, word(start + k)) == F.get(phrase, k)))

    def stands(phrase: Column, start: Column) -> Column:
        return in_place(phrase, start) == F.size(phrase)

    def at(i: Column) -> Column:
        hits = F.filter(postings, lambda p: (p["anchor"] == word(i)) & stands(p["phrase"], i - p["offset"]))
        return F.transform(
            hits,
            lambda p: F.struct(
                (i - p["offset"]).alias("start"), p["label"].alias("label"), p["base"].alias("base"),
                (in_place(p["notice"], i - p["offset"] - p["lead"]) / F.size(p["notice"])).alias("share"),
            ),
        )

    def begins(i: Column) -> Column:
        """Where passages would begin, by the word at ``i``."""
        hits = F.filter(seeds, lambda p: p["word"] == word(i))
        return F.transform(hits, lambda p: F.struct(p["passage"].alias("passage"), (i - p["offset"]).alias("start")))

    def agreed(begin: Column, i: Column) -> Column:
        """Whether the next places in order, enough of them, are of the same passage and close by."""
        other = F.get("begins", i + (AGREEING - 1))
        return (other["passage"] == begin["passage"]) & (other["start"] - begin["start"] <= SLACK)

    def keyed(begin: Column) -> Column:
        """Whether the passage's key phrase stands about where it should."""
        passage = F.get(passages, begin["passage"])
        about = F.sequence(F.lit(-SLACK), F.lit(2 * SLACK))
        return F.exists(about, lambda d: stands(passage["key"], begin["start"] + passage["key_at"] + d))

    def quoted(begin: Column) -> Column:
        passage = F.get(passages, begin["passage"])
        share = in_place(passage["words"], begin["start"]) / F.size(passage["words"])
        return F.struct(begin["start"].alias("start"), passage["label"].alias("label"), F.lit(False).alias("base"), share.alias("share"))

    rare_places = F.array_compact(F.transform("words", lambda w, i: F.when(F.lower(w).isin(anchors), i)))
    found = docs.select("doc_id", _words().alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        "words", rare_places.alias("places"),
    )
    found = found.select(
        "doc_id", "n_words", "words", F.flatten(F.transform("places", at)).alias("named"),
        F.array_sort(F.flatten(F.transform("places", begins))).alias("begins"),
    )
    texts = F.transform(F.filter(F.filter("begins", agreed), keyed), quoted)
    found = found.select("doc_id", "n_words", F.concat("named", texts).alias("found"))
    base = F.filter("found", lambda x: x["base"])
    return found.select("doc_id", "n_words", "found", base.alias("in_base")).select(
        "doc_id", "n_words",
        F.size("in_base").cast("long").alias("n_base"),
        F.array_min("in_base.start").cast("long").alias("first_word"),
        F.array_max("in_base.start").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("in_base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
    )


def _posting(item: License, anchor: str) -> Column:
    phrase, notice = item.phrase.split(), item.notice.split()
    lead = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
    return F.struct(
        F.lit(anchor).alias("anchor"), F.lit(phrase.index(anchor)).alias("offset"), F.lit(phrase).alias("phrase"),
        F.lit(notice).alias("notice"), F.lit(lead).alias("lead"),
        F.lit(item.label).alias("label"), F.lit(item.base).alias("base"),
    )


def _passage(wording: Wording) -> Column:
    """A passage's words, and its key phrase with its place among them."""
    found, key = wording.text.split(), wording.key.split()
    key_at = next(i for i in range(len(found)) if found[i : i + len(key)] == key)
    return F.struct(F.lit(wording.label).alias("label"), F.lit(found).alias("words"), F.lit(key).alias("key"), F.lit(key_at).alias("key_at"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in all stored documents."""
    return scan_licenses(tables.read(spark, tables_dir, "documents"))
