"""Find benchmark passages in documents with a positional inverted index.

Postings (term, document, position) are stored for every benchmark term. A window of
consecutive benchmark words can only occur where its rarest terms line up, so the
lists of its two rarest terms are shifted by their place in the item and intersected
first; the documents that remain are checked word by word. Everything here is a
DataFrame expression, so the whole search runs inside Spark's own operators.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangeforge.llm.common import stored

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def index_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _GAPS, -1), "")


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """Occurrences of every ``window`` consecutive item words in every document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. An item with fewer words is one window; a null or wordless
    text has none. Returns every document row once, with ``doc_id``, ``n_words`` and
    two arrays of (item_id, position, length): ``exact`` has the places where a whole
    window occurs in order, ``near`` those where all its words stand within ``slack``
    words of their places, in any order, without an exact match there.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    passages = stored(
        items.select("item_id", index_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0),
        "items",
    )
    terms = stored(passages.select(F.explode(F.transform("item_words", lambda w: F.xxhash64(w))).alias("term")).distinct(), "terms")
    postings = stored(
        texts.where("doc_id IS NOT NULL")
        .select("doc_id", F.posexplode(index_words(F.col("text"))).alias("position", "word"))
        .select(F.xxhash64("word").alias("term"), "doc_id", "position")
        .join(terms, "term", "left_semi"),
        "postings",
    )
    found = stored(_candidates(postings, passages, window, slack), "candidates")
    # Generating the words as a row splits each text once; a plain column would be split again at every use.
    words = F.explode(F.array(index_words(F.col("text")))).alias("words")
    joined = texts.join(found, "doc_id", "left").select("doc_id", "candidates", words)
    return stored(joined.select("doc_id", F.size("words").cast("long").alias("n_words"), *_verified(window, slack)), "passages")


def _candidates(postings: DataFrame, passages: DataFrame, window: int, slack: int) -> DataFrame:
    """Alignments (item, shift) per document on which the two rarest terms of a window agree."""
    counts = postings.groupBy("term").count()
    length = F.least(F.size("item_words"), F.lit(window))
    starts = passages.select("item_id", "item_words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("item_words") - length)).alias("start"))
    places = starts.select(
        "item_id", "start", "length", F.posexplode(F.slice("item_words", F.col("start") + 1, F.col("length"))).alias("offset", "word")
    ).select("item_id", "start", "length", (F.col("start") + F.col("offset")).alias("place"), F.xxhash64("word").alias("term"))
    ranked = places.join(counts, "term").groupBy("item_id", "start", "length").agg(F.array_sort(F.collect_list(F.struct("count", "place", "term"))).alias("rarest"))
    # A window with a term that no document holds has fewer rows than words and can't occur.
    complete = ranked.where(F.size("rarest") == F.col("length"))
    first, second = F.col("rarest")[0], F.element_at("rarest", F.least(F.size("rarest"), F.lit(2)))
    seeds = complete.select(
        "item_id",
        F.explode(
            F.array(
                F.struct(first["term"].alias("term"), first["place"].alias("place"), F.lit(True).alias("is_first"), (F.size("rarest") == 1).alias("is_second")),
                F.struct(second["term"].alias("term"), second["place"].alias("place"), (F.size("rarest") == 1).alias("is_first"), F.lit(True).alias("is_second")),
            )
        ).alias("seed"),
    )
    seeds = seeds.groupBy("item_id", "seed.term", "seed.place").agg(F.max("seed.is_first").alias("is_first"), F.max("seed.is_second").alias("is_second"))
    shifted = postings.join(stored(seeds, "seeds"), "term").select("doc_id", "item_id", (F.col("position") - F.col("place")).alias("shift"), "is_first", "is_second")
    # Two grids of cells, half a cell apart: shifts that differ by at most the slack share a cell of one of them.
    width = max(1, 2 * slack)
    cells = [F.struct(F.lit(g).alias("grid"), F.floor((F.col("shift") + g * slack) / width).alias("cell")) for g in range(2 if slack else 1)]
    agreed = (
        shifted.withColumn("cell", F.explode(F.array(*cells)))
        .groupBy("doc_id", "item_id", "cell")
        .agg(F.collect_set(F.when(F.col("is_first"), F.col("shift"))).alias("shifts"), F.max("is_first").alias("one"), F.max("is_second").alias("two"))
        .where("one AND two")
    )
    alignments = agreed.select("doc_id", "item_id", F.explode("shifts").alias("shift")).distinct()
    return alignments.join(passages, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "item_words")).alias("candidates"))


def _verified(window: int, slack: int) -> tuple[Column, Column]:
    words = F.col("words")

    def occurrences(candidate: Column, test) -> Column:
        item, shift = candidate["item_words"], candidate["shift"]
        length = F.least(F.size(item), F.lit(window))
        starts = F.sequence(F.lit(0), F.size(item) - length)
        found = F.filter(starts, lambda start: test(item, start, shift + start, length))
        return F.transform(found, lambda start: F.struct(candidate["item_id"].alias("item_id"), (shift + start).alias("position"), length.alias("length")))

    def exact(item: Column, start: Column, at: Column, length: Column) -> Column:
        inside = (at >= 0) & (at + length <= F.size(words))
        return F.when(inside, F.slice(words, F.greatest(at, F.lit(0)) + 1, length) == F.slice(item, start + 1, length)).otherwise(False)

    def near(item: Column, start: Column, at: Column, length: Column) -> Column:
        around = F.slice(words, F.greatest(at - slack, F.lit(0)) + 1, length + F.least(at, F.lit(slack)) + slack)
        all_there = F.size(F.array_except(F.slice(item, start + 1, length), around)) == 0
        return F.when(at + length > 0, all_there & ~exact(item, start, at, length)).otherwise(False)

    def all_of(test) -> Column:
        return F.coalesce(F.array_distinct(F.flatten(F.transform("candidates", lambda c: occurrences(c, test)))), F.array())

    return all_of(exact).alias("exact"), (all_of(near) if slack else F.slice(all_of(exact), 1, 0)).alias("near")


def overlap_report(passages: DataFrame) -> DataFrame:
    """Per document: words, words inside exact passages, the items they come from, and
    the number of items that only come near.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids as strings, sorted) and
    ``n_near_items``.
    """
    covered = F.array_distinct(F.flatten(F.transform("exact", lambda m: F.sequence(m["position"], m["position"] + m["length"] - 1))))
    items = F.array_sort(F.array_distinct(F.transform("exact", lambda m: m["item_id"].cast("string"))))
    near = F.array_distinct(F.transform("near", lambda m: m["item_id"].cast("string")))
    return passages.select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items"), F.size(F.array_except(near, items)).cast("long").alias("n_near_items")
    )
