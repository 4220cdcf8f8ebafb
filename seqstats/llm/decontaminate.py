"""Find benchmark passages inside documents by winnowed fingerprints.

A benchmark item contaminates a document through *windows*: ``WINDOW``
consecutive words of the item (the whole item when it is shorter).  Every
document word inside an occurrence of a window is *hit*.

Winnowing keeps, for every run of ``SPAN`` consecutive grams of ``GRAM``
words, the gram with the smallest hash.  Two texts that share ``WINDOW`` words
share such a run and keep the same gram of it, so joining the kept grams finds
every shared window, though only about one gram in five takes part.  A joined
gram fixes how the item lies on the document; the hit is then extended by
comparing the words themselves along that alignment.

Items shorter than a window are found through one anchor word each (their
longest), joined with all words of the documents in the same way.

All of it is DataFrame expressions.  Rows: a NULL or wordless text has no
words, no hits and is never contaminated.  Repeated rows are judged alike,
each on its own; rows that share an id but not their text are kept apart.
Items without words contaminate nothing; windows of an item whose id is NULL
hit words but are neither counted nor listed.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqstats.llm.batches import small
from seqstats.sources.paths import scratch_root

WINDOW = 13
GRAM = 4
SPAN = WINDOW - GRAM + 1

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but ASCII letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A kept gram is one long: hash bits above, its position below.  A text has at most 2^31 bytes, hence fewer than 2^30 words.
_AT = (1 << 30) - 1


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters keep their case.  NULL has none."""
    return F.coalesce(F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), ""), F.array().cast("array<string>"))


def _paired(df: DataFrame, column: str, step: int, combine) -> DataFrame:
    """Replace each element of an array column by its combination with the element ``step`` places on."""
    later = F.slice(column, F.lit(step + 1), F.lit(_AT))
    return df.withColumn(column, F.zip_with(column, later, combine))


def winnow(df: DataFrame, ws: str, into: str) -> DataFrame:
    """Replace word array ``ws`` by the array ``into`` of its kept grams (hash bits and position in one long).

    Grams and window minima are built by doubling, one array pass per step.
    Near the end of a text shorter grams and windows add a few kept grams;
    they can only lead to comparisons that find nothing.
    """
    df = _paired(df.withColumnRenamed(ws, into), into, 1, lambda a, b: F.xxhash64(a, b))
    df = _paired(df, into, 2, lambda a, b: F.xxhash64(a, b))
    df = df.withColumn(into, F.transform(into, lambda h, i: h.bitwiseAND(F.lit(~_AT)).bitwiseOR(i)))
    for step in (1, 2, 4, SPAN - 8):
        df = _paired(df, into, step, lambda a, b: F.least(a, b))
    return df.withColumn(into, F.array_distinct(into))


def _gram(kept: Column) -> Column:
    return kept.bitwiseAND(F.lit(~_AT))


def _at(kept: Column) -> Column:
    return kept.bitwiseAND(F.lit(_AT)).cast("int")


def _items(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """Distinct items with words: (item, item_words, window)."""
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("item_words")).distinct()
    return items.filter(F.size("item_words") > 0).withColumn("window", F.least(F.size("item_words"), F.lit(WINDOW)))


def _extended(alignments: DataFrame) -> DataFrame:
    """Document words hit along each alignment: adds ``hit``, the positions inside occurrences of whole windows.

    ``shift`` is the document position (from 0) of the item's first word; it may be negative.
    """
    first = F.greatest(F.col("shift"), F.lit(0))
    skipped = F.greatest(-F.col("shift"), F.lit(0))
    lain = alignments.withColumn("first", first).withColumn(
        "same",
        F.zip_with(
            F.slice("doc_words", first + 1, F.size("item_words") - skipped),
            F.slice("item_words", skipped + 1, F.size("item_words")),
            lambda a, b: a.eqNullSafe(b),
        ),
    )
    starts = F.when(
        F.size("same") >= F.col("window"),
        F.filter(
            F.sequence(F.lit(1), F.size("same") - F.col("window") + 1),
            lambda s: ~F.array_contains(F.slice("same", s, F.col("window")), False),
        ),
    )
    lain = lain.withColumn("starts", starts)
    within = F.flatten(F.transform("starts", lambda s: F.sequence(s - 1, s + F.col("window") - 2)))
    return lain.withColumn("hit", F.transform(F.array_distinct(within), lambda p: p + F.col("first")))


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Per document row: (doc_id, text_key, n_words, n_hit, items).

    ``text_key`` is the 64-bit hash of the text; ``items`` holds the sorted ids (as strings) of items with an
    occurring window, and ``n_hit`` the number of distinct document words inside such windows.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    items = _items(benchmark, item_id, item_text).checkpoint()
    grams = (
        winnow(items.filter(F.col("window") == WINDOW).select("item", "item_words", F.col("item_words").alias("ws")), "ws", "kept")
        .select("item", "item_words", F.explode_outer("kept").alias("kept"))
        .select(_gram(F.col("kept")).alias("gram"), "item", F.xxhash64("item_words").alias("item_key"), _at(F.col("kept")).alias("item_at"))
        .checkpoint()
    )
    # Structs compare NULL fields as equal, so documents without an id are joined too.
    key = F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"))
    keyed = docs.select(key.alias("doc"), F.col(text).alias("text"))

    tokens = keyed.select("doc", words(F.col("text")).alias("ws"))
    kept = winnow(tokens.select("doc", F.size("ws").cast("long").alias("n_words"), "ws"), "ws", "kept")
    kept = kept.select("doc", "n_words", F.posexplode_outer("kept").alias("nth", "kept"))
    known = grams.select("gram", F.lit(True).alias("known")).distinct()
    # The first row of every document and every row whose gram is in the benchmark: narrow, and computed once.
    found = (
        kept.withColumn("gram", _gram(F.col("kept"))).join(small(known, grams.count()), "gram", "left")
        .filter((F.coalesce(F.col("nth"), F.lit(0)) == 0) | F.col("known"))
        .select("doc", "n_words", "nth", "known", "gram", _at(F.col("kept")).alias("at"))
        .checkpoint()
    )
    seeds = found.filter("known").join(grams, "gram").select("doc", "item", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))

    anchors = items.filter(F.col("window") < WINDOW).select(
        "item", F.xxhash64("item_words").alias("item_key"), "item_words",
        F.array_max(F.transform("item_words", lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"].alias("word"),
    )
    n_anchors = anchors.count()
    if n_anchors:
        anchors = anchors.withColumn("item_at", (F.array_position("item_words", F.col("word")) - 1).cast("int")).drop("item_words")
        placed = tokens.select("doc", F.posexplode_outer("ws").alias("at", "word")).join(small(anchors, n_anchors), "word")
        seeds = seeds.unionByName(placed.select("doc", "item", "item_key", (F.col("at") - F.col("item_at")).alias("shift")))

    seeds = seeds.distinct()
    whole = keyed.join(seeds.select("doc").distinct(), "doc", "left_semi").distinct()
    whole = whole.select("doc", words(F.col("text")).alias("doc_words"))
    long_items = items.select(F.xxhash64("item_words").alias("item_key"), "item_words", "window").distinct()
    aligned = seeds.join(long_items, "item_key").join(whole, "doc")
    hits = _extended(aligned).filter(F.size("hit") > 0).select("doc", "item", "hit").checkpoint()
    n_hit = hits.select("doc", F.explode("hit").alias("at")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = hits.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    rows = found.filter(F.coalesce(F.col("nth"), F.lit(0)) == 0).select("doc", "n_words")
    return (
        rows.join(n_hit, "doc", "left").join(named, "doc", "left")
        .select(
            "doc.doc_id", "doc.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Contaminated: at least a twentieth of the words, and at least one, lies in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
