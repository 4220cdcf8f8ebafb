"""Find credentials in texts, and tell live-looking ones from widely copied examples by who owns them.

Three kinds are always reported: values assigned to a telling name,
access key ids and long hexadecimal numbers.  Further random-looking strings
(``loose``) are only candidates.  Every candidate value is hashed and counted over
the whole corpus by the distinct repositories and owners it occurs with: a value
that more than ``OWNERS`` owners have is an example that people copy, one of few
owners looks live.  Only live-looking ``loose`` strings are reported.

All of it is DataFrame expressions, and only rows with candidates are shuffled,
without their texts.  Values that make up a thousandth of all finds or more are
judged by a broadcast table, which has a thousand rows at most, so no shuffled
key is hot.

Rows: a NULL or empty text has no finds.  Repeated rows are each reported.  A
missing repository or owner counts as one more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqstats.llm.batches import saved

# The letters looked for first only save time.
ASSIGNED = r"""(?i)(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}", "loose": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{20,}+"}
#: Kinds of finds, in the order in which those at the same place are listed.
KINDS = list(PATTERNS)
#: Shortest assigned value that counts.
LEAST_VALUE = 6
#: A value that more owners have is a copied example.
OWNERS = 3


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: (kind, gap, value); ``gap`` is the length of the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    zipped = F.zip_with(found, F.split(text, pattern), lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).cast("long").alias("gap"), value.alias("value")
    ))
    # The last gap is the text after the last match.
    return F.when(F.size(found) > 0, F.filter(zipped, lambda m: m["value"].isNotNull())).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    """Letters and digits that take turns, few separators and many different characters: no word, path, date or number."""
    separators = F.length(value) - F.length(F.translate(value, "_+/=-", ""))
    return (
        value.rlike("[A-Za-z]") & (F.regexp_count(value, F.lit("[0-9]+")) >= 3) & (10 * separators <= F.length(value))
        & (F.size(F.array_distinct(F.split(value, ""))) >= 10)
    )


def placed(found: DataFrame) -> DataFrame:
    """Candidates with their places: (row, repository, owner, kind, start, end, value) from (row, repository, owner, matches).

    Places are code points from 0, the end exclusive.
    """
    found = found.select("row", "repository", "owner", F.posexplode("matches").alias("nth", "m")).select("*", "m.*").drop("m")
    upto = Window.partitionBy("row", "kind").orderBy("nth")
    found = found.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(upto)).withColumn("start", F.col("end") - F.length("value"))
    assigned, loose = F.col("kind") == KINDS.index("assign"), F.col("kind") == KINDS.index("loose")
    found = found.withColumn("value", F.when(assigned, F.regexp_extract("value", ASSIGNED, 2)).otherwise(F.col("value")))
    found = found.filter(~assigned | (F.length("value") >= LEAST_VALUE)).filter(~loose | _looks_random(F.col("value")))
    # A loose string that touches a find of another kind is part of it.
    by_start = Window.partitionBy("row").orderBy("start", "kind")
    before = F.max(F.when(~loose, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(~loose, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return found.withColumn("apart", apart).filter(~loose | F.col("apart")).drop("apart", "gap", "nth")


def ownership(found: DataFrame) -> DataFrame:
    """Per value hash the number of its finds, distinct repositories and distinct owners: (hash, n, repositories, owners)."""
    # Structs let a missing repository or owner count.
    per_place = found.groupBy("hash", "repository", "owner").agg(F.count(F.lit(1)).alias("n"))
    return per_place.groupBy("hash").agg(
        F.sum("n").alias("n"), F.count_distinct(F.struct("repository")).alias("repositories"), F.count_distinct(F.struct("owner")).alias("owners")
    )


def _judged(found: DataFrame) -> DataFrame:
    """Finds with the repositories and owners of their values."""
    known = saved(ownership(found), "secret-ownership")
    total = known.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * 1000 >= total
    hot, rest = F.broadcast(known.filter(frequent).drop("n")), known.filter(~frequent).drop("n")
    return found.join(hot, "hash").unionByName(found.join(hot, "hash", "left_anti").join(rest, "hash"))


def scan(docs: DataFrame, repository: Column, owner: Column, text: str = "text") -> DataFrame:
    """Per document: (columns, finds).

    ``columns`` holds all columns of ``docs`` but the text.  ``finds`` lists (start,
    kind, end, hash, repositories, owners, live) by place; ``kind`` is the place
    in ``KINDS``.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    matches = F.concat(*[_matches(content, kind, PATTERNS[name]) for kind, name in enumerate(KINDS)])
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    rows = docs.select(others.alias("columns"), repository.alias("repository"), owner.alias("owner"), matches.alias("matches"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    found = saved(placed(rows).withColumn("hash", F.xxhash64("value")).drop("value"), "secret-places")
    live = F.col("owners") <= OWNERS
    reported = _judged(found).filter((F.col("kind") != KINDS.index("loose")) | live)
    one = F.struct("start", "kind", "end", "hash", "repositories", "owners", live.alias("live"))
    finds = reported.groupBy("row").agg(F.sort_array(F.collect_list(one)).alias("finds"))
    none = F.array().cast(finds.schema["finds"].dataType)
    return rows.select("row", "columns").join(finds, "row", "left").select("columns", F.coalesce("finds", none).alias("finds"))


def listed(finds: Column) -> Column:
    """Finds as text: ``kind:start:end`` by place, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", F.get(names, f["kind"]), f["start"], f["end"])), ",")
