"""Benchmark texts in the corpus, found by a prefix-filtered set join.

Every ``size`` consecutive words of a benchmark item are a window.  A document
that contains a window contains all its shingles, so one of them is enough to
find it: the window's rarest in the corpus.  Documents look up these shingles in
a bit set, and only the places that pass are joined.  The window must then fit
into the document around that place and agree with it word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdpulse.llm.common import bit_set, may_hold, stored
from crowdpulse.sources.tables import read_table

# ASCII letters and digits and everything beyond ASCII make up words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3  # words


def _worded(texts: DataFrame, text: Column) -> DataFrame:
    """Add the ``words`` of a text and ``hashes`` that don't tell cases apart."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")
    return texts.withColumn("words", words).withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word))))


def _shingles(width: int) -> Column:
    """A hash of the ``width`` words from each place on."""
    return F.transform("hashes", lambda word, i: F.xxhash64(
        word, *[F.get("hashes", i + after) for after in range(1, width)]))


def _plain(words: Column) -> Column:
    """Words with one blank between them, A to Z in lower case."""
    return F.translate(F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase)


def _windows(items: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """The windows of all items: ``item, window, words, width, shingles``."""
    rows = _worded(items.select(F.col(id_column).alias("item"), F.col(text_column).alias("text")),
                   F.col("text")).where(F.size("words") > 0)
    width = F.least(F.size("words"), F.lit(SHINGLE))
    of_width = F.lit(None)
    for number in range(1, SHINGLE + 1):
        of_width = F.when(width == number, _shingles(number)).otherwise(of_width)
    rows = rows.select("item", "words", width.alias("width"), of_width.alias("shingles"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    rows = rows.select("item", "words", "width", "shingles", F.explode(starts).alias("start"))
    held = F.slice("words", F.col("start") + 1, F.lit(size))
    return rows.select("item", _plain(held).alias("window"), F.size(held).alias("words"), "width", F.slice(
        "shingles", F.col("start") + 1, F.size(held) - F.col("width") + 1).alias("shingles"))


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 10, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text") -> DataFrame:
    """Where documents contain ``size`` consecutive words of a benchmark item.

    Returns one row per document: the id, ``n_words``, ``spans`` (``start`` and
    ``end`` of every occurrence in words, which may overlap) and ``items``, the
    ids of the items found, sorted as strings.

    Items with fewer words must occur as a whole; those without words never do.
    Case matters beyond A to Z only, and what separates words doesn't matter.
    Null texts have no words.  Items that share an id count as one, and those
    without an id add spans but no item.  Documents with null or repeated ids
    are judged row by row.  Other columns are ignored.
    """
    windows = stored(_windows(items, size, item_column, item_text_column), "benchmark-windows")
    distinct = windows.dropDuplicates(["window"]).select(
        "window", "words", "width", F.posexplode("shingles").alias("offset", "hash"))
    widths = [row["width"] for row in windows.select("width").distinct().collect()] or [SHINGLE]

    # How often each shingle of the benchmark occurs in all documents.
    known = bit_set(distinct.select("hash"), "benchmark-shingles")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    worded = _worded(texts, F.col("text")).withColumn("known", known.scalar())
    counts = [worded.select(F.explode(F.filter(_shingles(width), lambda value: may_hold(
        F.col("known"), value))).alias("hash")).groupBy("hash").agg(F.count("*").alias("number"))
        .withColumn("width", F.lit(width)) for width in widths]
    frequency = counts[0]
    for more in counts[1:]:
        frequency = frequency.unionByName(more)

    # A window with a shingle that no document has can't occur.
    rarest = distinct.join(frequency, ["hash", "width"], "left").groupBy("window", "words", "width").agg(
        F.min(F.struct(F.coalesce("number", F.lit(0)).alias("number"), "hash", "offset")).alias("rarest"))
    prefixes = stored(rarest.where("rarest.number > 0").select(
        "window", "words", "width", "rarest.hash", "rarest.offset"), "rarest-shingles")
    chosen = bit_set(prefixes.select("hash"), "rarest-places")

    # The words around each place that may start a rarest shingle.
    rows = _worded(texts, F.col("text")).withColumns(
        {f"shingles_{width}": _shingles(width) for width in widths} | {"chosen": chosen.scalar()})

    def places(width: int) -> Column:
        held = F.col(f"shingles_{width}")
        last = F.size(held) - width
        some = F.filter(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: may_hold(
            F.col("chosen"), F.get(held, i)))
        found = F.transform(some, lambda i: F.struct(
            F.lit(width).alias("width"), F.get(held, i).alias("hash"), i.alias("place"),
            F.greatest(i - size + width, F.lit(0)).alias("first"), _plain(F.slice(
                "words", F.greatest(i - size + width, F.lit(0)) + 1, F.lit(2 * size - width)))
            .alias("around")))
        return F.when(last >= 0, found).otherwise(F.array().cast(
            "array<struct<width: int, hash: bigint, place: int, first: int, around: string>>"))

    rows = stored(rows.select(
        F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"),
        F.concat(*[places(width) for width in widths]).alias("places")), "leak-candidates")
    start = F.col("place") - F.col("offset")
    candidates = rows.select("row", "n_words", F.inline("places")).join(prefixes, ["hash", "width"])
    fitting = candidates.where((start >= 0) & (start + F.col("words") <= F.col("n_words")))
    same = F.array_join(F.slice(F.split("around", " "), start - F.col("first") + 1, F.col("words")),
                        " ") == F.col("window")
    found = stored(fitting.where(same).select(
        "row", "window", start.alias("start"), (start + F.col("words")).alias("end")), "leaks")

    spans = found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    named = (found.select("row", "window").distinct()
             .join(windows.select("window", F.col("item").cast("string")).distinct(), "window")
             .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return rows.select("row", "id", "n_words").join(spans.join(named, "row"), "row", "left").select(
        F.col("id").alias(id_column), "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def words_hit(spans: Column) -> Column:
    """How many words sorted spans cover, each counted once."""
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    return F.aggregate(spans, nothing, lambda done, span: F.struct(
        (done["hit"] + F.greatest(span["end"] - F.greatest(span["start"], done["reach"]), F.lit(0)))
        .alias("hit"), F.greatest(span["end"], done["reach"]).alias("reach")),
        lambda done: done["hit"].cast("long"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stems from the benchmark, and from which items."""
    found = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", words_hit(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
