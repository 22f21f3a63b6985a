"""I-Match document fingerprints over randomised lexicons.

Only terms within a band of inverse document frequency count: very common terms
say little, and very rare ones are often noise.  Each document's distinct terms
in the band are sorted and hashed once per lexicon, and every lexicon is a
random subset of the band.  A document and its edited copy agree on those
lexicons that the edit left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdpulse.llm.common import BLANKS, stored

# A lexicon of level k keeps one term in RATES[k]; long texts are told apart by
# the sparse levels and short ones by the dense levels.
RATES = (8, 32, 128, 512)
PER_LEVEL = 8
DIGITS = 8
NOTHING = "-" * DIGITS
LEXICON_BITS = 24  # the lexicon takes 2 MB, whatever the input


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), BLANKS)
    return F.transform(F.array_distinct(F.array_remove(words, "")), lambda w: F.xxhash64(w))


def build_lexicon(docs: DataFrame, text_column: str = "text", least: float = 0.0005,
                  most: float = 0.2) -> DataFrame:
    """Terms used by a share of the documents between ``least`` and ``most``.

    Frequencies cover all rows.  Terms of one document only are left out.  The
    lexicon can't outgrow the average number of distinct terms in a document
    divided by ``least``, however many documents there are.

    Returns one row with ``bits``: a bit set of ``2**LEXICON_BITS`` places, in
    words of 64 bits, where the place of a term is the start of its hash.
    """
    rows = docs.count()
    terms = (docs.select(F.explode(distinct_terms(F.col(text_column))).alias("term"))
             .groupBy("term").agg(F.count("*").alias("rows"))
             .where(F.col("rows").between(max(2, least * rows), max(2, most * rows))))
    bit = F.lit(1).cast("long")
    held = terms.groupBy(_word(F.col("term")).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", bit, _place(F.col("term")))).alias("bits"))
    # Words without a term are zero, so that a word's number is its index.
    words = (docs.sparkSession.range(1 << LEXICON_BITS - 6).select(F.col("id").cast("int").alias("word"))
             .join(held, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits")))
    return stored(words.agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("words"))
                  .select(F.col("words.bits").alias("bits")), "lexicon")


def _word(term: Column) -> Column:
    """The word of the lexicon's bit set that holds a term."""
    return F.shiftrightunsigned(term, 64 - LEXICON_BITS + 6).cast("int")


def _place(term: Column) -> Column:
    """The bit of a term within its word."""
    return F.shiftrightunsigned(term, 64 - LEXICON_BITS).bitwiseAND(F.lit(63)).cast("int")


def _in_lexicon(terms: Column, bits: Column) -> Column:
    """Those of the terms that the lexicon's bit set holds, sorted."""
    return F.sort_array(F.filter(terms, lambda term: F.call_function(
        "shiftright", F.get(bits, _word(term)), _place(term)).bitwiseAND(F.lit(1)) == 1))


def _digests(terms: Column) -> Column:
    """One short hash for each lexicon, of the sorted terms that are in it."""
    def chosen(level: int, number: int) -> Column:
        # Terms are hashes, so any of their bits are as good as random.
        return F.filter(terms, lambda term: F.shiftrightunsigned(term, 10 * level).bitwiseAND(
            F.lit(RATES[level] - 1)) == number)

    subsets = F.array(*[chosen(level, number) for level in range(len(RATES))
                        for number in range(PER_LEVEL)])
    return F.array_join(F.transform(subsets, lambda subset: F.when(
        F.size(subset) > 0, F.substring(_hashed(subset), 1, DIGITS)).otherwise(NOTHING)), "")


def _hashed(terms: Column) -> Column:
    return F.md5(F.array_join(terms.cast("array<string>"), " ").cast("binary"))


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame, **columns: str) -> DataFrame:
    """Add fingerprints of text columns: ``name="text column"`` adds ``name``.

    A fingerprint holds one hash per lexicon, or dashes where the text has no
    term of it, and ends with a hash of all terms in the band (of the whole
    text if there is none).  Equal texts have equal fingerprints.  A null text
    counts as empty.  Each row is fingerprinted on its own, without a shuffle.
    """
    # Separate steps, so that the terms of a text are looked up once.
    for name, text in columns.items():
        found = texts.withColumn("_bits", lexicon.scalar()).withColumn(
            "_terms", _in_lexicon(distinct_terms(F.col(text)), F.col("_bits")))
        whole = F.when(F.size("_terms") > 0, _hashed(F.col("_terms"))).otherwise(
            F.md5(F.coalesce(text, F.lit("")).cast("binary")))
        texts = found.withColumn(name, F.concat(_digests(F.col("_terms")), whole)).drop("_terms", "_bits")
    return texts


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1.

    Equal fingerprints have likeness 1.  Otherwise it is the best level's share
    of agreeing lexicons among those that either text has terms of, where
    levels with few such lexicons count for less.
    """
    levels = []
    for level in range(len(RATES)):
        agree, used = F.lit(0), F.lit(0)
        for i in range(PER_LEVEL):
            start = 1 + (level * PER_LEVEL + i) * DIGITS
            a, b = F.substring(one, start, DIGITS), F.substring(other, start, DIGITS)
            some = (a != NOTHING) | (b != NOTHING)
            agree += F.when(some & (a == b), 1).otherwise(0)
            used += F.when(some, 1).otherwise(0)
        levels.append(agree / F.greatest(used, F.lit(PER_LEVEL // 2)))
    return F.when(one == other, 1.0).otherwise(F.least(F.greatest(*levels), F.lit(1.0)))
