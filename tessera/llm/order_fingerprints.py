"""Fingerprint texts by Order MinHash, which sees both what a text holds and in what order.

A text is cut into pieces of up to four characters that never cross white space, and every
two neighbouring pieces form a k-mer.  Equal k-mers are numbered over the whole text, so the
second "of the" differs from the first and no frequent k-mer can fill the sketch.  The 64
with the smallest hashes of k-mer and number are put back into text order, and every two that
then follow each other are hashed together.  An edit changes only the pairs around it, while
a passage that moves or repeats changes them too.

All of it is built-in array functions on one text at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.llm.documents import KEY, with_keys

#: From the 25th character of a run without spaces on, a piece is one character: texts in
#: scripts without spaces then find their k-mers again after an inserted character.
_PIECES = "regexp_extract_all(coalesce({text}, ''), '(?<=\\\\S{{24}})\\\\S|\\\\S{{1,4}}', 0)"
#: All k-mers, equal ones side by side in text order.
_KMERS = """sort_array(transform(pieces, (piece, i) ->
    struct(xxhash64(piece, get(pieces, i + 1)) AS kmer, i AS at)))"""
#: Where each different k-mer starts among them.
_FIRSTS = """filter(transform(kmers, (k, i) ->
    CASE WHEN i = 0 OR k.kmer != get(kmers, i - 1).kmer THEN i END), i -> i IS NOT NULL)"""
#: The smallest hashes of a k-mer and the number of equal ones before it.
_SMALLEST = """slice(sort_array(flatten(transform(firsts, (first, j) -> transform(
    slice(kmers, first + 1, coalesce(get(firsts, j + 1), size(kmers)) - first),
    (k, n) -> struct(xxhash64(k.kmer, n) AS code, k.at AS at))))), 1, 64)"""
_ORDERED = "sort_array(transform(smallest, s -> struct(s.at AS at, s.code AS code)))"
_PAIRS = """array_distinct(transform(slice(ordered, 1, greatest(size(ordered) - 1, 1)), (s, i) ->
    4294967295L & xxhash64(s.code, get(ordered, i + 1).code)))"""


def add_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the hashes of the text's pairs of k-mers, in text order.

    A text of one k-mer has one hash; null texts and those without other characters than
    white space have none.
    """
    kept = docs.columns
    steps = {"pieces": _PIECES.format(text=text), "kmers": _KMERS, "firsts": _FIRSTS,
             "smallest": _SMALLEST, "ordered": _ORDERED, name: _PAIRS}
    for step, expression in steps.items():
        # The k-mers are still needed after their starts are found.
        held = ["kmers"] if step == "firsts" else []
        docs = docs.select(*kept, *held, F.expr(expression).alias(step))
    return docs


def likeness(a: str, b: str) -> Column:
    """Share of all pairs in two sketches that both hold; 1 for two empty ones."""
    return F.expr(f"""CASE WHEN size({a}) + size({b}) = 0 THEN 1D
        ELSE size(array_intersect({a}, {b})) / size(array_union({a}, {b})) END""")


def as_fingerprint(sketch: str) -> Column:
    """A sketch as text: eight hexadecimal digits for each pair."""
    return F.expr(f"array_join(transform({sketch}, x -> lpad(hex(x), 8, '0')), '')")


def _range_of_key(bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most the key, found in two short scans."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    skipped = F.size(F.filter(F.lit(bounds[::step]), lambda b: b <= F.col(KEY)))
    # The bound that ended the first scan lies up to ``step`` places further on.
    return F.transform(F.array(F.greatest(skipped - 1, F.lit(0)) * step), lambda first: (
        first + F.size(F.filter(F.slice(F.lit(bounds), first + 1, F.lit(step)),
                                lambda b: b <= F.col(KEY)))))[0]


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller key.

    The smallest key is followed by the largest.  Documents are dealt out by ``ranges`` of
    keys, several for each shuffle partition so that these come out even, and shuffled once;
    the largest of each range also visits the range above, whose smallest needs it.
    """
    ranges = ranges or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile(
        KEY, [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    place = _range_of_key(sorted({int(b) for b in bounds}))
    # One row per range.
    tops = docs.groupBy(place.alias("of")).agg(F.max(KEY).alias("top"))
    above = Window.orderBy("of")
    visits = tops.select(
        "top", F.coalesce(F.lead("of").over(above), F.min("of").over(Window.partitionBy())
                          ).alias("visited"), F.lead("of").over(above).isNull().alias("wraps"))
    residents = docs.withColumn("at", F.array(F.struct(place.alias("range"), F.lit(0).alias("turn"))))
    placed = (residents.join(F.broadcast(visits), F.col(KEY) == F.col("top"), "left")
              .withColumn("at", F.when(F.col("top").isNull(), F.col("at")).otherwise(F.concat(
                  "at", F.array(F.struct(F.col("visited").alias("range"),
                                         F.when(F.col("wraps"), 2).otherwise(1).alias("turn"))))))
              .select(*docs.columns, F.explode("at").alias("at"))
              .select(*docs.columns, "at.range", "at.turn"))
    order = Window.partitionBy("range").orderBy("turn", F.desc(KEY))
    return (placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter("turn = 0").drop("range", "turn"))


def edit_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare.

    The edited text has the last third of its characters, rounded down, replaced by as many
    from the start of the next document, in descending order of ids.  Returns ``doc_id,
    n_chars, edited_text, fingerprint, edited_fingerprint, near_edited, near_next``: the
    last two are the likeness of the text's fingerprint to that of the edited text and of
    the next document, from 0 to 1.

    A null text counts as empty.  Equal texts have equal fingerprints and likeness 1.  Rows
    that repeat an id, or have none, are documents of their own, ordered by id and text.
    """
    docs = with_keys(docs, doc_id, text).select(
        KEY, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(add_sketch(docs, "text", "sketch"), ["text", "sketch"])
    edited = paired.withColumn("n_chars", F.char_length("text").cast("long")).select(
        "doc_id", "n_chars", "sketch", "next_sketch", F.expr(
            "concat(left(text, int(n_chars - n_chars DIV 3)), left(next_text, int(n_chars DIV 3)))"
        ).alias("edited_text"))
    return add_sketch(edited, "edited_text", "edited_sketch").select(
        "doc_id", "n_chars", "edited_text", as_fingerprint("sketch").alias("fingerprint"),
        as_fingerprint("edited_sketch").alias("edited_fingerprint"),
        likeness("sketch", "edited_sketch").alias("near_edited"),
        likeness("sketch", "next_sketch").alias("near_next"))
