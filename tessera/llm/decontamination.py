"""Find documents that hold benchmark questions, also ones with other numbers or names.

Texts become templates: numbers, names and units turn into typed placeholders, case and
punctuation go.  Windows of template words are hashed and joined with those of the
benchmark, and so are windows with the names left in, as text in capitals or in small
letters does not show its names.  Windows of one question count together where they stand
close to each other in a document, so words may have come in or gone between them.  Names
must match one to one: a question about "Ann and Bob" may come back about "Eve and Dan".
Windows around a name that breaks this do not count; the others do.  Numbers and units may
change freely, since one number can play two roles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.documents import KEY, save, with_keys

NUMBER, NAME, UNIT = "0", "①", "②"
_UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l kb mb gb s sec min h hr hours minutes "
          "seconds days weeks months years percent dollars euros usd eur").replace(" ", "|")
#: Benchmark windows up to which they are sent to every task (16 bytes each).
_BROADCAST = 1_000_000


def _words(text: Column) -> Column:
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]+", "")
    return F.split(F.trim(F.regexp_replace(plain, r"\s+", " ")), " ")


def plain_words(text: str) -> Column:
    """The words themselves, in step with ``marked_words``."""
    return _words(F.coalesce(text, F.lit("")))


def marked_words(text: str) -> Column:
    """A text's words with placeholders for numbers and units, and ``NAME`` before each name.
    A capital after a word in small letters starts a name; a unit follows a number."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")),
                              r"\p{Lu}(?<=[\p{Ll},;]\s{1,3}.)", f"{NAME}$0")
    plain = F.regexp_replace(F.lower(marked), r"[^\p{L}\p{N}\s]+", "")
    numbered = F.regexp_replace(F.regexp_replace(plain, "[0-9]+", NUMBER), r"\s+", " ")
    return F.split(F.trim(F.regexp_replace(
        numbered, rf"(?<=0 ?){NAME}?(?:{_UNITS})(?![\p{{L}}\p{{N}}])", UNIT)), " ")


def _joined(hashes: str, step: int) -> Column:
    """Each hash together with the one ``step`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def _windows(texts: DataFrame, width: int, *kept: str) -> DataFrame:
    """``kept, at, hash`` for every run of ``width`` words in ``marked``.

    Where names are marked depends on the letter case around them, so a run with names has
    two hashes: with the names themselves and with placeholders in their stead.
    """
    hashed = texts.select(
        *kept, F.transform("marked", lambda w: F.xxhash64(F.ltrim(w, F.lit(NAME)))).alias("as_is"),
        F.transform("marked", lambda w: F.xxhash64(
            F.when(w.startswith(NAME), NAME).otherwise(w))).alias("template"))
    done = 1
    while done < width:
        step = min(done, width - done)
        hashed = hashed.select(*kept, *[_joined(c, step).alias(c) for c in ("as_is", "template")])
        done += step
    full = F.greatest(F.size("as_is") - width + 1, F.lit(0))
    hashed = hashed.select(*kept, *[F.slice(c, 1, full).alias(c) for c in ("as_is", "template")])
    both = F.concat("as_is", F.transform("template", lambda h, i: F.nullif(h, F.get("as_is", i))))
    return (hashed.select(*kept, F.size("as_is").alias("n"), F.posexplode(both).alias("at", "hash"))
            .filter("hash IS NOT NULL").select(*kept, (F.col("at") % F.col("n")).alias("at"), "hash"))


def _agreeing(compared: DataFrame) -> DataFrame:
    """Leave in ``matches`` the windows whose names match those of the item one to one.

    Of two pairs of names that contradict each other, an unchanged name wins, then the pair
    that more windows hold.  A window of placeholders alone tells little about a question,
    so there numbers and units must match one to one as well.
    """
    names = F.transform(F.filter(F.flatten("matches.words"), lambda w: w["kind"].startswith(NAME)),
                        lambda w: F.struct(w["a"].alias("a"), w["b"].alias("b")))
    ranked = F.transform(F.array_distinct("names"), lambda p: F.struct(
        (p["a"] == p["b"]).alias("same"), F.size(F.filter("names", lambda q: q == p)).alias("n"),
        p["a"].alias("a"), p["b"].alias("b")))
    beaten = F.filter("ranked", lambda p: ~p["same"] & F.exists(
        "ranked", lambda q: ((q["a"] == p["a"]) != (q["b"] == p["b"])) & (q > p)))

    def counts(match: Column, beaten: Column) -> Column:
        words = match["words"]
        pairs = F.size(F.array_distinct(F.transform(words, lambda w: F.struct(w["a"], w["b"]))))
        one_to_one = (pairs == F.size(F.array_distinct(words["a"]))) & (
            pairs == F.size(F.array_distinct(words["b"])))
        told = F.exists(words, lambda w: ~w["kind"].rlike(f"[{NUMBER}{NAME}{UNIT}]"))
        return (told | one_to_one) & ~F.exists(words, lambda w: F.exists(
            beaten, lambda p: (p["a"] == w["a"]) & (p["b"] == w["b"])))
    # Bound by an outer lambda, the beaten pairs are worked out once, not for every word.
    agreeing = F.transform(F.array(beaten), lambda pairs: F.filter(
        "matches", lambda match: counts(match, pairs)))[0]
    return (compared.withColumn("names", names).withColumn("ranked", ranked)
            .withColumn("matches", agreeing))


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 8,
                         share: float = 0.5, doc_id: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, windows, share, reworded``: benchmark items found in documents.

    An item is found where at least ``share`` of its windows of ``width`` words, in any case,
    stand in one place of the document, with consistent names.  Words added or removed
    between them may make up half the item's length.
    ``reworded`` counts the different changes of names, numbers and units in these windows,
    so it is 0 for plain copies.  One row for each pair, for its best place.

    Items with fewer than ``width`` words, null or empty texts and null item ids are never
    found.  Rows that repeat a document id, or have none, are documents of their own and
    give rows of their own; repeated items count once.
    """
    docs = with_keys(docs, doc_id, text)
    items = (benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text"))
             .dropna().distinct())
    listed = save(items.select("item_id", plain_words("item_text").alias("item_words"),
                               marked_words("item_text").alias("marked"))
                  .withColumn("of", F.size("marked") - width + 1).filter("of > 0"), "benchmark")
    places = _windows(listed, width, "item_id", "of").withColumnRenamed("at", "item_at")
    wanted = places.select("hash").distinct()
    if wanted.count() <= _BROADCAST:
        wanted = F.broadcast(wanted)
    hashed = _windows(docs.select(KEY, marked_words("text").alias("marked")), width, KEY)
    hits = save(hashed.join(wanted, "hash", "left_semi"), "window-hits")
    # How far a window has moved falls into one of two overlapping rows of ranges, so moves
    # that differ by up to half an item's length share a range in one of them.
    reach = F.greatest("of", F.lit(width))
    moved = F.col("at") - F.col("item_at")
    ranges = F.array(2 * F.floor(moved / reach), 2 * F.floor(moved / reach + 0.5) + 1)
    lined_up = (hits.join(places, "hash")
                .select(KEY, "item_id", "item_at", "at", F.explode(ranges).alias("range"))
                .groupBy(KEY, "item_id", "range")
                .agg(F.collect_set(F.struct("item_at", "at")).alias("found"))
                .join(listed, "item_id")
                .filter(F.size(F.array_distinct("found.item_at")) >= F.col("of") * share))
    found = save(lined_up, "lined-up")
    texts = docs.join(found.select(KEY).distinct(), KEY, "left_semi").select(
        KEY, "doc_id", plain_words("text").alias("words"))
    compared = _agreeing(found.join(texts, KEY).withColumn("matches", F.transform(
        "found", lambda f: F.struct(f["item_at"].alias("item_at"), F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.struct(
                F.get("marked", f["item_at"] + k).alias("kind"),
                F.get("item_words", f["item_at"] + k).alias("a"),
                F.get("words", f["at"] + k).alias("b"))).alias("words")))))
    changed = F.array_distinct(F.transform(
        F.filter(F.flatten("matches.words"), lambda w: w["a"] != w["b"]),
        lambda w: F.struct(w["a"], w["b"])))
    best = F.struct("windows", (-F.size(changed)).alias("fewest"), "of")
    return (compared.withColumn("windows", F.size(F.array_distinct("matches.item_at")))
            .filter(F.col("windows") >= F.col("of") * share)
            .groupBy(KEY, "doc_id", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", "best.windows",
                    (F.col("best.windows") / F.col("best.of")).alias("share"),
                    (-F.col("best.fewest")).alias("reworded")))
