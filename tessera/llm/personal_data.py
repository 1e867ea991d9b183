"""Find personal data by fixed forms, and further identifiers by the words before them.

The fixed forms (e-mail and IP addresses, card and phone numbers) are the seeds.  Labels
that stand right before seeds, such as ``contact:`` or ``id =``, become patterns.  Patterns
and the identifiers after them form a graph, scored in rounds: a pattern is as good as the
share of its identifiers that are known, and what stands after a good pattern becomes known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.documents import KEY, save, with_keys

#: The fixed forms.  Quantifiers never give back what they took, and a look-behind keeps a
#: match from being tried at every letter of a word, so long words take linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTES = r"^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})$"
_VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: F.forall(F.split(match, r"\."), lambda part: part.rlike(_BYTES)),
    "card": lambda match: F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match)),
    "phone": lambda match: F.length(_digits(match)).between(9, 15),
}
#: A word with a digit or @ in it, after a label that ends in a colon, equals or number sign.
#: Between that sign and the first digit no other such sign stands, so that each stretch of a
#: text is tried once, however many signs it holds.
_LABELLED = r"""[:=#]\s{0,2}+["']?+[^\s"'<>;,:=#0-9@]*+[0-9@][^\s"'<>;,]*+"""
_VALUE = r"""^[:=#]\s{0,2}["']?(.*)$"""
_LABEL = r"([^\s:=#]{1,40}\s?)$"
_SPAN = "array<struct<start:int,end:int,match:string,before:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _matches(text: str, form: str) -> Column:
    """All matches of ``form``: code points from ``start`` up to ``end``, the match, and the
    end of the text before it.  The text between matches gives their places."""
    def step(done: Column, match: Column) -> Column:
        gap = F.get(done["gaps"], F.size(done["spans"]))
        start = done["at"] + F.length(gap)
        end = start + F.length(match)
        return F.struct(end.alias("at"), done["gaps"].alias("gaps"), F.concat(
            done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"),
                                            match.alias("match"), F.right(gap, F.lit(60))
                                            .alias("before")))).alias("spans"))
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    return F.when(F.col(text).rlike(form), F.aggregate(found, F.struct(
        F.lit(0).alias("at"), F.split(text, form, -1).alias("gaps"),
        F.array().cast(_SPAN).alias("spans")), step, lambda done: done["spans"])).otherwise(
        F.array().cast(_SPAN))


def _as_spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def base_spans(text: str) -> Column:
    """``start, end, kind`` of every fixed form in a text, kind by kind."""
    def spans(kind: str) -> Column:
        return _as_spans(F.filter(_matches(text, FORMS[kind]),
                                  lambda m: _VALID[kind](m["match"])), kind)
    return F.concat(*map(spans, FORMS))


def learn_labels(found: DataFrame, rounds: int = 3, seeds: int = 3, share: float = 0.6
                 ) -> DataFrame:
    """``label``: the patterns that identifiers follow, from ``label, value, known`` rows.

    In each round a label counts as good when at least ``seeds`` different values after it
    are known, and these make up ``share`` of all its values; then all its values are known.
    """
    edges = save(found.groupBy("label", "value").agg(F.max("known").alias("known")), "labels")
    good = None
    for _ in range(rounds):
        good = save(edges.groupBy("label").agg(
            F.count_if("known").alias("seeds"), F.avg(F.col("known").cast("int")).alias("share"))
            .filter((F.col("seeds") >= seeds) & (F.col("share") >= share)).select("label"),
            "good-labels")
        known = edges.join(good, "label", "left_semi").select("value").distinct()
        edges = save(edges.join(known.withColumn("reached", F.lit(True)), "value", "left").select(
            "label", "value", (F.col("known") | F.col("reached").isNotNull()).alias("known")),
            "labels")
    return good


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       **others: Column) -> DataFrame:
    """``doc_id, text, spans`` and ``others``: where each whole text holds personal data.

    ``spans`` is sorted and has ``start`` and ``end`` (code points, end exclusive) and
    ``kind``: email, ip, card, phone, or ``other`` for identifiers that only their label
    gives away.  Matches of one kind never overlap; those of different kinds may.  An
    ``other`` never overlaps a fixed form.

    Null texts have no spans and stay null.  Rows that repeat an id, or have none, are
    documents of their own.
    """
    docs = with_keys(docs, doc_id, text, **others)
    spotted = docs.filter(F.col("text").rlike(_LABELLED)).select(
        KEY, base_spans("text").alias("base"), F.explode(_matches("text", _LABELLED)).alias("m"))
    value = F.regexp_extract("m.match", _VALUE, 1)
    name = F.regexp_extract("m.before", _LABEL, 1)
    spotted = spotted.select(KEY, "base", (F.col("m.end") - F.length(value)).alias("start"),
                             F.col("m.end").alias("end"), value.alias("value"), F.when(
                                 name != "", F.lower(F.concat(name, F.left("m.match", F.lit(1)))))
                             .alias("label")).filter("label IS NOT NULL")
    known = F.exists("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    spotted = save(spotted.select(KEY, "start", "end", "label", "value", known.alias("known")),
                   "labelled")
    labels = learn_labels(spotted.select("label", "value", "known"))
    others_found = (spotted.filter("NOT known").join(labels, "label", "left_semi").groupBy(KEY).agg(
        F.collect_list(F.struct("start", "end", F.lit("other").alias("kind"))).alias("found")))
    order = F.array(*[F.lit(kind) for kind in (*FORMS, "other")])
    ranked = F.array_sort(F.transform(
        F.concat(base_spans("text"), F.coalesce("found", F.array().cast(
            "array<struct<start:int,end:int,kind:string>>"))),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("n"),
                           s["end"].alias("end"), s["kind"].alias("kind"))))
    return (docs.join(others_found, KEY, "left").withColumn("spans", F.coalesce(F.transform(
        ranked, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                   s["kind"].alias("kind"))),
        F.array().cast("array<struct<start:int,end:int,kind:string>>")))
        .select("doc_id", "text", *others, "spans"))


def mask(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in angle brackets.

    Of overlapping spans the first stands for all; what reaches beyond it goes as well.
    """
    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(new, F.concat(done["out"], F.array(F.concat(
                F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                F.lit("<"), span["kind"], F.lit(">"))))).otherwise(done["out"]).alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), step,
        lambda done: F.concat(F.array_join(done["out"], ""),
                              F.substring(text, done["at"] + 1, F.length(text)))
    )).otherwise(F.col(text))
