"""Personal data against Python's own regular expressions.  All of it is made up."""

import random
import re
import time

from pyspark.sql import functions as F

from tessera.llm.personal_data import find_personal_data, mask

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def plain_spans(text):
    out = []
    for n, (kind, form) in enumerate(PLAIN.items()):
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), n, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(out)]


def test_fixed_forms(spark):
    rng = random.Random(1)
    bits = ["a@b.c", "x.y@mail-1.example.com", "_z@q.rs", "@", ".", "1.2.3.4", "300.1.1.1", "0255.0.0.1",
            "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (625) 555-7196", "+49 30", "é", "𝒳", " ",
            "\n", "word", "7", "-", "+", "1.2.3.4.5.6.7.8", "a" * 50, "9" * 40, "x@y"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(12))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "1 " * 30_000, "a.b@" * 5000 + "c.d", "a@b.c " * 800]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    for row in find_personal_data(docs).collect():
        assert row["text"] == texts[row["doc_id"]]
        assert [tuple(s) for s in row["spans"] if s[2] != "other"] == plain_spans(row["text"])


def test_labels_reveal_other_identifiers(spark):
    texts = [f"Please note contact: ann{i}@example.com thanks" for i in range(5)]
    texts += ["contact: ann_77_at_example", "ratio: 17.5", "size = 20x30", "Contact:  'bo-9' or so"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs).select("doc_id", mask("text", "spans").alias("text"))
    assert {r[0]: r[1] for r in found.collect() if r[0] > 3} == {
        4: "Please note contact: <email> thanks", 5: "contact: <other>", 6: "ratio: 17.5",
        7: "size = 20x30", 8: "Contact:  '<other>' or so"}


def test_long_runs_of_signs_take_linear_time(spark):
    texts = ["=" * 1_000_000, ":a" * 500_000, "# " * 500_000, "id=" * 300_000 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    assert all(not r["spans"] for r in find_personal_data(docs).collect())
    assert time.monotonic() - start < 60


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, None)],
                                 "doc_id long, text string").withColumn("spans", F.lit(1))
    assert sorted(len(r["spans"]) for r in find_personal_data(docs).collect()) == [0, 1, 1]
    assert find_personal_data(docs.limit(0)).count() == 0
