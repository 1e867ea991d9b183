"""Benchmark leaks: copies and re-parameterised questions, made up for the test."""

from tessera.llm.decontamination import find_benchmark_leaks

ITEM = ("A train leaves with Anna at 9 and rides 120 km before Anna meets Boris, who walks 5 km. "
        "How long does the train need when it stops for 9 minutes on the way?")
FILL = "Some other words that stand around the question for a while and mean little. " * 3


def test_copies_and_new_parameters(spark):
    other = ITEM.replace("Anna", "Carla").replace("Boris", "Dino").replace("120", "87")
    texts = {1: FILL + ITEM + FILL, 2: ITEM.upper().replace("ANNA", "x"), 3: FILL + other,
             4: FILL + ITEM.replace("Boris", "Anna"), 5: FILL, 6: None, 7: "", 8: ITEM[:40],
             9: FILL + ITEM.replace(" ", "\n ").replace("?", "!")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, "too short"), (12, None)],
                                  "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["reworded"])
             for r in find_benchmark_leaks(docs, items).collect()}
    assert found.pop(9)[0] == 10
    # More than half of the second text's windows hold neither name and are plain copies.
    # In the fourth, the windows without Boris are plain copies.
    assert found == {1: (10, 0), 2: (10, 0), 3: (10, 3), 4: (10, 0)}


def test_letter_case_does_not_matter(spark):
    forms = [ITEM.upper(), ITEM.lower(), ITEM.title(), ITEM.upper().replace("120", "87")]
    docs = spark.createDataFrame([(i, FILL + form) for i, form in enumerate(forms)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    found = {r["doc_id"]: (r["share"], r["reworded"])
             for r in find_benchmark_leaks(docs, items).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (1, 0), 3: (1, 1)}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, ITEM), (1, ITEM), (None, ITEM)], "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    assert find_benchmark_leaks(docs, items).count() == 3
    assert find_benchmark_leaks(docs.limit(0), items).count() == 0
    assert find_benchmark_leaks(docs, items.limit(0)).count() == 0


def test_numbers_change_freely_and_names_one_to_one(spark):
    item = ("At 9 the baker Olga sells 12 rolls to Emil and for 9 minutes she waits until Nina "
            "buys 30 rolls from the baker Olga")
    roles = item.replace("At 9", "At 7").replace("for 9", "for 12").replace("30", "12")
    renamed = roles.replace("Olga", "Rosa").replace("Emil", "Karl").replace("Nina", "Vera")
    merged = item.replace("Olga", "Rosa").replace("Emil", "Rosa").replace("Nina", "Rosa")
    docs = spark.createDataFrame([(1, roles), (2, renamed), (3, merged)], "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = {r["doc_id"]: (r["share"], r["reworded"])
             for r in find_benchmark_leaks(docs, items).collect()}
    assert found == {1: (1, 3), 2: (1, 6)}


def test_words_added_or_removed(spark):
    texts = [ITEM.replace("who walks", "who slowly walks"), ITEM.replace("Boris, who ", ""),
             ITEM.replace("5 km.", "5 km. It is a fine day and nobody is in a hurry."),
             ITEM[:60] + FILL * 3 + ITEM[60:110]]
    docs = spark.createDataFrame([(i, FILL + text + FILL) for i, text in enumerate(texts)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    found = {r["doc_id"]: r["reworded"] for r in find_benchmark_leaks(docs, items).collect()}
    assert found == {0: 0, 1: 0, 2: 0}
