"""Benchmark copies, exact and re-parameterised, in small made-up texts."""

from __future__ import annotations

from costlayer.llm import decontamination

ITEM = "A farmer named Alice has 12 apples and gives 5 kg to her friend Alice before she sells the other fruit for 12 dollars"
OTHER = "Rivers in the north carry more water in spring because the snow on the hills melts slowly"
SHORT = "What is seven plus nine?"


def found(spark, texts, items=(ITEM, OTHER, SHORT), **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, hash string, at int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench, **options).collect())


def test_copies_with_other_values_are_found_and_clean_texts_left(spark):
    texts = [
        f"Before it came this. {ITEM} and after it that.",
        f"And then\n{ITEM.replace('Alice', 'Bruno').replace('12', '31').replace('5 kg', '7 pounds')}. So it was.",
        ITEM.replace("12 dollars", "13 dollars").replace("friend Alice", "friend Carol"),  # one value became two
        " ".join(ITEM.split()[:7]) + " something else entirely " + " ".join(OTHER.split()[:7]),
        OTHER.upper() + "! " + OTHER,
        "Tell me: what is seven plus nine?",
        "What is seven plus ten?",
        None,
        "",
        "word " * 3000 + OTHER,
    ]
    expected = [(0, 0), (1, 0), (4, 1), (5, 2), (9, 1)]
    assert found(spark, texts) == expected
    assert found(spark, texts, broadcast_windows=0) == expected


def test_windows_of_slots_match_only_as_they_stand(spark):
    item = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
    assert found(spark, [item, "Add 9 2 7 4 5 1 7 3 9 10 11 12 13 14", item.replace("Add", "Sum")], [item]) == [(0, 0), (2, 0)]


def test_equal_items_and_empty_tables(spark):
    assert found(spark, [OTHER], [OTHER.lower(), OTHER, None, " "]) == [(0, 0)]
    assert found(spark, [OTHER], [None]) == []
    assert found(spark, [None]) == []


def test_short_items_are_found_in_any_case_and_place(spark):
    items = ["What is the capital of France?", "Der Hund und die Katze jagen im Garten hinter dem Haus von Anna einen Ball", SHORT]
    texts = ["He asked What is the capital of France?", 'Question\n"What is the capital of France?"', items[0].lower(), items[1].lower(), "He knew what the capital of France is"]
    assert found(spark, texts, items) == [(0, 0), (1, 0), (2, 0), (3, 1)]


def test_names_at_the_start_of_a_sentence_may_differ(spark):
    apples = "Tom has 12 apples. Anna has 5 apples. How many apples do they have together?"
    rivers = f"The {OTHER.lower()}. The end comes late in the year"
    texts = [apples.replace("Tom", "Ben").replace("Anna", "Eve"), apples.replace("Tom", "Ben").replace("Anna", "Ben").replace("How", "So"), rivers.replace(". The", ". An")]
    assert found(spark, texts, [apples, rivers]) == [(0, 0), (1, 0), (2, 1)]
    twice = "Tom has 12 apples. Tom eats 5 apples. How many apples are then left?"
    assert found(spark, [twice.replace("Tom", "Ben"), twice.replace("Tom", "Ben", 1).replace("Tom", "Jim")], [twice]) == [(0, 0)]


def test_items_that_differ_in_numbers_only_are_one(spark):
    question = "What is {} plus {} when both numbers are added up by hand on paper and then checked again?"
    items = [question.format(a, a + 1) for a in range(1000)] + [question.format(7, 7), "Add 1 2 3 4 5 6 7 8 9", "Add 1 2 3 4 5 6 7 8 7"]
    texts = [f"Here: {question.format(5000, 12)}", question.format(3, 4), question.format(8, 8), "Add 1 2 3 4 5 6 7 8 7", "Nothing of the kind"]
    assert found(spark, texts, items) == [(0, 0), (1, 0), (2, 0), (2, 1000), (3, 1002)]
