"""Texts and columns that once broke an operator.  All of them are made up."""

from __future__ import annotations

import random

from tumbleweed.llm import decontaminate, line_dedup, near_dedup, passages, pseudonyms


def test_endless_domain_names_are_no_addresses(spark):
    texts = ["x@" + "a." * 6000, "write to jo.doe@mail.example.org now", "x@" + "ab." * 120 + "org"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert found[0].text == texts[0] and [found[i].n_replaced for i in range(3)] == [0, 1, 1]


def test_items_of_odd_blanks_match_nothing(spark):
    docs = spark.createDataFrame([(i, "some words of text " * 9) for i in range(3)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "  "), (2, None), (3, " ")], "item_id long, text string")
    assert decontaminate.without_leaks(docs, items).count() == 3


def test_white_space_makes_no_words_and_columns_may_clash(spark):
    wide = "Home        About         More"
    menu = "one two three\tfour  five six seven eight"
    texts = ["\r\n".join([f"own {i}", wide, "", " \t", menu, "", f"end {i}"]) for i in range(3)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lines_cut string, lines_cut_ string")
    found = line_dedup.without_repeated_lines(docs)
    assert found.columns == docs.columns
    rows = {r.doc_id: r.text for r in found.collect()}
    assert rows[0] == texts[0]
    # The two menu lines form one run of over eight words.
    assert rows[1] == "own 1\r\n\r\nend 1" and found.filter("lines_cut = 'a'").count() == 3
    alone = spark.createDataFrame([(i, f"own {i}\n{wide}\nend {i}") for i in range(3)], "doc_id long, text string")
    assert line_dedup.dedup_lines(alone).filter("lines_cut > 0").count() == 0


def test_many_cuts_in_a_long_text(spark):
    rng = random.Random(1)
    menu = [" ".join(f"m{i}{j}" for j in range(9)) for i in range(50)]
    lines = [rng.choice(menu) if rng.random() < 0.5 else f"own {i}" for i in range(60_000)]
    docs = spark.createDataFrame([(0, "\n".join(menu)), (1, "\n".join(lines))], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert found[1] == "\n".join(line for line in lines if line.startswith("own"))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, a int")
    items = spark.createDataFrame([(1, "some item of text")], "item_id long, text string")
    assert near_dedup.without_near_duplicates(docs).count() == 0
    assert passages.repeated_passages(docs).count() == 0
    assert line_dedup.without_repeated_lines(docs).count() == 0
    assert decontaminate.without_leaks(docs, items).count() == 0
    assert pseudonyms.pseudonymize(docs, "key").count() == 0
