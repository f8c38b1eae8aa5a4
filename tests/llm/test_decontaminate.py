from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumahash.llm.decontaminate import contaminated, covered, without_contaminated

# Made-up questions.
ITEMS = [(1, "A train leaves with Anna at 9 and covers 120 km before Bob gets on, then Anna reads for 2 hours until the train stops."),
         (2, "Which river flows through the old town and past the mill with the red roof?"), (3, None), (4, "Too short")]
COPY = "Some words first. " + ITEMS[1][1].upper() + " And some after."
CHANGED = ITEMS[0][1].replace("Anna", "Clara").replace("Bob", "Dave").replace("120 km", "75 miles").replace("9", "7")
MIXED = CHANGED.replace("then Clara", "then Zed")      # one person has become two
OTHER = "The river is long and the town is old, but nobody has seen the mill since the flood of last year took the bridge."


def test_finds_copies_and_changed_parameters_only(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, COPY), (2, CHANGED), (3, OTHER), (4, None), (5, ""), (2, CHANGED), (None, COPY)],
                                 "doc_id bigint, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = sorted((r["doc_id"] or 0, r["item_id"], r["same_values"]) for r in contaminated(docs, benchmark).collect())
    assert found == [(0, 2, True), (1, 2, True), (2, 1, False), (2, 1, False)]
    assert sorted(r["doc_id"] for r in without_contaminated(docs, benchmark).collect()) == [3, 4, 5]
    assert contaminated(odd_docs, benchmark).count() == 0 and contaminated(no_docs, benchmark).count() == 0
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_inconsistent_placeholders_lower_the_coverage():
    raw = lambda text: np.frombuffer(text.encode(), np.uint8)
    assert covered(raw(CHANGED), raw(ITEMS[0][1])) == (1.0, False)
    assert covered(raw(MIXED), raw(ITEMS[0][1]))[0] < 1.0


def test_names_are_found_at_sentence_starts_and_in_any_case(spark):
    people = "Ann has 5 apples. Ben has 7 apples. Ann gives Ben 2 of them. How many apples does Ben have now?"
    docs = spark.createDataFrame([(1, people.replace("Ann", "Mia").replace("Ben", "Leo")), (2, ITEMS[0][1].lower()),
                                  (3, ITEMS[0][1].upper()), (4, OTHER)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([ITEMS[0], (5, people)], "item_id bigint, text string")
    found = sorted((r["doc_id"], r["item_id"], r["same_values"]) for r in contaminated(docs, benchmark).collect())
    assert found == [(1, 5, False), (2, 1, True), (3, 1, True)]


CHANGES = [("1,200", "950"), ("3.5 kg", "12 kg"), ("5km", "12km"), ("$5", "$12.50"), ("five", "nine"), ("five", "twenty-five"),
           ("Ann Lee", "Mia"), ("Élodie", "Nora")]


@pytest.mark.parametrize("old, new", CHANGES)
def test_a_whole_expression_is_one_placeholder(old, new):
    # A made-up question around the changed words.
    item = f"On the way home {old} was the answer that everybody gave, and later on {old} was written on the board in red."
    raw = lambda text: np.frombuffer(text.encode(), np.uint8)
    assert covered(raw(item.replace(old, new)), raw(item)) == (1.0, False)
    assert covered(raw(item.replace(old, new, 1)), raw(item))[0] < 1.0      # one value may not become two


def test_short_items_count_as_whole_sentences_only(spark):
    benchmark = spark.createDataFrame([(1, "What is 7 * 8?"), (2, "Name it")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "Try this. What is 7 * 8? It is 56."), (2, "What is 7 * 9?"), (3, "Now what is 7 * 8 good for?"),
                                  (4, "name it"), (5, "They name it after her.")], "doc_id bigint, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in contaminated(docs, benchmark).collect()) == [(1, 1), (4, 2)]


def test_search_finds_what_comparing_everything_finds(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    docs = docs.withColumn("item", F.lit(1)).withColumn("template", F.lit("x"))
    raw = lambda text: np.frombuffer((text or "").encode(), np.uint8)
    rows = [(r["doc_id"], raw(r["text"])) for r in docs.where("length(text) < 3000").limit(250).collect()]
    leaky = {r["doc_id"] for r in contaminated(docs, items).collect()}
    rows += [(r["doc_id"], raw(r["text"])) for r in docs.collect() if r["doc_id"] in leaky and len(r["text"]) < 3000]
    sought = [(r["item_id"], raw(r["text"])) for r in items.where("text is not null").collect()]
    want = {(i, j) for i, text in rows for j, item in sought if covered(text, item, 0.8)[0] >= 0.8}
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()}
    assert want and want == {pair for pair in found if pair[0] in {i for i, _ in rows}}


def test_line_breaks_do_not_matter():
    raw = lambda text: np.frombuffer(text.encode(), np.uint8)
    item = "Which city is the capital of France?\nParis\nLondon\nRome\nBerlin"
    assert covered(raw(" ".join(item.split())), raw(item)) == (1.0, True)
    assert covered(raw(item.replace(" ", "\n")), raw(item)) == (1.0, True)
