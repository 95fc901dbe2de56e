"""Texts with Windows line ends, runs of one character, and short or unnamed benchmark items."""

import tracemalloc

import pyarrow as pa

from folioscope.llm import decontaminate, line_dedup


def test_blank_lines_of_windows_texts_stay(spark):
    # Invented texts from eight sites that share blank lines and one notice.
    rows = [(i, f"first {i}\r\n\r\n\t\r\nAll rights reserved \r\n\r\nlast {i}", f"site{i}") for i in range(8)]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in found.collect():
        notice = "All rights reserved \r\n" if row["doc_id"] == 0 else ""
        assert row["text"] == f"first {row['doc_id']}\r\n\r\n\t\r\n{notice}\r\nlast {row['doc_id']}"


def test_short_items_are_found_whole_between_word_boundaries(spark):
    benchmark = [(1, "What is the capital of France?"), (None, "Name the longest river."), (3, "too short"), (4, "capital of Fran")]
    texts = [(1, "Q: what is  the capital of\nfrance? A: Paris"), (2, "somewhat is the capital of france?"), (3, "what is the capital of Spain?"),
             (4, "Name the longest river"), (5, "name the longest river."), (6, "is this too short")]
    found = decontaminate.find_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(benchmark, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 3, 1, 0), (5, None, 0, 1, 0)}


def test_runs_of_one_character_take_bounded_memory():
    known = decontaminate.index_items([(1, "." * 200)])
    tracemalloc.start()
    found = list(decontaminate.matches(pa.array(["." * 60_000, "no dots here"]), known))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {row for row, *_ in found} == {0} and min(edits for *_, edits in found) == 0
    assert peak < 400_000_000
