"""Tests for benchmark decontamination. All benchmark questions defined here are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import make_df, values
from tillbook.llm import decontamination, frames
from tillbook.llm.decontamination import drop_contaminated, flag_contamination
from tillbook.llm.queries import benchmark_leaks, read_table

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} to the market while {} waits at home, and then {} carries {} of flour back along "
    "the same road to {}. How far is it in total?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3 miles", "Bob", "Alice", "12 pounds", "Bob"
)


def flags(spark, texts, items):
    flagged_df = flag_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    flags_by_id = collect_by_doc_id(
        flagged_df, "contaminated", "copied_items", "reparameterised_items"
    )
    return [flags_by_id[doc_id] for doc_id in range(len(texts))]


def windows(text):
    words = re.findall(r"[^\W_]+", text.casefold())
    return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}


def test_flags_changed_numbers_names_and_units_when_slots_are_consistent(spark):
    texts = [
        f"{generate_text(0, 30)}\n{ORIGINAL_QUESTION.upper().replace(' ', ' | ')} {generate_text(1, 30)}",
        "so: "
        + QUESTION_TEMPLATE.format(
            "Mary Jane", "1,250.5 km", "Zoë", "Mary Jane", "six kg", "Zoë"
        ),
        QUESTION_TEMPLATE.format("Carol", "7 km", "Dan", "Erin", "5 kg", "Frank"),
        QUESTION_TEMPLATE.format("Carol", "7 km", "Carol", "Carol", "7 km", "Carol"),
        QUESTION_TEMPLATE.format(
            "nobody", "very far", "it", "nobody", "a sack", "town"
        ),
        "Alice walks 3 miles to the market, and that is all.",
    ]
    clean = (False, [], [])
    assert flags(spark, texts, [(4, ORIGINAL_QUESTION)]) == [
        (True, [4], []),
        (True, [], [4]),
        *[clean] * 4,
    ]


def test_items_sharing_a_template_keep_separate_slot_patterns(spark):
    distinct_slots_item = QUESTION_TEMPLATE.format(
        "Al", "3 miles", "Bo", "Cy", "12 pounds", "Di"
    )
    text = QUESTION_TEMPLATE.format("Carol", "7 km", "Dan", "Erin", "5 kg", "Frank")
    assert flags(spark, [text], [(1, ORIGINAL_QUESTION), (2, distinct_slots_item)]) == [
        (True, [], [2])
    ]


def test_reports_all_duplicate_and_nested_items(spark):
    passage = generate_text(0, 60).lower()
    excerpt = " ".join(passage.split()[10:30])
    suffix = " ".join(passage.split()[-20:])
    variant = QUESTION_TEMPLATE.format("Al", "4 km", "Bo", "Al", "9 kg", "Bo")
    items = [
        passage,
        passage,
        excerpt,
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.split(" back")[0],
        variant,
    ]
    reparameterised = QUESTION_TEMPLATE.format(
        "Carol", "7 km", "Dan", "Carol", "5 kg", "Dan"
    )
    assert flags(
        spark,
        [passage, suffix, ORIGINAL_QUESTION, reparameterised],
        [*enumerate(items)],
    ) == [
        (True, [0, 1, 2], []),
        (True, [0, 1], []),
        (True, [3, 4, 5], [6]),
        (True, [], [3, 4, 5, 6]),
    ]


def test_short_items_require_full_match_and_slot_only_templates_never_match(spark):
    items = [
        "Which gas do plants take in?",
        "Yes or no?",
        "1 m, 2 m, 3 m, 4 m, 5 m, 6 m, 7 m",
    ]
    texts = [
        "say which gas do plants take in",
        "which gas do",
        "plants take in",
        "yes or no",
    ]
    texts.append("9 kg, 8 kg, 7 kg, 6 kg, 5 kg, 4 kg, 3 kg")
    single_partition_df = documents(spark, texts).coalesce(1)
    flagged_df = flag_contamination(
        single_partition_df, make_df(spark, BENCHMARK_SCHEMA, [*enumerate(items)])
    )
    assert values(flagged_df.filter("contaminated"), "doc_id") == [0]


def test_items_with_more_slots_than_words_require_full_template_match(spark):
    def build_question(numbers):
        return f"What is the mean of {', '.join(map(str, numbers[:-1]))} and {numbers[-1]}?"

    items = [
        (1, build_question([12, 15, 18, 21, 24, 30, 33])),
        (2, build_question(range(40))),
    ]
    items.append((3, "Find the largest: 1, 2, 3, 4, 5"))
    texts = [
        f"{generate_text(0, 30)} so {build_question(range(50, 57))} so {generate_text(1, 30)}",
        build_question(range(100, 140)),
        "find the largest: 9, 7, 8, 6, 10",
        build_question([5] * 7),
        build_question(range(100, 139)),
        ", ".join(map(str, range(100, 200))),
    ]
    contaminated = [(True, [], [item_id]) for item_id in (1, 2, 3)]
    assert flags(spark, texts, items) == [*contaminated, *[(False, [], [])] * 3]
    clean_df = drop_contaminated(
        documents(spark, texts).coalesce(1), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert sorted(values(clean_df, "doc_id")) == [3, 4, 5]


@pytest.mark.parametrize("overfull", [False, True])
def test_copied_items_match_brute_force_regardless_of_size_limits(
    spark, monkeypatch, overfull
):
    if overfull:
        monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_VALUES", 0)
    rng = random.Random(0)
    items = [generate_text(n, 30) + " straße" for n in range(20)]
    suffixes = [
        " ".join(rng.choice(items).split()[-rng.randint(10, 16) :]) for _ in range(200)
    ]
    texts = [
        f"{generate_text(n + 100, 40)} {suffix.upper()}"
        for n, suffix in enumerate(suffixes)
    ]
    copied_ids = [
        [n for n in range(20) if windows(items[n]) & windows(text)] for text in texts
    ]
    assert flags(spark, texts, [*enumerate(items)]) == [
        (bool(ids), ids, []) for ids in copied_ids
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (None, "x"),
        (2, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
    ]
    rows.append((3, f"{generate_text(0, 200_000)} {ORIGINAL_QUESTION}"))
    docs = with_conflicting_columns(
        documents(spark, rows), "contaminated", "text_hash", "item", "copied"
    )
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(None, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), (1, None), (2, "")],
    )
    flagged_df = flag_contamination(
        docs, with_conflicting_columns(benchmark_df, "item", "hash")
    )
    assert sorted(values(flagged_df.filter("contaminated"), "doc_id")) == [2, 2, 3]
    assert flagged_df.count() == 6
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, collect_by_doc_id(clean_df, "text")) == (
        docs.columns,
        {0: None, 1: "", None: "x"},
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 6
    assert flag_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_real_corpus_flags_only_documents_with_ngram_overlap(spark, extract):
    benchmark_ngrams = set().union(
        *map(windows, values(read_table(spark, extract, "benchmark"), "text"))
    )
    texts = collect_by_doc_id(read_table(spark, extract, "documents"), "text")
    expected = {
        doc_id: bool(windows(text) & benchmark_ngrams) for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(benchmark_leaks(spark, extract), "contaminated") == expected
    )
    assert any(expected.values())
