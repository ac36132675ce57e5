"""Tests for benchmark decontamination, using synthetic questions."""

import re
from collections import Counter

import pytest

from buyerlens.llm import queries
from buyerlens.llm.decontamination import drop_contaminated, find_contamination
from buyerlens.llm.templates import LITERAL, NAME, NUMBER, UNIT, build_templates
from buyerlens.sources.tables import create_small_table
from tests.llm.corpus import add_clashing_columns, make_documents_df, generate_text
from tests.support import index_by_key

QUESTION_TEMPLATE = (
    "{} walks {} to the market with a basket of {} eggs and meets {} on the way. If {} gives away "
    "half of the {} eggs, how many are left in the basket?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", "3 km", "12", "Ben", "Ada", "12")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "which river runs through quiet meadows"),
    (3, "too short"),
    (4, None),
]
BENCHMARK_ITEMS += [
    (5, "sort 4 8 15 16 23 42 7 1 9 33 21 5 60 11"),
    (6, ORIGINAL_QUESTION),
    (6, ORIGINAL_QUESTION),
    (7, ""),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, 1),
    "other case and punctuation": (ORIGINAL_QUESTION.upper().replace(" ", " | "), 1),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Jo Li", "1,200.5 miles", "sixty", "Émile", "Jo Li", "sixty"
        ),
        1,
    ),
    "other numbers in lower case": (
        QUESTION_TEMPLATE.format("Ada", "9m", "8", "Ben", "Ada", "8").lower(),
        1,
    ),
    "an inserted word": (ORIGINAL_QUESTION.replace("eggs", "fresh eggs"), 1),
    "a part": (" ".join(ORIGINAL_QUESTION.split()[5:20]), 1),
    "a short item": ("Which river runs through quiet meadows?", 2),
    "numbers alone": (BENCHMARK_ITEMS[4][1], 5),
    "one name becomes two": (
        QUESTION_TEMPLATE.format("Cy", "5 km", "20", "Di", "Ed", "20"),
        None,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Cy", "5 km", "20", "Cy", "Cy", "20"),
        None,
    ),
    "one number becomes two": (
        QUESTION_TEMPLATE.format("Cy", "5 km", "20", "Di", "Cy", "21"),
        None,
    ),
    "a common phrase": ("how many are left in the basket", None),
    "other numbers alone": ("sort " + " ".join(map(str, range(100, 114))), None),
    "too short an item": ("too short", None),
}


def make_benchmark_df(spark, items):
    return add_clashing_columns(
        create_small_table(spark, items, {"item_id": "bigint", "text": "string"})
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    texts = [
        f"{generate_text(30, name)}. {text}. {generate_text(9, 0)}"
        for name, (text, _) in CASES.items()
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    return {
        list(CASES)[doc_id]: row
        for doc_id, row in index_by_key(result_df, "doc_id").items()
    }


def test_placeholders_are_typed():
    *_, template = build_templates(["If Mary Jo drives 1,200.5km in two h, m is", "7"])
    word = LITERAL
    expected = [word, NAME, word, NUMBER, UNIT, word, NUMBER, UNIT, word, word, NUMBER]
    assert template.types.tolist() == expected


@pytest.mark.parametrize("case", CASES)
def test_reports_contamination_flag_and_matched_item(verdicts, case):
    item_id = CASES[case][1]
    assert (verdicts[case]["contaminated"], verdicts[case]["item_id"]) == (
        bool(item_id),
        item_id,
    )


def test_match_details_distinguish_exact_copy_from_variant(verdicts):
    assert verdicts["verbatim"]["matched_tokens"] == len(ORIGINAL_QUESTION.split())
    assert verdicts["verbatim"]["changed_slots"] == 0
    assert verdicts["other values"]["changed_slots"] == 5


def test_detects_variants_of_questions_with_many_placeholders(spark):
    train_question = (
        "A train travels {} km in {} hours. How far does it travel in {} hours?".format
    )
    box_question = (
        "A box is {} cm long, {} cm wide and {} cm high. What is its volume?".format
    )
    race_question = "{} drives {} km in {} hours and {} drives {} km in {} hours. Who is faster?".format
    percent_question = "What is {} percent of {} dollars?".format

    def mean_question(start: int) -> str:
        return f"work out the mean of these: {list(range(start, start + 300))}"

    items = [
        train_question(120, 2, 5),
        box_question(12, 8, 5),
        race_question("Tom", 60, 2, "Mary", 90, 3),
        percent_question(15, 80),
    ]
    items += [mean_question(0), "Ann 1, Bob 2, Cy 3"]
    expected = {
        train_question(300, 4, 7): (0, 16),
        box_question(30, 9, 4): (1, 17),
        race_question("Ivo", 75, 4, "Lena", 20, 6): (2, 18),
        percent_question(20, 35): (3, 7),
        mean_question(1000): (4, 306),
        race_question("Ivo", 75, 4, "Lena", 20, 6).removesuffix(" Who is faster?"): (
            2,
            15,
        ),
        race_question("Ivo", 75, 4, "Ivo", 20, 6): (None, 0),
        "Ivo drives 75 km in 4 hours and Lena walks 20 km in 6 hours": (None, 0),
        "that is 20 percent of 35 dollars": (None, 0),
        "Oslo 4, Rome 5, Bern 6": (None, 0),
    }
    texts = [f"{generate_text(30, text)}. {text}" for text in expected]
    benchmark = make_benchmark_df(spark, list(enumerate(items)))
    results = index_by_key(
        find_contamination(make_documents_df(spark, enumerate(texts)), benchmark),
        "doc_id",
    )
    actual = [
        (results[i]["item_id"], results[i]["matched_tokens"]) for i in range(len(texts))
    ]
    assert actual == list(expected.values())


def test_handles_edge_case_rows_with_broadcast_disabled(spark, nothing_is_small):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "same id"),
        (4, "twice"),
        (4, "twice"),
    ]
    contaminated_rows = [
        (None, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (5, f"{generate_text(200_000, 0)} {ORIGINAL_QUESTION}"),
    ] * 2
    documents = make_documents_df(spark, clean_rows + contaminated_rows)
    result_df = drop_contaminated(documents, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert result_df.dtypes == documents.dtypes
    assert Counter(map(tuple, result_df.select("doc_id", "text").collect())) == Counter(
        clean_rows
    )


def test_empty_benchmark_drops_no_documents(spark):
    documents = make_documents_df(spark, [(1, ORIGINAL_QUESTION)])
    assert drop_contaminated(documents, make_benchmark_df(spark, [])).count() == 1


def test_query_flags_exactly_the_documents_with_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[i:] for i in range(13))))

    items = queries.table(spark, sample_dir, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    documents = queries.table(spark, sample_dir, "documents").collect()
    results = (
        queries.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(results) == {
        row.doc_id: bool(benchmark_ngrams & extract_ngrams(row.text))
        for row in documents
    }
