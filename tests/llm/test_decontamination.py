"""Tests for benchmark contamination detection. The questions here are synthetic."""

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.decontamination import drop_leaks, find_leaks
from tallyhouse.llm.queries import benchmark_leaks
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_tuples

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4}. On the way home {5} takes a bus while {6} "
    "walks again. How many {4} more than {0} does {1} walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 3, 5, "miles", "Alice", "Bob"
)
VARIANT_QUESTION = QUESTION_TEMPLATE.format(
    "Émile", "Zoe", "1,250.5", "ten", "km", "Émile", "Zoe"
)
SHORT_QUESTION = "Which river flows through the old capital?"
NUMERIC_TEXT = " ".join(map(str, range(30)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, "of the"),
    (5, None),
    (6, ""),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, 0)),
    "lower case": (ORIGINAL_QUESTION.lower(), (1, 0)),
    "upper case and other marks": (
        ORIGINAL_QUESTION.upper().replace(" ", " *\n"),
        (1, 0),
    ),
    "other values": (VARIANT_QUESTION, (1, 11)),
    "interrupted": (ORIGINAL_QUESTION.replace("On the", "That is all. On the"), (1, 0)),
    "first half": (ORIGINAL_QUESTION[:70], (1, 0)),
    "short item": (SHORT_QUESTION, (2, 0)),
    "same numbers": (NUMERIC_TEXT, (3, 0)),
    "roles mixed up": (
        QUESTION_TEMPLATE.format("Ann", "Joe", 3, 5, "miles", "Joe", "Kim"),
        None,
    ),
    "one name for two": (
        QUESTION_TEMPLATE.format("Ann", "Ann", 4, 4, "miles", "Ann", "Ann"),
        None,
    ),
    "a few words": (ORIGINAL_QUESTION[:45], None),
    "other numbers": (" ".join(map(str, range(100, 130))), None),
    "tiny item": ("of the", None),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(corpus):
    texts = (
        f"{generate_text(name)} {text} {generate_text([name])}"
        for name, (text, _) in CASES.items()
    )
    return corpus(
        [
            *enumerate(texts),
            *edge_case_rows(),
            (9101, SHORT_QUESTION),
            (None, SHORT_QUESTION),
        ]
    )


@pytest.fixture(scope="module")
def leaks(docs, benchmark_items):
    return collect_tuples(
        find_leaks(docs, benchmark_items).select("doc_id", "item_id", "changed_slots")
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_only_expected_leaks(leaks, case):
    doc_id = list(CASES).index(case)
    expected = CASES[case][1]
    assert [leak[1:] for leak in leaks if leak[0] == doc_id] == [expected] * bool(
        expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_drops_only_contaminated_rows_despite_duplicate_ids(docs, benchmark_items):
    contaminated_ids = {
        doc_id for doc_id, (_, leak) in enumerate(CASES.values()) if leak
    }
    expected = [
        row
        for row in collect_tuples(docs)
        if row[0] not in contaminated_ids and row[1] != SHORT_QUESTION
    ]
    assert_same_rows(drop_leaks(docs, benchmark_items), expected)


def test_empty_benchmark_drops_no_rows(docs, benchmark_items):
    assert drop_leaks(docs, benchmark_items.limit(0)).count() == docs.count()


def test_flags_only_sample_documents_containing_benchmark_items(
    spark, sample_book, sample_documents
):
    items = pq.read_table(f"{sample_book}/benchmark.parquet")["text"].to_pylist()
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]

    def find_ids_containing(passages):
        return {
            doc_id
            for doc_id, text in sample_documents
            if any(p in text for p in passages)
        }

    flags = collect_tuples(
        benchmark_leaks(spark, sample_book).select("doc_id", "contaminated")
    )
    assert len(flags) == len(sample_documents) and find_ids_containing(items)
    assert (
        find_ids_containing(items)
        <= {doc_id for doc_id, is_contaminated in flags if is_contaminated}
        <= find_ids_containing(halves)
    )


def test_detects_leaks_of_numeric_and_cjk_items(spark, corpus):
    mean_template = "Find the mean of {}."
    chinese_template = "小明有{}个苹果，他给了小红{}个，还剩几个？"
    items = [
        "Calculate 12 + 34 * 56 - 78 / 9",
        "What is 12 + 34?",
        mean_template.format(list(range(20))),
        "哪一条河流经过这个国家最古老的首都？",
        "この国で一番古い都を流れる川はどれですか。",
        chinese_template.format(7, 2),
        "10 - 3 - 2",
        "state-of-the-art",
        "首都",
    ]
    cases = [
        (items[0], (0, 0)),
        ("Calculate 1 + 2 * 3 - 4 / 5", (0, 5)),
        ("calculate 1+2×3−4÷5", (0, 5)),
        ("Calculate 1 - 2 / 3 + 4 * 5", None),
        ("Calculate 1 2 3 4 5", None),
        ("What is 5 + 6?", (1, 2)),
        (mean_template.format(list(range(50, 70))), (2, 20)),
        (f"请回答{items[3]}答案如下", (3, 0)),
        (f"問題{items[4]}", (4, 0)),
        (chinese_template.format(30, 11), (5, 2)),
        ("哪一条公路通向这个国家的首都？", None),
        (items[6], (6, 0)),
        ("2020-01-05", None),
        (items[7], None),
    ]
    docs = corpus(
        (n, f"{generate_text(n)} {text} {generate_text([n])}")
        for n, (text, _) in enumerate(cases)
    )
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    actual = find_leaks(docs, benchmark).select("doc_id", "item_id", "changed_slots")
    assert_same_rows(actual, [(n, *leak) for n, (_, leak) in enumerate(cases) if leak])
