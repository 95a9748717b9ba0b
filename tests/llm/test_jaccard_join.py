"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_candidate_family_pairs,
)
from tallyhouse.llm.queries import jaccard_components
from tallyhouse.llm.shingle_sets import build_ranked_shingle_sets
from tallyhouse.llm.token_groups import (
    MAX_GROUP_MEMBERS,
    JaccardThreshold,
    assign_leaders,
    build_token_group_matrix,
)
from tallyhouse.session import overridden_settings
from tallyhouse.workspace import ScratchSpace
from tests.llm.corpora import WORD_PATTERN, edge_case_rows, generate_text, words
from tests.support import assert_same_rows, collect_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def hash_shingles(text, width):
    tokens = WORD_PATTERN.findall((text or "").translate(LOWER))
    offsets = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {hash(tuple(tokens[start : start + width])) for start in offsets}


def brute_force_clusters(rows, width, min_percent):
    shingle_sets = [(doc_id, hash_shingles(text, width)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        if None in (left_id, right_id) or not left_set or not right_set:
            continue
        overlap = len(left_set & right_set)
        if 100 * overlap >= min_percent * (len(left_set) + len(right_set) - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(clusters[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        inserted = words(rng.randrange(40), rng.randint(0, 1))
        edited[position : position + rng.randint(0, 1)] = inserted
    return edited


@pytest.fixture
def matrix_of(spark):
    def build_matrix(docs):
        shingle_sets = scratch.store(build_ranked_shingle_sets(docs, 5, 80))
        threshold = JaccardThreshold(80)
        members = shingle_sets.join(
            assign_leaders(shingle_sets, threshold, scratch), "doc_id"
        )
        return scratch.store(build_token_group_matrix(members, threshold))

    with overridden_settings(spark, NO_COALESCE_SETTINGS), ScratchSpace(
        spark, "matrix"
    ) as scratch:
        yield build_matrix


def test_sample_components_match_brute_force(spark, sample_book, sample_documents):
    expected = brute_force_clusters(sample_documents, 4, 85)
    assert_same_rows(jaccard_components(spark, sample_book), expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"), [(4, 85, 6 << 20), (2, 55, 1 << 15)]
)
def test_near_threshold_clusters_and_edge_cases_match_brute_force(
    spark, corpus, monkeypatch, width, percent, block_bytes
):
    monkeypatch.setattr("tallyhouse.llm.shingle_sets.BLOCK_TEXT_BYTES", block_bytes)
    rng, texts = random.Random(percent), []
    for family in range(6):
        original = chained_variant = words(family, 30 + 25 * family) + words(
            "common footer", 12
        )
        num_edits = (100 - percent) * len(original) // (150 * width) + 1
        for _ in range(30):
            chained_variant = apply_random_edits(
                chained_variant, rng.randint(0, num_edits), rng
            )
            texts += [
                chained_variant,
                apply_random_edits(original, rng.randint(0, 2 * num_edits), rng),
            ]
    texts += [["Short", "one"], ["short", "ONE"], ["short"], ["É"], ["é"]]
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts)), *edge_case_rows()]
    rows += [
        (9101, " ".join(texts[0])),
        (9102, generate_text("one text")),
        (9103, generate_text("another text")),
    ]
    with overridden_settings(spark, NO_COALESCE_SETTINGS):
        actual = near_duplicate_classes(corpus(rows), width, percent)
    assert_same_rows(actual, brute_force_clusters(rows, width, percent))


def test_block_count_does_not_affect_shuffle_count_or_shingle_sets(corpus, monkeypatch):
    docs = corpus(
        (doc_id, f"{generate_text(doc_id % 2)} copy{doc_id}") for doc_id in range(20)
    )
    few_blocks_df = build_ranked_shingle_sets(docs, 5, 80)
    monkeypatch.setattr("tallyhouse.llm.shingle_sets.BLOCK_TEXT_BYTES", 1)
    many_blocks_df = build_ranked_shingle_sets(docs, 5, 80)
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (few_blocks_df, many_blocks_df)
    )
    assert len({plan.count("Exchange") for plan in plans}) == 1
    assert sorted(collect_tuples(many_blocks_df)) == sorted(
        collect_tuples(few_blocks_df)
    )


def test_threshold_is_inclusive_and_lowest_doc_id_is_kept(corpus):
    letters = list(string.ascii_lowercase)
    rows = [(3, letters[:20]), (2, letters[:17]), (1, letters[3:24]), (0, [])]
    docs = corpus((doc_id, " ".join(tokens)) for doc_id, tokens in rows)
    deduplicated = drop_near_duplicates(docs, width=1, min_percent=85)
    assert_same_rows(deduplicated, collect_tuples(docs.where("doc_id != 3")))


def test_large_near_duplicate_cluster_forms_one_family_of_bounded_groups(
    corpus, matrix_of
):
    original = " ".join(words("crowd", 80))
    matrix = matrix_of(
        corpus((doc_id, f"{original} copy{doc_id}") for doc_id in range(3000))
    )
    groups = matrix.select("family", "connected", F.size("sizes"), F.input_file_name())
    families, connected, sizes, files = zip(*collect_tuples(groups), strict=True)
    assert (
        len(set(families)) == 1
        and all(connected)
        and find_candidate_family_pairs(matrix).isEmpty()
    )
    assert (
        sum(sizes) == 3000 and max(sizes) <= MAX_GROUP_MEMBERS and len(set(files)) > 2
    )


def test_groups_sharing_only_boilerplate_are_not_candidate_pairs(
    corpus, matrix_of, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.token_groups.MAX_GROUP_MEMBERS", 8)
    texts = (
        " ".join(words(doc_id // 2, 40) + words("passage", 100))
        for doc_id in range(1000)
    )
    matrix = matrix_of(corpus(enumerate(texts)))
    assert (
        matrix.count() > 100
        and find_candidate_family_pairs(matrix).count() <= 3 * matrix.count()
    )
