"""Tests for near-duplicate cluster members and links against a brute-force all-pairs reference."""

from itertools import combinations

import pytest

from tallyhouse.llm.jaccard_join import find_near_duplicates
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize("all_pairs", [False, True])
def test_similar_pairs_share_a_leader_or_have_linked_leaders(corpus, all_pairs):
    token_sets = {
        doc_id: {f"w{doc_id + offset}" for offset in range(30)} for doc_id in range(40)
    }
    token_sets |= {40: token_sets[0], 41: {"alone"}, 42: set()}
    rows = [
        *((doc_id, " ".join(sorted(tokens))) for doc_id, tokens in token_sets.items()),
        (None, "alone"),
    ]
    result = find_near_duplicates(
        corpus(rows), width=1, min_percent=80, all_pairs=all_pairs
    )

    leaders = dict(collect_tuples(result.members))
    assert (
        result.members.count() == len(token_sets)
        and leaders.keys() == token_sets.keys()
    )
    assert all(doc_id == leader for doc_id, leader in leaders.items()) == all_pairs
    expected_links = {
        tuple(sorted((leaders[a], leaders[b])))
        for a, b in combinations(token_sets, 2)
        if leaders[a] != leaders[b]
        and 5 * len(token_sets[a] & token_sets[b])
        >= 4 * len(token_sets[a] | token_sets[b])
    }
    assert expected_links
    assert_same_rows(result.links, list(expected_links))
    components = dict(collect_tuples(result.classes.select("doc_id", "component_id")))
    assert components == dict.fromkeys(range(41), 0) | {41: 41, 42: 42, None: None}
    assert all(
        components[doc_id] == components[leader] for doc_id, leader in leaders.items()
    )
