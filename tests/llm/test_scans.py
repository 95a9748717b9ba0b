"""Tests for secret and PII detection. All keys, people and numbers are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import surrogates
from tallyhouse.llm.personal_data import PII_PATTERNS, find_personal_data
from tallyhouse.llm.queries import personal_data_spans, secret_spans
from tallyhouse.llm.secret_scan import (
    SECRET_PATTERNS,
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from tallyhouse.llm.skip_chain import SkipChainTagger, TokenGraph, Weights
from tallyhouse.llm.spans import pattern_spans, redact_spans, format_spans
from tallyhouse.llm.texts import TextBlock
from tests.llm.corpora import edge_case_rows, generate_text, words
from tests.support import assert_same_rows, get_final_plan, collect_tuples


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(match)[::-1])
    )
    return 14 <= len(digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}
FRAGMENTS = [
    *'=:"🧾é  .-+@_(\n',
    *"token Api_Key PASSWD ſecret AKIA ABCD1234 0123456789ab abc a@b.c 1.2 255 256 0007".split(),
    *(" = ", "+1 (555) 010", "4111 1111 1111 1111", "10.0.0.1"),
]


def reference_spans(text, rules):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (regex, is_valid)) in enumerate(rules.items())
        for match in re.finditer(regex, text)
        if is_valid(match)
    ]
    return [span for *_, span in sorted(matches)]


def extract_span_texts(rows, spans_df):
    """Map each document id to the (text, kind) pairs of its spans."""
    texts = dict(rows)
    return {
        doc_id: [
            (texts[doc_id][span["start"] : span["end"]], span["kind"]) for span in spans
        ]
        for doc_id, spans in collect_tuples(spans_df.select("doc_id", "spans"))
    }


@pytest.fixture(scope="module")
def background(corpus):
    return corpus((doc_id, generate_text(doc_id, lines=30)) for doc_id in range(1400))


@pytest.fixture(scope="module")
def randomness(background):
    return RandomnessModel.fit(generate_labelled_samples(background))


@pytest.fixture(scope="module")
def tagger(background):
    return SkipChainTagger.fit(
        surrogates.generate_surrogate_examples(background), surrogates.KINDS
    )


@pytest.mark.parametrize(
    ("patterns", "rules"), [(SECRET_PATTERNS, SECRET_RULES), (PII_PATTERNS, PII_RULES)]
)
def test_pattern_spans_match_reference_regexes(corpus, patterns, rules):
    rng = random.Random(1)
    rows = [
        (size, "".join(rng.choices(FRAGMENTS, k=size)))
        for size in [*range(400), 60_000]
    ]
    rows += [
        (-1, "token=token: abcdefgh"),
        (-2, "a@b.c_d@e.f+g@h.i 1.2.3.4.5.6.7.8 999.1.2.3.4"),
    ]
    spans_df = corpus(rows).select(
        "doc_id", format_spans(pattern_spans(F.col("text"), patterns))
    )
    expected = [
        (doc_id, ",".join(reference_spans(text, rules))) for doc_id, text in rows
    ]
    assert all(kind in expected[400][1] for kind in rules)
    assert_same_rows(spans_df, expected)


@pytest.mark.parametrize(
    ("query", "rules"), [(secret_spans, SECRET_RULES), (personal_data_spans, PII_RULES)]
)
def test_sample_reports_match_reference(
    spark, sample_book, sample_documents, query, rules
):
    texts, false_positives = dict(sample_documents), 0
    report = collect_tuples(query(spark, sample_book))
    for doc_id, *counts, digest, spans, n_spans in report:
        expected = reference_spans(texts[doc_id], rules)
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in rules
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in expected] == expected
        false_positives += n_spans and not re.search("[0-9]", texts[doc_id])
    assert len(report) == len(texts) and false_positives <= len(texts) / 200


def test_redaction_replaces_overlapping_spans_once(corpus):
    rows = [(1, f"🧾 token={'ab' * 12}. and {'0' * 24}!"), (2, "nothing"), (3, None)]
    text = F.col("text")
    redacted_df = corpus(rows).select(
        "doc_id", redact_spans(text, pattern_spans(text, SECRET_PATTERNS))
    )
    assert_same_rows(redacted_df, [(1, "🧾 <assign> and <hex>!"), *rows[1:]])


def test_distinguishes_unseen_random_strings_from_identifiers(corpus, randomness):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 44))) for _ in range(200)]
    identifiers = """
        getElementsByTagName AbstractSingletonProxyFactoryBean MAXIMUM_CONNECTION_LIFETIME
        internationalization usr/local/share/applications text-embedding-large-v2 parseUtf8Document
        quarterly_report_2023_final Donaudampfschifffahrt 1234567890123456789""".split()
    rows = list(enumerate(f"see {token}, then" for token in [*keys, *identifiers]))
    spans = extract_span_texts(rows, find_secrets(corpus(rows), randomness))
    assert (
        sum(spans[doc_id] == [(key, "random")] for doc_id, key in enumerate(keys))
        >= 196
    )
    assert not any(spans[doc_id] for doc_id in range(len(keys), len(rows)))


def test_secret_scan_handles_edge_case_rows_without_python_udfs_or_shuffle(
    corpus, randomness
):
    rows = [*edge_case_rows(), (1, "🧾 token: q8Zk3Lw9Xv2Bn7Tr5Yp1")]
    secrets_df = find_secrets(corpus(rows), randomness)
    assert not re.search("Python|Arrow|Exchange", get_final_plan(secrets_df))
    assert secrets_df.count() == len(rows)
    spans = {
        doc_id: spans
        for doc_id, spans in extract_span_texts(rows, secrets_df).items()
        if spans
    }
    assert spans == {1: [("token: q8Zk3Lw9Xv2Bn7Tr5Yp1", "assign")]}


@pytest.mark.parametrize("repeats", [0, 2, 15])
def test_unambiguous_mention_propagates_label_to_distant_similar_mentions(
    corpus, tagger, repeats
):
    names = ["Varekul", *["Varekulova", "Varekul"] * repeats]
    mentions = " ".join(
        f"{name} {' '.join(words(i, 40))}" for i, name in enumerate(names)
    )
    rows = [(1, f"takalo Mr. {mentions}"), (2, f"takalo {mentions}")]
    spans = extract_span_texts(rows, find_personal_data(corpus(rows), tagger))
    assert spans == {1: [(name, "person") for name in names], 2: []}


def test_tagger_detects_pii_missed_by_patterns_and_handles_edge_case_rows(
    corpus, tagger
):
    text = "🧾 bo jo.42@mail.example.com ka lo mi call (555) 010-0199 su ta card 1234567812345678 no"
    rows = [*edge_case_rows(), (1, f"{text} version 4.0. since 2019")]
    pii_df = find_personal_data(corpus(rows), tagger)
    spans = extract_span_texts(rows, pii_df)
    assert (
        pii_df.count() == len(rows) and spans[9000] == spans[9001] == spans[9100] == []
    )
    assert spans[1] == [
        ("jo.42@mail.example.com", "email"),
        ("(555) 010-0199", "contact"),
        ("1234567812345678", "number"),
    ]


def test_tagger_precision_and_recall_on_unseen_examples(corpus, tagger):
    examples = [
        surrogates.plant_entities(generate_text(-seed), seed) for seed in range(1, 400)
    ]
    docs_df = corpus(enumerate(example["text"] for example in examples))
    predicted = collect_tuples(docs_df.select("doc_id", F.inline(tagger.spans("text"))))
    expected = {
        (n, *span.values())
        for n, example in enumerate(examples)
        for span in example["spans"]
    }
    true_positives = len(expected & set(predicted))
    assert true_positives > 0.9 * len(predicted) and true_positives > 0.85 * len(
        expected
    )


def test_loopy_belief_propagation_approximates_exact_marginals(tagger):
    graph = TokenGraph(TextBlock(["Anna met old Anna"]))
    matrix = (
        np.random.default_rng(0).normal(0, 0.4, tagger.matrix.shape).astype(np.float32)
    )
    weights = Weights.within(matrix)
    weights.skip[:] = weights.skip + weights.skip.T
    beliefs = graph.propagate(weights)
    unary = np.exp(sum(weights.features[feature] for feature in graph.features))
    unary[graph.mentions] *= unary[beliefs.lenders]
    chain = np.exp(weights.chain)
    skip = np.exp(weights.skip)
    joint = np.einsum("a,b,c,d,ab,bc,cd,ad->abcd", *unary, chain, chain, chain, skip)
    exact = [np.einsum(f"abcd->{token}", joint) / joint.sum() for token in "abcd"]
    assert graph.skips.tolist() == [[0], [3]]
    assert beliefs.marginals.T == pytest.approx(np.array(exact), abs=0.01)
