"""Secret detection using known patterns and a randomness score.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if its log-likelihood ratio under the two
models is high. Training and scanning use only built-in Spark functions.
"""

import json
import math
import string
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.llm.documents import sample_texts
from tallyhouse.llm.spans import Pattern, let, pattern_spans, add_uncontained_spans
from tallyhouse.llm.texts import sanitize_text

_SECRET_NAME_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"
_ASSIGNMENT_PATTERN = (
    rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNMENT_PATTERN, 2)) >= 6


SECRET_PATTERNS = (
    Pattern("assign", _ASSIGNMENT_PATTERN, _has_long_value),
    Pattern("access", "AKIA[A-Z0-9]{16,}"),
    Pattern("hex", "[0-9a-f]{24,}"),
)

# Characters used in keys and identifiers. State 0 is the start state or any other character.
_ALPHABET = string.ascii_lowercase + string.digits + string.ascii_uppercase + "+/_-"
_N_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5
# Markov chains are memoryless, so a placeholder such as xxxxxxxxxxxxxxxx would score as random.
_MIN_DISTINCT_CHARACTERS = 6

# Common words in variable names, config keys and file names.
_CODE_WORDS = """
    abstract access account adapter add address api application array async attribute auth base
    batch buffer build cache callback change check child class client column command config
    connection content context controller count create current data database date default delete
    description display document element enable end engine entry error event exception execute
    export factory field file filter find first format frame function get global group handler hash
    header helper http id image import index info init input instance interface item java job json
    key last layout length level library line list load local lock log manager map max message
    method min model module name network new next node number object offset on open option order
    output package page parameter parse path pool position process property provider proxy public
    python query queue read record register remove request resource response result retry return
    row run schema search server service session set size source sql src start state status stream
    string system table task test text thread time timeout to type update url user util valid value
    version view window with worker write xml
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. identifier) for each state transition."""

    log_ratios: list[float]

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Fit on the strings in ``sample``, labelled by ``is_random``. Nulls are ignored."""
        transitions = samples.select(
            "is_random", F.explode(_transition_indices(F.col("sample"))).alias("step")
        )
        counts = {label: [_SMOOTHING] * _N_STATES**2 for label in (True, False)}
        for label, index, count in (
            transitions.dropna().groupBy("is_random", "step").count().collect()
        ):
            counts[label][index] += count
        pairs = zip(
            _transition_log_probs(counts[True]),
            _transition_log_probs(counts[False]),
            strict=True,
        )
        return cls(
            [
                round(random_logp - identifier_logp, 3)
                for random_logp, identifier_logp in pairs
            ]
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score ``token``. Positive values favour a random string over an identifier."""
        log_ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + log_ratios[index],
        )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Scan each row for secrets and return ``doc_id``, ``text``, ``pattern_spans`` and ``spans``.

    ``spans`` holds the pattern matches plus a ``random`` span for each token that has at least
    ``min_length`` characters, enough distinct characters and a letter, scores at least
    ``min_log_ratio``, and is not contained in another span. Null text is treated as empty and has
    no spans. Rows are scanned independently without a shuffle, so duplicates are preserved.
    """

    def looks_random(token: Column) -> Column:
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(token, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        meets_threshold = model.log_likelihood_ratio(token) >= min_log_ratio
        return token.rlike("[A-Za-z]") & meets_threshold & has_enough_distinct_chars

    random_pattern = Pattern(
        "random", f"[A-Za-z0-9+/_-]{{{min_length},}}", looks_random
    )
    matches_df = docs.select(
        "doc_id", evaluate_once(sanitize_text("text")).alias("text")
    ).select(
        "doc_id",
        "text",
        pattern_spans(F.col("text"), SECRET_PATTERNS).alias("pattern_spans"),
        random_pattern.spans(F.col("text")).alias("random_spans"),
    )
    spans = add_uncontained_spans(F.col("pattern_spans"), F.col("random_spans"))
    return matches_df.select("doc_id", "text", "pattern_spans", spans.alias("spans"))


def generate_labelled_samples(
    docs: DataFrame, max_texts: int = 300, n_generated: int = 20_000
) -> DataFrame:
    """Generate synthetic training samples for use when no labelled data is available.

    Produces ``n_generated`` random strings (hash digests in common key encodings) and the same
    number of identifiers built from common code words. Additional identifiers are built from word
    trigrams in up to ``max_texts`` texts of ``docs``, so the corpus's languages do not look random.
    """
    seeds = docs.sparkSession.range(n_generated)
    seed = F.col("id")
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    code_words = F.array(
        *(_choose_by_hash(vocabulary, seed, F.lit(i)) for i in range(3))
    )
    trigrams = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)([A-Za-z][a-z]{1,19} ){3}"), 0
    )
    corpus_trigrams = sample_texts(docs, max_texts).select(
        F.explode(trigrams).alias("triple")
    )
    words = seeds.select(code_words.alias("words")).union(
        corpus_trigrams.distinct().select(F.split(F.lower(F.trim("triple")), " "))
    )
    random_samples = seeds.select(
        _random_string(seed).alias("sample"), F.lit(True).alias("is_random")
    )
    return random_samples.union(
        words.select(_random_identifier(F.col("words")), F.lit(False))
    )


def _random_string(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 40)
    base62 = F.translate(base64, "+/", "")
    encodings = [
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    ]
    hexadecimal = F.substring(digest, 1, 32)
    return _choose_by_hash(F.array(*encodings, hexadecimal, F.upper(hexadecimal)), seed)


def _random_identifier(words: Column) -> Column:
    pascal = F.array_join(F.transform(words, F.initcap), "")
    camel = F.concat(
        words[0], F.substring(pascal, F.length(words[0]) + 1, F.length(pascal))
    )
    snake, kebab, path, concatenated = (
        F.array_join(words, sep) for sep in ("_", "-", "/", "")
    )
    number = F.pmod(F.hash(words), F.lit(2100)).cast("string")
    numbered = [
        F.concat_ws("_", snake, number),
        F.concat(camel, F.substring(number, 1, 2)),
    ]
    styles = F.array(
        pascal, camel, snake, F.upper(snake), kebab, path, concatenated, *numbered
    )
    return _choose_by_hash(styles, words)


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return let(choices, lambda values: values[F.pmod(F.hash(*seeds), F.size(values))])


def _transition_indices(token: Column) -> Column:
    """Return the flat matrix index of the transition into each character of ``token``."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.zeroifnull(F.get(states, i - 1)) * _N_STATES + state,
        )

    characters = F.split(token, "")
    return let(
        F.transform(characters, lambda char: F.position(char, F.lit(_ALPHABET))),
        encode_transitions,
    )


def _transition_log_probs(counts: list[float]) -> list[float]:
    row_totals = [
        sum(counts[start : start + _N_STATES])
        for start in range(0, len(counts), _N_STATES)
    ]
    return [
        math.log(count / row_totals[index // _N_STATES])
        for index, count in enumerate(counts)
    ]
