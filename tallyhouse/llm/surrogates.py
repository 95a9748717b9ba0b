"""Generate synthetic PII training examples for use when no labeled data is available.

Synthetic names, contact details and numbers are inserted into passages sampled from the corpus. The
tagger learns the corpus text as the negative class, and the entities by their shape and context.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.documents import hash_fraction, sample_texts
from tallyhouse.llm.spans import SPANS_TYPE

KINDS = ("person", "contact", "number")

# Context phrases for each kind of entity. The braces are a placeholder for the entity value.
_CONTEXT_TEMPLATES = {
    "person": """
        Mr {}|Mr. {}|Mrs {}|Mrs. {}|Ms {}|Ms. {}|Miss {}|Dr {}|Dr. {}|Prof. {}|Dear {},|Hello {},|
        Herr {}|Frau {}|Monsieur {}|Madame {}|Mme {}|Señor {}|Señora {}|Sr. {}|Sra. {}|Name: {}|
        my name is {}|My name is {}|je m'appelle {}|ich heiße {}|me llamo {}|signed by {}|
        written by {}|Author: {}|Regards, {}|Sincerely, {}|patient {}|customer {}|contact {}""",
    "contact": "{}|{}|{}|call {}|phone {}|Phone: {}|Tel. {}|mobile {}|write to {}|reach me at {}",
    "number": "{}|{}|{}|card {}|account {}|account number {}|IBAN {}|SSN {}|ID: {}",
    "place": "{}|{}|{}|in {}|on {}|the {}|of {}|from {}|to {}|at {}",
    "figure": "{}|{}|in {}|on {}|version {}|page {}|about {}|since {}|or {}|and {}",
}
_ENDINGS = "||.|,"
_REPEAT_COUNTS = (0, 0, 0, 1, 1, 2, 3, 5, 9)
_REPETITIVE_TEXT_RATE = 0.1

# Value formats: 9 is a digit, A an uppercase letter, H eight hex digits, w a word and W a
# capitalized word. "place" and "figure" are hard negatives, which resemble PII but are not.
_VALUE_FORMATS = {
    "person": "W|W W|W W",
    "contact": """
        (999) 999-9999|999-999-9999|999.999.9999|099 9999 9999|09 99 99 99 99|0999 9999999|
        +9 (999) 999-9999|+99 99 9999 9999|w.w@w.w|w.99@w9.w.w|w@w.w|w [at] w [dot] w|w(at)w.w""",
    "number": """
        9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999|999999999999999|999-99-9999|
        AA99 9999 9999 9999 9999 99|AA99999999999999999999|199.199.99.199|99.199.199.9""",
    "place": "W|W|W W",
    "figure": """
        9|99|999|9999|9.9|9.9.|9.99.9|99.99|9,999|99%|9999-99-99|99.99.9999|99:99|AA|
        AA-AA|w.w|w/w|w_w|w=HH|HHHH|"HHHHH"|AAAA9AA99AAA9A""",
}
_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgjklmnprstvz"
    for vowel in ("a", "e", "i", "o", "ur")
]

# Passages have up to 60 words. Those that may already contain PII are filtered out.
_PASSAGE_PATTERN = r"\S{1,100}(\s{1,3}\S{1,100}){0,59}"
_POSSIBLE_PII_PATTERN = r"@|[0-9]([ ().-]{0,2}[0-9]){4}"


def generate_surrogate_examples(
    docs: DataFrame, max_texts: int = 1500, max_examples: int = 8000
) -> DataFrame:
    """Generate up to ``max_examples`` (``text``, ``spans``) rows from up to ``max_texts`` texts."""
    passages = F.explode(
        F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0)
    ).alias("passage")
    clean_passages = (
        sample_texts(docs, max_texts)
        .select(passages)
        .where(~F.col("passage").rlike(_POSSIBLE_PII_PATTERN))
    )
    seeded = clean_passages.distinct().select(
        "passage", F.xxhash64("passage").alias("seed")
    )
    # Pad with empty passages so that a small corpus still yields enough examples.
    padding = docs.sparkSession.range(max_examples, numPartitions=1).select(
        F.lit(""), "id"
    )
    sampled = (
        seeded.union(padding)
        .orderBy(F.col("passage") == "", hash_fraction("seed"))
        .limit(max_examples)
    )

    def annotate(passages: pa.Array, seeds: pa.Array) -> pa.Array:
        return pa.array(
            list(map(plant_entities, passages.to_pylist(), seeds.to_pylist()))
        )

    example = F.arrow_udf(annotate, f"text string, spans {SPANS_TYPE}")(
        "passage", "seed"
    )
    return sampled.select(example.alias("example")).select("example.*")


def plant_entities(passage: str, seed: int) -> dict:
    """Insert entities and hard negatives between words. Return ``text`` and entity ``spans``."""
    rng = random.Random(seed)
    words = (
        passage.split(" ") if passage else [_fill_format("w", rng) for _ in range(30)]
    )
    phrases = [(word, "", "", None) for word in words]
    for phrase in _generate_phrases(rng):
        phrases.insert(rng.randint(0, len(phrases)), phrase)
    text, spans = "", []
    for prefix, value, suffix, kind in phrases:
        start = len(text) + len(prefix)
        text += f"{prefix}{value}{suffix} "
        if kind:
            spans.append({"start": start, "end": start + len(value), "kind": kind})
    return {"text": text[:-1], "spans": spans}


def _generate_phrases(rng: random.Random) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield ``(prefix, value, suffix, kind)`` tuples. Some values recur without their context."""
    for category in (
        rng.choice(["person", *KINDS]),
        rng.choice(KINDS),
        "place",
        "figure",
    ):
        kind = category if category in KINDS else None
        value = _fill_format(_random_choice(_VALUE_FORMATS[category], rng), rng)
        prefix, suffix = _random_choice(_CONTEXT_TEMPLATES[category], rng).split("{}")
        yield prefix, value, suffix or _random_choice(_ENDINGS, rng), kind
        for _ in range(
            rng.choice(_REPEAT_COUNTS) if category in ("person", "place") else 0
        ):
            repeat_prefix = rng.choice(["", _fill_format("w. ", rng)])
            yield repeat_prefix, rng.choice(value.split()), _random_choice(
                _ENDINGS, rng
            ), kind
    # Add a negative example so that repetition alone does not get a word tagged as a name.
    if rng.random() < _REPETITIVE_TEXT_RATE:
        word = _fill_format("W", rng) + _random_choice(_ENDINGS, rng)
        yield "", " ".join([word] * rng.randint(3, 40)), "", None


def _random_choice(choices: str, rng: random.Random) -> str:
    return rng.choice(choices.split("|")).strip()


def _fill_format(value_format: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "H":
            return rng.randbytes(4).hex()
        if match[0] in "9A":
            return rng.choice(
                string.digits if match[0] == "9" else string.ascii_uppercase
            )
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return word.capitalize() if match[0] == "W" else word

    return re.sub("[9AHwW]", fill_placeholder, value_format)
