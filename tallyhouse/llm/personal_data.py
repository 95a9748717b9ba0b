"""PII detection using validated regex patterns and a skip-chain conditional random field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import evaluate_once
from tallyhouse.llm.skip_chain import SkipChainTagger
from tallyhouse.llm.spans import Pattern, pattern_spans, add_uncontained_spans
from tallyhouse.llm.texts import sanitize_text


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    """Check whether the match has 14 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_value(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(
        F.split(F.reverse(_extract_digits(match)), ""), compute_luhn_value
    )
    checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
    return F.length(_extract_digits(match)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


# A match can only start where a run of its leading characters starts or the previous match ended.
# The anchors and possessive quantifiers prevent backtracking on long runs without changing matches.
PII_PATTERNS = (
    Pattern(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, hint="+"),
)


def find_personal_data(docs: DataFrame, tagger: SkipChainTagger) -> DataFrame:
    """Detect PII, returning ``doc_id``, ``text``, ``pattern_spans`` and ``spans`` for each row.

    ``spans`` holds the pattern spans plus any ``tagger`` entities not contained in one. Null text is
    treated as empty and has no spans. No shuffle is performed, so duplicate rows are preserved.
    """
    tagged = docs.select("doc_id", "text", tagger.spans("text").alias("entities"))
    sanitized = tagged.withColumn("text", evaluate_once(sanitize_text("text")))
    annotated = sanitized.withColumn(
        "pattern_spans", pattern_spans(F.col("text"), PII_PATTERNS)
    )
    spans = add_uncontained_spans(F.col("pattern_spans"), F.col("entities"))
    return annotated.select("doc_id", "text", "pattern_spans", spans.alias("spans"))
