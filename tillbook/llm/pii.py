"""PII detection and masking using only built-in column functions, with no shuffle.

For each PII type, a regular expression finds candidate spans, a validator checks them, and nearby
context words raise or lower the score. The patterns are written so that Java matches them in linear
time and without recursion, even on very long runs of letters or digits.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    exists,
    flatten,
    forall,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

# Context words suggesting that a nearby number is a non-personal identifier.
NON_PII_CONTEXT_WORDS = (
    "build|invoice|isbn|order|part|release|serial|sku|tracking|version"
)

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.3


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    digits = reverse(regexp_extract_all(number, lit("[0-9]"), 0))
    return (
        aggregate(transform(digits, weight_digit), lit(0), lambda a, b: a + b) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN has valid check digits (ISO 7064)."""

    def accumulate(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return (
        aggregate(regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), accumulate)
        == 1
    )


def _digit_count(match: Column) -> Column:
    return length(regexp_replace(match, "[^0-9]", ""))


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class PiiRecogniser:
    """Detection rules for one type of PII.

    ``clue`` is a prefilter: only texts containing it (or any digit, if unset) are searched. A match
    validated by ``confirms`` gets the base ``score``. It is reported if ``certain`` is set or its
    context-adjusted score meets the threshold.
    """

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context_words: str
    certain: bool = False
    clue: str | None = None


PII_RECOGNISERS = (
    PiiRecogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        score=0.8,
        context_words="contact|email|mail|reply|write",
        certain=True,
        clue="@",
    ),
    PiiRecogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _has_valid_octets,
        score=0.6,
        context_words="address|client|host|ip|login|server",
        certain=True,
    ),
    PiiRecogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda match: _digit_count(match).between(14, 19) & passes_luhn(match),
        score=0.7,
        context_words="amex|card|credit|debit|expires|mastercard|payment|visa",
        certain=True,
    ),
    PiiRecogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: _digit_count(match).between(10, 15),
        score=0.6,
        context_words="call|cell|fax|mobile|phone|tel|telephone",
        certain=True,
        clue="+",
    ),
    PiiRecogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        lambda match: length(replace(match, lit(" "))).between(15, 34)
        & passes_mod_97(match),
        score=0.8,
        context_words="account|bank|iban|transfer",
    ),
    PiiRecogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        context_words="social security|ssn|taxpayer",
    ),
    PiiRecogniser(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda match: match.rlike(r"^\(?[2-9]"),
        score=0.3,
        context_words="call|cell|fax|mobile|phone|tel|telephone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    *,
    text: str = "text",
    kinds: Sequence[PiiRecogniser] = PII_RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add or replace a ``spans`` column listing the PII detected in each full text.

    Each span has ``start`` and exclusive ``end`` offsets in code points, a ``kind`` and a ``score``
    from 0 to 1. Spans are sorted by start, then by the order of ``kinds``; different kinds may
    overlap. Matches that fail validation are dropped entirely. Null and empty texts have no spans.
    Rows are processed independently, so duplicates get the same spans. Empty input returns no rows.
    """
    return docs.withColumn(
        "spans", _detect_spans(coalesce(text, lit("")), kinds, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    *,
    text: str = "text",
    kinds: Sequence[PiiRecogniser] = PII_RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a mask such as ``[EMAIL]``.

    Overlapping spans are merged into one mask, labelled with the first span's kind. Nulls and all
    other characters, columns and rows are unchanged.
    """
    spans = _detect_spans(coalesce(text, lit("")), kinds, min_score)
    masked = _let(
        spans, lambda found: when(size(found) > 0, _mask_spans(col(text), found))
    )
    return docs.withColumn(text, coalesce(masked, text))


def _detect_spans(
    text: Column, kinds: Sequence[PiiRecogniser], min_score: float
) -> Column:
    def detect_all_kinds(has_digit: Column) -> Column:
        spans_by_kind = [
            when(
                text.contains(kind.clue) if kind.clue else has_digit,
                _detect_spans_for_kind(text, kind, rank, min_score),
            )
            for rank, kind in enumerate(kinds)
        ]
        return flatten(array_compact(array(*spans_by_kind)))

    sorted_spans = sort_array(_let(text.rlike("[0-9]"), detect_all_kinds))
    return transform(sorted_spans, lambda span: span.dropFields("rank"))


def _detect_spans_for_kind(
    text: Column, kind: PiiRecogniser, rank: int, min_score: float
) -> Column:
    """Return the spans of one PII type, or null. Offsets are cumulative match and gap lengths."""

    def build_span(
        match: Column, gap_offset: Column, before: Column, after: Column
    ) -> Column:
        start = gap_offset + length(before)
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            (start + length(match)).alias("end"),
            lit(kind.name).alias("kind"),
            _score_match(kind, before, after).alias("score"),
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        spans = _let(
            _exclusive_scan(lengths, operator.add),
            lambda gap_offsets: transform(
                matches,
                lambda match, i: when(
                    kind.confirms(match),
                    build_span(match, gap_offsets[i], gaps[i], gaps[i + 1]),
                ),
            ),
        )
        return F.filter(
            spans, lambda span: span["score"] >= (0 if kind.certain else min_score)
        )

    return _let(
        regexp_extract_all(text, lit(kind.pattern), 0),
        lambda matches: when(
            exists(matches, kind.confirms),
            _let(split(text, kind.pattern), lambda gaps: locate_spans(matches, gaps)),
        ),
    )


def _score_match(kind: PiiRecogniser, before: Column, after: Column) -> Column:
    context_window = concat_ws(
        " ", right(before, lit(_CONTEXT_BEFORE)), left(after, lit(_CONTEXT_AFTER))
    )

    def score_context(context: Column) -> Column:
        positive_hit, negative_hit = (
            context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
            for words in (kind.context_words, NON_PII_CONTEXT_WORDS)
        )
        return positive_hit - negative_hit

    score = kind.score + _CONTEXT_WEIGHT * _let(context_window, score_context)
    return F.round(least(greatest(score, lit(0.0)), lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Concatenate the text segments between spans, appending a mask to all but the last."""

    def build_segment(start: Column, end: Column, mask: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"), mask.alias("mask"))

    def build_preceding_segment(span: Column, max_end: Column) -> Column:
        return build_segment(
            max_end, span["start"], format_string("[%s]", upper(span["kind"]))
        )

    def render_chunk(chunk: Column) -> Column:
        # Substring cost is linear in the offset, so extract the chunk's text first.
        offset = chunk[0]["start"]
        return _let(
            text.substr(offset + 1, element_at(chunk, -1)["end"] - offset),
            lambda chunk_text: transform(
                chunk,
                lambda seg: concat(
                    chunk_text.substr(
                        seg["start"] - offset + 1, seg["end"] - seg["start"]
                    ),
                    seg["mask"],
                ),
            ),
        )

    segments = concat(
        zip_with(
            spans, _exclusive_scan(spans["end"], greatest), build_preceding_segment
        ),
        array(build_segment(array_max(spans["end"]), length(text), lit(""))),
    )
    valid_segments = F.filter(segments, lambda seg: seg["start"] <= seg["end"])
    return array_join(
        flatten(transform(_let(valid_segments, _chunk_array), render_chunk)), ""
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), body)[0]


def _chunk_array(values: Column) -> Column:
    """Split an array of n > 0 elements into about sqrt(n) chunks."""
    chunk_size = ceil(sqrt(size(values))).cast("int")
    return transform(
        sequence(lit(1), size(values), chunk_size),
        lambda i: F.slice(values, i, chunk_size),
    )


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of ``values`` using ``combine``, starting from 0.

    Appending to an array copies it, so long arrays are processed in chunks.
    """

    def scan(elements: Column, initial: Column) -> Column:
        return aggregate(
            F.slice(elements, 1, size(elements) - 1),
            array(initial),
            lambda acc, x: concat(acc, array(combine(element_at(acc, -1), x))),
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(
            chunks, lambda chunk: aggregate(chunk, lit(0), lambda a, b: combine(a, b))
        )
        initial_values = _let(chunk_totals, lambda totals: scan(totals, lit(0)))
        return flatten(zip_with(chunks, initial_values, scan))

    return _let(_let(values, _chunk_array), scan_chunks)
