"""Regex-based PII candidate generators and the features used to classify their matches.

Every pattern runs in linear time: quantifiers are bounded or possessive, and a match cannot start
in the middle of a character run that has already failed to match.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    transform,
    when,
    zip_with,
)

from flowgauge.functions.rows import let, record
from flowgauge.llm.expressions import running

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12

# Keywords that precede a non-PII number or code, and units that follow one.
_NON_PII_CUES = (
    "order|invoice|version|build|commit|checksum|sha|serial|part|isbn|ticket|tracking|"
    "total|price|published|updated|released|page|id|ref"
)
_UNITS = "usd|eur|km|kg|ms|bytes|items|people|views|points"

# Matches separated only by this pattern form a list and share the first item's preceding context.
_LIST_SEPARATOR = r"(?i)\A(?:[,;] ?|,? (?:/|or|and|oder|und|ou|et|o|y) )\z"


@dataclass(frozen=True)
class CandidateGenerator:
    """Extracts matches of ``pattern`` from texts that pass the cheaper ``trigger`` prefilter.

    The trigger is only an optimisation: every text that matches ``pattern`` must match it too.
    ``check`` is the strict format or checksum validator for this kind of PII, and ``cues`` are
    context keywords that typically precede it.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[Column], Column]
    cues: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _full_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _is_card(value: Column, min_digits: int) -> Column:
    def passes_luhn(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            split(reverse(digits), "").cast("array<int>"),
            lambda digit, i: when(i % 2 == 0, digit).otherwise(doubled[digit]),
        )
        checksum_valid = (
            aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
        )
        return length(digits).between(min_digits, 19) & checksum_valid

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), r"\A(.{4})(.*)", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(numbers, lit(0), update_remainder) == 1


# A match from one of these generators that passes validation is PII regardless of context.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"\d",
        r"(?<!\d)\d++(?:\.\d++){3}",
        _full_matcher(r"(?:0*+(?:25[0-5]|2[0-4]\d|1\d\d|\d{0,2})(?:\.|\z)){4}"),
    ),
    CandidateGenerator(
        "card", r"\d", r"\d(?:[\x20-]?\d)++", lambda value: _is_card(value, 16)
    ),
    CandidateGenerator(
        "phone",
        r"\d",
        r"\+\d[\x20().\d-]+\d",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

_SECRET_CUES = "password|passwd|pwd|secret|token|key|apikey|bearer|credentials?"
_is_vendor_key = _full_matcher(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|(?:gh[pos]_|sk[-_]|xox[bp]-|AIza).{16,}"
)
_is_placeholder = _full_matcher(r"(?i)[$<{%*].*|x+|pass(?:word)?|pwd|secret")
_has_card_grouping = _full_matcher(r"[3-6]\d{3}([ .-]?)\d++(?:\1\d++)*+")

# High-recall generators. Their matches may overlap, and the model decides which ones are PII.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "masked_email",
        r"[\[({ ](?:(?i:at)[\])} ]|@ )",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[({]at[\])}] ?| at | @ )[a-z\d-]{1,63}+"
        r"(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[a-z\d-]{1,63}+){1,4}",
        _full_matcher(
            r"(?i).*(?:[\[({]at[\])}]| @ ).*|.* dot (?:com|org|net|edu|gov|[a-z]{2})"
        ),
        "e-?mail|mail|write|contact|reach",
    ),
    CandidateGenerator(
        "ipv6",
        "[=:]",
        r"(?i)(?<![\w:])(?:[\da-f]{0,4}+:){2,7}+[\da-f]{1,4}+(?![\w:])",
        _full_matcher(r"\w{4}(?::\w+){7}|\w{4}(?::\w+)*::[\w:]+"),
        "ip|ipv6|host|client|address|from",
    ),
    CandidateGenerator(
        "iban",
        r"\d",
        r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        _is_iban,
        "iban|account|transfer|konto|compte|cuenta",
    ),
    CandidateGenerator(
        "other_card",
        r"\d",
        r"(?<!\d)\d(?:[ .-]?\d){12,18}(?!\d)",
        lambda value: _is_card(value, 13) & _has_card_grouping(value),
        "card|visa|amex|mastercard|karte|carte|tarjeta",
    ),
    CandidateGenerator(
        "other_phone",
        r"\d",
        r"(?<![\d(+])[+(]?\d[\d ().-]{5,17}\d(?!\d)",
        _full_matcher(
            r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
            r"|0\d(?:[ .]\d\d){4}|0\d{2,4} \d{3,4} ?\d{3,4}"
        ),
        "phone|tel|telefon|telephone|call|mobile|cell|fax",
    ),
    CandidateGenerator(
        "national_id",
        r"\d",
        r"(?<!\d)\d{3}[ -]?\d{2}[ -]?\d{4}(?!\d)",
        _full_matcher(r"(?!000|666)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
        "ssn|social security|taxpayer",
    ),
    CandidateGenerator(
        "secret",
        r"[\w/+-]{16}",
        r"(?<![\w/+-])[\w/+-]{16,}+",
        _is_vendor_key,
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        "[=:]",
        r"""(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+""",
        _is_vendor_key,
        _SECRET_CUES,
    ),
    # Multi-part secrets: PEM blocks, JSON Web Tokens, and passwords embedded in URLs.
    CandidateGenerator(
        "secret",
        "-----BEGIN ",
        r"-----BEGIN [A-Z\d ]{1,32}+-----(?:[^-]++|-(?!----))*+-----END [A-Z\d ]{1,32}+-----",
        lambda value: value.contains("PRIVATE KEY"),
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        "eyJ",
        r"(?<![\w-])eyJ[\w-]{8,}+(?:\.[\w-]{8,}+){2}",
        lambda value: value.contains(".eyJ"),
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "secret",
        r"://[^\s:/@]*+:[^\s/@]++@",
        r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)",
        lambda value: ~_is_placeholder(value),
        _SECRET_CUES,
    ),
    CandidateGenerator(
        "birth_date",
        r"\d",
        r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\d)",
        _full_matcher(r"(?:19|20)\d\d-.*|.*[./](?:19|20)\d\d"),
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
)

HIGH_CONFIDENCE_KINDS = tuple(
    generator.kind for generator in HIGH_CONFIDENCE_GENERATORS
)
KINDS = tuple(
    dict.fromkeys(
        generator.kind
        for generator in HIGH_CONFIDENCE_GENERATORS + CANDIDATE_GENERATORS
    )
)


def find_high_confidence_spans(text: Column) -> Column:
    """Return ``kind``, ``start`` and ``end`` of each valid ``HIGH_CONFIDENCE_GENERATORS`` match."""

    def build_span(generator: CandidateGenerator, match: Column) -> Column:
        span = record(kind=lit(generator.kind), start=match.start, end=match.end)
        return when(generator.check(match.value), span)

    return array_compact(_run_generators(text, HIGH_CONFIDENCE_GENERATORS, build_span))


def find_candidates(text: Column) -> Column:
    """Return ``kind``, ``start``, ``end`` and ``features`` of each ``CANDIDATE_GENERATORS`` match."""

    def build_candidate(generator: CandidateGenerator, match: Column) -> Column:
        return record(
            kind=lit(generator.kind),
            match=match,
            checked=generator.check(match.value),
            cued=_contains_keyword(match.before, generator.cues),
        )

    def with_features(candidate: Column) -> Column:
        offsets = {"start": candidate.match.start, "end": candidate.match.end}
        return record(
            kind=candidate.kind, **offsets, features=_extract_features(candidate)
        )

    return transform(
        _run_generators(text, CANDIDATE_GENERATORS, build_candidate), with_features
    )


def _extract_features(candidate: Column) -> Column:
    value = candidate.match.value
    before = candidate.match.before
    after = candidate.match.after

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length(value)

    format_features = [
        array_position(lit(list(KINDS)), candidate.kind),
        candidate.checked,
        length(value),
        *map(match_ratio, (r"\d", "[a-z]", "[A-Z]", r"[\W_]", r"\d(?=\D)|\D(?=\d)")),
    ]
    context_features = [
        candidate.cued,
        _contains_keyword(before, _NON_PII_CUES),
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\w#$/-]\z") | after.rlike(r"\A[/.-]?\w"),
        after.rlike(rf"(?i)\A ?(?:%|(?:{_UNITS})\b)"),
    ]
    return array(
        *(feature.cast("double") for feature in format_features + context_features)
    )


def _contains_keyword(context: Column, keywords: str) -> Column:
    return context.rlike(rf"(?i)(?<![a-z])(?:{keywords})(?![a-z])")


def _run_generators(
    text: Column,
    generators: Sequence[CandidateGenerator],
    map_match: Callable[[CandidateGenerator, Column], Column],
) -> Column:
    """Apply ``map_match`` to every generator's matches, evaluating each distinct trigger once."""

    def run_generator(generator: CandidateGenerator) -> Column:
        matches = _find_matches(text, generator.pattern)
        return transform(matches, lambda match: map_match(generator, match))

    groups = []
    for trigger in dict.fromkeys(generator.trigger for generator in generators):
        results = (
            run_generator(generator)
            for generator in generators
            if generator.trigger == trigger
        )
        groups.append(when(text.rlike(trigger), concat(*results)).otherwise(array()))
    return concat(*groups)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and surrounding context.

    Offsets are computed as a cumulative sum of the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        partial_matches = zip_with(
            running(lengths, operator.add),
            _preceding_contexts(F.slice(gaps, 1, size(values))),
            lambda end, before: record(end=end, before=before),
        )
        return transform(
            partial_matches,
            lambda match, i: record(
                value=values[i],
                start=match.end - length(values[i]),
                end=match.end,
                before=match.before,
                after=left(gaps[i + 1], lit(_CONTEXT_AFTER)),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def _preceding_contexts(gaps: Column) -> Column:
    """Return the context before each match, forward-filled from the first item within a list."""

    def context_or_null(gap: Column, i: Column) -> Column:
        return when(
            (i == 0) | ~gap.rlike(_LIST_SEPARATOR), right(gap, lit(_CONTEXT_BEFORE))
        )

    return running(
        transform(gaps, context_or_null),
        lambda previous, current: coalesce(current, previous),
    )
