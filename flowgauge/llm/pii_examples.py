"""Synthetic labelled sentences used to train the default PII model.

All values are randomly generated and do not come from real people. If you have your own annotated
text, train on that instead.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# In a format template, ``<d4>`` expands to four digits, ``<l3-9>`` to three to nine letters, etc.
# If only part of a template is PII, that part is delimited by « and ».
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "m": string.ascii_letters,
    "h": "0123456789abcdef",
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")


class _FormatFamily(NamedTuple):
    """Templates for one kind of PII.

    ``evident`` formats are PII in any context, and ``ambiguous`` ones only after one of ``cues``.
    """

    kind: str
    evident: Sequence[str]
    ambiguous: Sequence[str]
    cues: Sequence[str]


_FAMILIES = (
    _FormatFamily(
        "masked_email",
        (
            "<l3-9> [at] <l4-9> [dot] com",
            "<l3-7>.<l3-9>(at)<l4-9>.org",
            "<l3-9><d2> at <l4-9> dot net",
            "<l3-9> @ <l4-9>.de",
            "<u1><l3-9> AT <l4-9> DOT edu",
        ),
        ("<l3-9> at <l4-9>.com", "<l3-7>.<l3-9> at <l4-9>.org"),
        ("Email: ", "write to ", "contact "),
    ),
    _FormatFamily(
        "ipv6",
        (
            "2001:db8:<h4>:<h1-4>:<h4>:<h1-4>:<h4>:<h4>",
            "2001:db8::<h1-4>",
            "fe80::<h4>:<h4>:<h3>",
        ),
        (),
        ("client ", "IP address: ", "login from "),
    ),
    _FormatFamily(
        "iban",
        (
            "DE?? <d4> <d4> <d4> <d4> <d2>",
            "GB?? <u4> <d4> <d4> <d4> <d2>",
            "NL??<u4><d10>",
            "FR??<d23>",
        ),
        (),
        ("IBAN: ", "transfer to ", "account "),
    ),
    _FormatFamily(
        "other_card",
        (
            "37<d2> <d6> <d4>?",
            "34<d12>?",
            "4<d3>.<d4>.<d4>.<d3>?",
            "4<d14>?",
            "5<d3> <d4> <d4> <d3>?",
        ),
        (),
        ("card number ", "Amex: ", "pay by card "),
    ),
    _FormatFamily(
        "other_phone",
        (
            "(<n3>) 555-<d4>",
            "<n3>-555-<d4>",
            "<n3>.555.<d4>",
            "+1 (<n3>) 555-<d4>",
            "0<n1> <d2> <d2> <d2> <d2>",
            "0<n2> <d4> <d4>",
        ),
        ("<n3>555<d4>", "555-<d4>", "<n3> 555 <d4>"),
        ("Phone: ", "call me on ", "Tel. ", "mobile "),
    ),
    _FormatFamily(
        "national_id",
        ("<n3>-<n2>-<n4>",),
        ("<n9>", "<n3> <n2> <n4>"),
        ("SSN: ", "social security number ", "my ssn is "),
    ),
    _FormatFamily(
        "secret",
        (
            "AKIA<k15><n1>",
            "ghp_<a35><d1>",
            "sk-<a24-47><d1>",
            "AKIA<u16>",
            "ghp_<m36>",
            "sk-<m25-48>",
            "eyJ<a16-33>.eyJ<a16-80>.<a24-43>",
            "-----BEGIN PRIVATE KEY-----\n<a64>\n<a8-60>=\n-----END PRIVATE KEY-----",
            "<l4-8>://<l3-8>:«<l4-9><d2>»@<l2-8>/<l3-8>",
            "<l4-8>://<l3-8>:«<a6-20>»@<l2-8>:<d4>",
        ),
        ("<h15-63><d1>", "<a15-40><d1>", "<l5-9><d2-4>", "<u1><l4-8>!<d2>"),
        ("password=", "Password: ", 'token = "', "api_key: ", "SECRET='", "pwd="),
    ),
    _FormatFamily(
        "birth_date",
        (),
        ("19<d2>-0<n1>-1<d1>", "1<d1>.0<n1>.19<d2>", "<n1>/2<n1>/200<d1>"),
        ("born on ", "Date of birth: ", "DOB ", "geboren am "),
    ),
)

# Hard negatives: non-PII values that the generators match, some including their preceding context.
_HARD_NEGATIVE_FORMATS = (
    "<l16-30>",
    "<u1><l15-24>",
    "<u16-24>",
    "<l4-9>-<l4-9>-<l6-9>",
    "<l4-8>/<l4-8>/<l6-9>_<d1>",
    "<d2>:<d2>:<d2>",
    "<d1>.<d6-14>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d1-3> <d3> <d3>",
    "19<d2>-20<d2>",
    "978-<d1>-<d3>-<d5>-<d1>",
    "1<d12-18>",
    "<u2><d2> <d4> <d4>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<l3-8>: <l6-12>",
    "<l3-8>=<a6-14>",
    "password: <l7-10>",
    "key = <l4-6>_<l4-6>",
    "https://<l4-9>.org/<l4-9>",
    "<l4-8>://<l3-8>:${<u3-9>}@<l2-8>/<l3-8>",
    "-----BEGIN CERTIFICATE-----\n<a64>\n<a8-60>=\n-----END CERTIFICATE-----",
    "look at the dot <l5-9>",
)
_NON_PII_CUES = (
    "order ",
    "Invoice #",
    "commit ",
    "serial: ",
    "version ",
    "published ",
    "id=",
)
_UNITS = (" USD", " bytes", " views", " km")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and its PII ``spans``, deterministic for a given seed."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)])
    )


def _generate_example(rng: random.Random) -> dict[str, object]:
    family = rng.choice(_FAMILIES)
    neutral_cues = ("", "", "", "(", '"', _fill_placeholders(rng, "<l4-8>: "))
    scenarios = [
        (True, family.cues, (*family.evident, *family.ambiguous), ("",)),
        (True, neutral_cues, family.evident, ("",)),
        (False, neutral_cues + _NON_PII_CUES, family.ambiguous, ("", "", *_UNITS)),
        (
            False,
            neutral_cues + _NON_PII_CUES,
            _HARD_NEGATIVE_FORMATS,
            ("", "", *_UNITS),
        ),
    ]
    is_pii, cues, formats, units = rng.choice(
        [scenario for scenario in scenarios if scenario[2]]
    )
    prefix = _fill_placeholders(rng, "<l2-9> " * rng.randrange(7)) + rng.choice(cues)
    value = _with_check_digits(_fill_placeholders(rng, rng.choice(formats)))
    closing = {'"': '"', "'": "'", "(": ")"}.get(prefix[-1:], "")
    suffix = (
        closing
        + rng.choice(units)
        + _fill_placeholders(rng, " <l2-9>" * rng.randrange(5) + " in <d1>.")
    )
    if "«" in value:
        head, value, tail = re.split("[«»]", value)
        prefix, suffix = prefix + head, tail + suffix
    span = {"kind": family.kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if is_pii else []}


def _fill_placeholders(rng: random.Random, template: str) -> str:
    def expand_placeholder(placeholder: re.Match[str]) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _with_check_digits(value: str) -> str:
    """Replace ``??`` with IBAN check digits, or a trailing ``?`` with a Luhn check digit."""
    if "??" in value:
        rotated = value[4:].replace(" ", "") + value[:2] + "00"
        remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
        return value.replace("??", f"{98 - remainder:02}")
    if value.endswith("?"):
        digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
        total = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[0::2]
        )
        return f"{value[:-1]}{-total % 10}"
    return value
