"""PII detection: match candidate spans with regexes, validate them, and adjust their scores using context words."""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from lotlens.llm.text import null_to_empty, iter_row_slices

CONTEXT_CHARACTERS = 48
SUPPORT, DOUBT = 0.25, 0.2
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy example invoice isbn order sample serial sku test tracking version".split()
)
# Check letters for Spanish national ID (DNI) numbers, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("score", pa.float64()),
    ]
)
_RESULT_SCHEMA = "spans array<struct<kind: string, start: int, end: int, score: double>>, redacted string"


class Recognizer(NamedTuple):
    """Detection rule for one type of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``; those that fail the ``confirm`` validator are
    dropped. The rest get the base ``score``, boosted if a ``context`` word is nearby. Texts that do not match the
    ``trigger`` prefilter are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    trigger: str = "[0-9]"


class Span(NamedTuple):
    """A detected span, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a plausible length and a valid mod-97 checksum."""
    compact = account.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _make_card_validator(fewest: int, most: int) -> Callable[[str], bool]:
    return lambda found: fewest <= len(
        digits := _extract_digits(found)
    ) <= most and passes_luhn(digits)


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return len(re.findall(r"\w+", found)) >= 3


# The patterns avoid repeated match attempts within long alphanumeric runs. This is why the email pattern
# also consumes words that have no domain.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda found: "@" in found,
        0.9,
        "contact correo courriel email mail write",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        _is_ipv4,
        0.7,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        _make_card_validator(16, 19),
        0.8,
        "card carte credit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 8 <= len(_extract_digits(found)) <= 15,
        0.7,
        "call fax mobile phone tel telefon teléfono téléphone",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]{0,2}[0-9][A-Z0-9]{0,2})?)\b",
        passes_mod_97,
        0.85,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        lambda found: _DNI_LETTERS[int(found[:8]) % 23] == found[-1],
        0.6,
        "dni documento identidad nif",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
        trigger=":",
    ),
    # These three formats are prone to false positives, so they need a context word to reach the default threshold.
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])+",
        _make_card_validator(13, 15),
        0.4,
        "amex card carte credit karte tarjeta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda found: not re.match("000|666|9|....00|.*0000$", found),
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{3,4}(?![\w-])",
        lambda found: len(set(_extract_digits(found))) > 1,
        0.35,
        "call fax mobile phone tel telefon teléfono téléphone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Detect PII, adding or overwriting ``spans`` (``kind``, ``start``, ``end``, ``score``) and ``redacted`` text.

    Spans are ordered by recognizer, then by start offset, and spans of different kinds may overlap. At the default
    ``min_score``, validated email, ip, card and phone spans are retained even with negative context. Each row is
    scanned independently, using only its ``text``. Null text is treated as empty, and empty input gives empty output.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def detect_pii(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(batch, 1 << 20):
                texts = batch[row_slice].to_pylist()
                spans = [
                    [
                        span
                        for span in scan(text, recognizers)
                        if span.score >= min_score
                    ]
                    for text in texts
                ]
                # Return null for texts without detections to avoid sending them back to the JVM.
                redacted = [
                    redact(text, text_spans) if text_spans else None
                    for text, text_spans in zip(texts, spans)
                ]
                columns = [
                    pa.array(spans, pa.list_(_SPAN_TYPE)),
                    pa.array(redacted, pa.string()),
                ]
                yield pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    detections = docs.withColumn("spans", detect_pii(null_to_empty("text")))
    redacted = coalesce("spans.redacted", null_to_empty("text"))
    return detections.withColumns({"spans": col("spans.spans"), "redacted": redacted})


def scan(text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS) -> Iterator[Span]:
    """Yield every validated span in ``text`` with its context-adjusted score."""
    matched_triggers = {
        trigger
        for trigger in {recognizer.trigger for recognizer in recognizers}
        if re.search(trigger, text)
    }
    for kind, pattern, validate, score, context, trigger in recognizers:
        for match in re.finditer(pattern, text) if trigger in matched_triggers else ():
            if validate(match[0]):
                nearby_words = _get_context_words(text, *match.span())
                adjustment = SUPPORT * bool(
                    nearby_words & set(context.split())
                ) - DOUBT * bool(nearby_words & NEGATIVE_CONTEXT_WORDS)
                yield Span(kind, *match.span(), round(min(score + adjustment, 1.0), 6))


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
    return set(re.findall(r"[^\W\d_]+", context.lower()))
