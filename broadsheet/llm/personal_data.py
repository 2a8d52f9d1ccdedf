"""Detect and mask personal data (PII) using regex matching, checksum validation and context-word scoring."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.frames import iter_strings

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.35, 0.2

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Regex-based detector for one type of personal data.

    Matches of ``pattern`` are leftmost and non-overlapping. Matches that pass ``valid`` get the base ``score``, which
    is raised if a ``support`` word is nearby and lowered if a ``doubt`` word is. ``clue`` is a prefilter regex: texts
    that do not match it are skipped. If the pattern starts by repeating the character class ``run``, each run of those
    characters is tried only once, which keeps the search linear. A ``fallback`` recognizer reports only spans that
    earlier recognizers have not fully covered.
    """

    kind: str
    pattern: str
    score: float
    valid: Callable[[str], bool] = bool
    support: str = ""
    doubt: str = ""
    clue: str = "[0-9]"
    run: str | None = None
    fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            start, end = match.span()
            if self.valid(match[0]):
                context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
                yield Span(self.kind, start, end, self._score(context))

    def _score(self, context: str) -> float:
        words = set(re.findall(r"[^\W\d_]+", context.lower()))
        has_positive_context, has_negative_context = (
            not words.isdisjoint(keywords.split())
            for keywords in (self.support, self.doubt)
        )
        return round(
            min(
                1.0,
                self.score
                + SUPPORT * has_positive_context
                - DOUBT * has_negative_context,
            ),
            6,
        )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod97(account: str) -> bool:
    """Validate an IBAN with the ISO 13616 mod-97 checksum."""
    compact = account.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _make_digit_validator(
    min_digits: int, max_digits: int, checksum: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def is_valid(value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return min_digits <= len(digits) <= max_digits and checksum(digits)

    return is_valid


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Context words in English, French, German and Spanish.
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv carte karte kreditkarte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone mobile call fax téléphone telefon handy teléfono móvil"
)
_CODE_CONTEXT_WORDS = (
    "order invoice isbn serial sku tracking commande bestellung pedido"
)

# These patterns are specific enough that negative context never lowers their score below the default threshold.
HIGH_PRECISION_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
        score=0.9,
        support="email mail contact courriel correo kontakt",
        clue="@",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+(?:\.[0-9]+){3}",
        score=0.7,
        valid=_is_ip_address,
        support="ip address host server client adresse dirección",
        doubt="version release build section",
        run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _make_digit_validator(16, 19, passes_luhn),
        _CARD_CONTEXT_WORDS,
        _CODE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _make_digit_validator(8, 15),
        _PHONE_CONTEXT_WORDS,
        _CODE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *HIGH_PRECISION_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<! [A-Z]{3}))\b",
        score=0.85,
        valid=passes_mod97,
        support="iban account bank transfer compte konto cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        valid=_is_social_security_number,
        support="ssn social security taxpayer",
        doubt=_CODE_CONTEXT_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        0.3,
        _make_digit_validator(13, 15, passes_luhn),
        _CARD_CONTEXT_WORDS,
        _CODE_CONTEXT_WORDS,
    ),
    # The greedy patterns above can consume an adjacent number and fail validation. These match common formats inside.
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        score=0.6,
        valid=_make_digit_validator(16, 16, passes_luhn),
        support=_CARD_CONTEXT_WORDS,
        doubt=_CODE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "embedded_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        score=0.6,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_CODE_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"\(?[0-9][ ().0-9-]*[0-9]",
        score=0.2,
        valid=_make_digit_validator(9, 11),
        support=_PHONE_CONTEXT_WORDS,
        doubt=_CODE_CONTEXT_WORDS,
        fallback=True,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` to ``docs``: an array of ``kind, start, end, score``, ordered by recognizer and then by start.

    Offsets are in code points and ends are exclusive. Spans of different kinds may overlap. Rows are processed
    independently, without a shuffle and in time linear in the text length, so duplicate rows are preserved and get
    identical spans. Null or empty text has no spans, and empty input returns no rows. Other columns pass through,
    except that an existing ``spans`` column is overwritten.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_spans(text, recognizers, min_score) for text in iter_strings(texts)],
            _SPANS_TYPE,
        )

    return docs.withColumn("spans", find_spans_udf("text"))


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder, named after the first. Other text is unchanged and nulls stay null.
    """

    @F.arrow_udf("string")
    def mask_text_udf(texts: pa.Array) -> pa.Array:
        masked_texts = (
            _mask_spans(text, _find_spans(text, recognizers, min_score))
            for text in iter_strings(texts)
        )
        return pa.array(
            (
                masked if text.is_valid else None
                for masked, text in zip(masked_texts, texts)
            ),
            texts.type,
        )

    return docs.withColumn("text", mask_text_udf("text"))


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    matched_prefilters = {
        prefilter
        for prefilter in {recognizer.clue for recognizer in recognizers}
        if re.search(prefilter, text)
    }
    spans, covered = [], bytearray(len(text))
    for recognizer in recognizers:
        for span in (
            recognizer.spans(text) if recognizer.clue in matched_prefilters else ()
        ):
            if span.score >= min_score and not (
                recognizer.fallback and all(covered[span.start : span.end])
            ):
                spans.append(span)
                covered[span.start : span.end] = [True] * (span.end - span.start)
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])
