"""Candidate span extraction for PII detection, and the weak labelers that vote on each candidate.

A vote is 1 for PII, -1 for not PII and 0 to abstain. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Two regex labelers, two gazetteer labelers and two context labelers.
LABELERS = ("format", "validity", "known", "impersonal", "cue", "counter_cue")
SHAPE_FEATURES = ("stands_alone", "has_separators", "starts_sentence")
_CONTEXT_CHARS = 32

# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = """
Alice Ana Andrea Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Catherine Charles Christian Claire Daniel
David Elena Elizabeth Emily Emma Francisco François George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica
John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Manuel Maria María Marie Mark Martin
Mary Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre
Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
_CAPITALISED_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}+"
_TITLES = r"Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Sr|Sra|Dear|Contact"
_STREET_SUFFIXES = r"Street|Road|Avenue|Lane|Drive|Boulevard"
_AT = r"(?: ?[\[(]at[\])] ?| at |@)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL)
_EMAIL_LATER = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _match_indicator(pattern: str, text: str) -> int:
    return 1 if re.search(pattern, text) else 0


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield e-mail matches that begin at the start of a run of local-part characters or right after the last match."""
    end = 0
    while match := _EMAIL_HERE.match(text, end) or _EMAIL_LATER.search(text, end):
        yield match
        end = match.end()


def _is_ip(span: str) -> bool:
    if ":" not in span:
        return all(
            len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
            for octet in span.split(".")
        )
    try:
        return bool(ipaddress.IPv6Address(span))
    except ValueError:
        return False


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(span: str) -> bool | None:
    """Validate the digit count. A valid count is inconclusive (None) unless the number is in international format."""
    return (
        (span.startswith("+") or None)
        if 9 <= len(_extract_digits(span)) <= 15
        else False
    )


def _is_iban(span: str) -> bool:
    compact = span.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


@dataclass(frozen=True)
class PiiKind:
    """The patterns and validator that the labelers use for one kind of PII.

    Only texts that match ``trigger`` are searched. Valid ``base`` matches are always reported; invalid ones and
    ``loose`` matches are decided by the labelers' votes. ``format``, ``known`` and ``impersonal`` are matched against
    the span, and ``cue`` and ``counter_cue`` against its left context.
    """

    name: str
    trigger: str
    loose: str
    format: str
    known: str
    impersonal: str
    cue: str
    counter_cue: str
    is_valid: Callable[[str], bool | None] = lambda span: None
    base: Callable[[str], Iterator[re.Match]] = lambda text: iter(())

    def votes(self, span: str, left_context: str) -> list[int]:
        validity = {True: 1, None: 0, False: -1}[self.is_valid(span)]
        well_formed, known, impersonal = (
            _match_indicator(pattern, span)
            for pattern in (self.format, self.known, self.impersonal)
        )
        cue, counter_cue = (
            _match_indicator(rf"(?i)\b(?:{pattern})", left_context)
            for pattern in (self.cue, self.counter_cue)
        )
        return [well_formed, validity, known, -impersonal, cue, -counter_cue]


_NEVER_MATCH = "(?!)"
_NON_PII_NUMBER_CUE = (
    r"(?:order|invoice|serial|tracking|isbn|item|part|ref|reference|ticket)\b"
)
PII_KINDS = (
    PiiKind(
        "email",
        trigger=r"@|\[at\]|\(at\)| dot ",
        loose=rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}",
        format=r"@|[\[(]at[\])]",
        known=rf"{_DOT}(?:com|org|net|edu|gov|info|io|uk|de|fr|es)$",
        impersonal=r"^(?:no-?reply|git|root|user|look|available|found|online|here|us)\b",
        cue=r"(?:e-?mail|mail|contact|write|courriel|correo)\b",
        counter_cue=r"(?:ssh|scp|clone|install|visit|website)\b",
        base=_find_emails,
    ),
    PiiKind(
        "ip",
        trigger="[0-9]",
        loose=r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![\w:])",
        format=r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$|^\w{4}(?::\w{1,4}){7}$",
        known=r"^(?:2[0-9A-Ca-c]\w\w|fe80):",
        impersonal=r"^(?:0|127|255)\.",
        cue=r"(?:ip|ipv[46]|host|client|login|address)\b",
        counter_cue=r"(?:version|release|section|build)\b",
        is_valid=_is_ip,
        base=_IP.finditer,
    ),
    PiiKind(
        "card",
        trigger="[0-9]",
        loose=r"[0-9](?<![\w.][0-9])[0-9]{3}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        format=r"^[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        known=r"^(?:4|5[1-5]|3[47]|6011|65)(?:[ .-]?[0-9]){11,18}$",
        impersonal=r"^([0-9])(?:[ .-]?\1)++$",
        cue=r"(?:card|visa|mastercard|amex|kreditkarte|carte|tarjeta)\b",
        counter_cue=_NON_PII_NUMBER_CUE,
        is_valid=_is_card,
        base=lambda text: (
            match for match in _CARD.finditer(text) if len(match[0]) >= 13
        ),
    ),
    PiiKind(
        "phone",
        trigger="[0-9]",
        loose=r"[(0-9](?<![\w.+-].)[0-9]{1,4}+(?:\) ?|[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}+(?![\w-]|\.[0-9])",
        format=r"^(?:\+|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$|0[1-9](?:[ .][0-9]{2}){4}$)",
        known=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        impersonal=r"^\(?8(?:00|88|77|66)\b",
        cue=r"(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
        counter_cue=_NON_PII_NUMBER_CUE,
        is_valid=_is_phone,
        base=_PHONE.finditer,
    ),
    PiiKind(
        "address",
        trigger="[0-9]",
        loose=rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+ (?:{_CAPITALISED_WORD} ){{1,3}}(?:{_STREET_SUFFIXES}|St|Rd|Ave)\b",
        format=rf"^[1-9][0-9]{{0,3}} \S+ (?:{_STREET_SUFFIXES}|Rd|Ave)$",
        known=rf"\b(?:{_STREET_SUFFIXES}|Main|High|Park|Church|Oak|Maple|Station)\b",
        impersonal=r"\b(?:Wall|Downing|Hard|Flash)\b",
        cue=r"(?:lives?|address|resides?|ship|deliver|home)\b",
        counter_cue=r"(?:museum|hotel|store|office)\b",
    ),
    PiiKind(
        "iban",
        trigger="[0-9]",
        loose=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        format=r"^\w{4}(?: \w{4})+(?: \w{1,3})?$",
        known=r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        impersonal=r"^..00",
        cue=r"(?:iban|account|konto|compte|cuenta)\b",
        counter_cue=_NON_PII_NUMBER_CUE,
        is_valid=_is_iban,
    ),
    PiiKind(
        "name",
        trigger="",
        loose=rf"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]{{1,24}}+(?= (?P<surname>{_CAPITALISED_WORD})\b)",
        format=_NEVER_MATCH,
        known=rf"^(?:{'|'.join(_GIVEN_NAMES)}) ",
        impersonal=rf"\b(?:{_STREET_SUFFIXES}|New|San|United|University|Public|License|Company|Foundation|City)\b",
        cue=rf"(?:{_TITLES}|name is|name:|signed|regards,)\.?\s$",
        counter_cue=r"(?:the|in|of)\s$",
    ),
    PiiKind(
        "ssn",
        trigger="[0-9]",
        loose=r"[0-9](?<![\w-].)[0-9]{2}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])",
        format="-",
        known=_NEVER_MATCH,
        impersonal=r"^(?:000|666|9)|^....00|0000$",
        cue=r"(?:ssn|social security)\b",
        counter_cue=_NON_PII_NUMBER_CUE,
    ),
)


class Candidate(NamedTuple):
    """A span in code points, end exclusive. ``features`` holds the ``LABELERS`` votes, then the ``SHAPE_FEATURES``."""

    kind: str
    start: int
    end: int
    base: bool
    features: list[int]


def _build_candidate(
    kind: PiiKind, text: str, start: int, end: int, is_base: bool
) -> Candidate:
    span = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start]
    stands_alone = not left_context[-1:].isalnum() and not text[end : end + 1].isalnum()
    starts_sentence = left_context.rstrip(" ")[-1:] in ".!?\n"
    shape_features = map(int, (stands_alone, not span.isalnum(), starts_sentence))
    return Candidate(
        kind.name,
        start,
        end,
        is_base,
        [*kind.votes(span, left_context), *shape_features],
    )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield a text's base spans and all other candidates that do not overlap one, ordered by kind and start offset."""
    trigger_matches = {
        trigger: re.search(trigger, text)
        for trigger in {kind.trigger for kind in PII_KINDS}
    }
    kinds = [kind for kind in PII_KINDS if trigger_matches[kind.trigger]]
    strict_spans = [
        {
            match.span(): kind.is_valid(match[0]) is not False
            for match in kind.base(text)
        }
        for kind in kinds
    ]
    base_mask = bytearray(len(text))
    for start, end in (
        span for spans in strict_spans for span, is_base in spans.items() if is_base
    ):
        base_mask[start:end] = b"\1" * (end - start)
    for kind, spans in zip(kinds, strict_spans, strict=True):
        # A span may end in a named lookahead group, so that its last word can also start the next match.
        loose_spans = {
            (match.start(), match.end(match.lastgroup or 0)): False
            for match in re.finditer(kind.loose, text)
        }
        for (start, end), is_base in sorted((loose_spans | spans).items()):
            if is_base or base_mask.find(1, start, end) < 0:
                yield _build_candidate(kind, text, start, end, is_base)
