"""High-recall patterns that generate candidate PII spans, and the noisy labeling functions that vote on them."""

import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from cohortlab.llm.pii_patterns import extract_digits, has_phone_length, passes_luhn

FOR, ABSTAIN, AGAINST = 1, 0, -1
CONTEXT_CHARS = 48

# Gazetteers: common English, German, French and Spanish names, and street suffixes.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david elena elizabeth emily
    emma george hans isabel james jane javier jean jennifer jessica john jose joseph juan julia jürgen karen klaus
    laura linda lisa louis lucia lukas manuel maria marie mary michael michel monika nathalie patricia paul peter
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown chen davis doe dubois durand fernandez fischer garcia gonzalez hernandez hoffmann
    johnson jones kim lee leroy lopez martin martinez meyer miller moore moreau müller nguyen patel perez rodriguez
    sanchez schmidt schneider singh smith taylor wagner wang weber williams wilson
""".split()
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Street|Terrace|Way"
)
# Stop words for person names: capitalized because they start a sentence or name a non-person entity.
COMMON_WORDS = frozenset("""
    a an and as at but by for from if in it of on that the this to was we with
    das der die ein eine und le la les un une et el los las y
    bank city college company county general inc license ltd museum new north public river school software south
    states street united university version
    """.split())
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = frozenset("""
    build checksum commit digest hash invoice isbn item md5 order part ref serial sha sha1 sha256 sku tracking version
    """.split())

UPPER = "[A-ZÀ-ÖØ-Þ]"
LOWER = "[a-zß-öø-ÿ]"
CAPITALIZED = f"{UPPER}{LOWER}{{1,24}}"
TITLES = "Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra"
AT = r"(?: ?[\[(](?:at|AT)[\])] ?|@)"
DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?|\.)"
SECRET_NAMES = "(?i:password|passwd|secret|token|key)"
# Access key prefixes used by well-known services.
KEY_PREFIXES = "AKIA|AIza|gh[pousr]_|sk[-_]|xox[abp]-"


def _is_ipv6(text: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False


def _is_iban(text: str) -> bool:
    normalized = text.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
        == 1
    )


def _is_issued_ssn(text: str) -> bool:
    return (
        re.fullmatch(
            r"(?!000|666|9)\d{3}(?!00)\d{2}(?!0000)\d{4}", extract_digits(text)
        )
        is not None
    )


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 6 and 0 < len(extract_digits(text)) < len(text)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``trigger`` is a cheap RE2 prefilter that matches every text that ``proposal`` matches. The last matched group
    of ``proposal`` is the candidate span. ``form`` matches the canonical format, ``entries`` matches gazetteer
    entries in the span, and ``cues`` are context words that often precede it.
    """

    name: str
    trigger: str
    proposal: str
    cues: str
    form: str | None = None
    entries: str | None = None
    check: Callable[[str], bool] | None = None


PII_KINDS = (
    PiiKind(
        "email",
        trigger=AT,
        proposal=rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{AT}[\w-]{{1,63}}+(?:{DOT}[\w-]{{1,63}}+){{1,8}})",
        cues="contact correo courriel email mail reach write",
        form=rf".*{DOT}[A-Za-z]{{2,6}}",
        entries=r"\b(?:com|de|edu|es|fr|gov|net|org|uk)$",
    ),
    PiiKind(
        "ip",
        trigger=r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:",
        proposal=r"(?<![\w:])([0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){3,7})(?![\w:])",
        cues="address client host ip ipv6 server",
        entries=r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
        check=_is_ipv6,
    ),
    PiiKind(
        "card",
        trigger=r"[0-9]{4}[ .-]?[0-9]{4,6}[ .-]?[0-9]{4}",
        proposal=r"([0-9](?<![\w.-].)[0-9]{3}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5}))(?![\w-])",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        form=r"\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ .-]?)\d{6}\2\d{5}",
        entries=r"^(?:4|5[1-5]|3[47]|6011)",
        check=passes_luhn,
    ),
    PiiKind(
        "phone",
        trigger=r"[0-9]{2}[ ./-][0-9]{2}",
        proposal=r"(?=[+(0-9])(?<![\w.+-])((?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})(?!\w|[.-][0-9])",
        cues="call cell fax mobile phone tel telefon telephone teléfono téléphone",
        form=r"(?:\+\d+ ?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4}",
        check=has_phone_length,
    ),
    PiiKind(
        "national_id",
        trigger=r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        proposal=r"(?<![\w-])([0-9]{3}[ -][0-9]{2}[ -][0-9]{4})(?![\w-])",
        cues="security social ssn taxpayer",
        form=r"\d{3}-\d\d-\d{4}",
        check=_is_issued_ssn,
    ),
    PiiKind(
        "iban",
        trigger=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        proposal=r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        cues="account compte cuenta iban konto transfer",
        entries=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        check=_is_iban,
    ),
    PiiKind(
        "secret",
        trigger=rf"{SECRET_NAMES}[\"']? ?[:=]|(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16}}",
        proposal=rf"{SECRET_NAMES}[\"']? ?[:=] ?[\"']?([^\s\"',;]{{6,}})|\b((?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}})",
        cues="access api auth passwd password",
        form=r"(?=.*\d)[\w+/=-]{20,}",
        entries=rf"^(?:{KEY_PREFIXES})",
        check=_looks_random,
    ),
    PiiKind(
        "birth_date",
        trigger=r"[0-9][./-][0-9]{1,2}[./-][0-9]{2}",
        proposal=r"(?=[0-9])(?<![\w./-])((?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
        r"|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})\b",
        cues="birth birthday born dob geboren nacida nacido naissance né née",
    ),
    PiiKind(
        "address",
        trigger=rf"[0-9] {UPPER}{LOWER}+ {UPPER}",
        proposal=rf"([0-9](?<![\w.-].)[0-9]{{0,4}}(?: {CAPITALIZED}){{1,3}} (?:{STREET_TYPES}|St))\b",
        cues="address at deliver lives living resides ship",
        entries=rf" (?:{STREET_TYPES})$",
    ),
    PiiKind(
        "name",
        trigger=rf"{UPPER}{LOWER}+ {UPPER}{LOWER}|(?:{TITLES})\. {UPPER}",
        proposal=rf"(?={UPPER})\b(?:(?:{TITLES})\.? ({CAPITALIZED}(?: {CAPITALIZED})?)\b"
        rf"|(?=({CAPITALIZED} {CAPITALIZED})\b))",
        cues=f"{TITLES.lower().replace('|', ' ')} dear name patient regards signed sincerely",
        entries=rf"(?i)^(?:{'|'.join(GIVEN_NAMES)}) |\b(?:{'|'.join(FAMILY_NAMES)})$",
    ),
)


class Candidate(NamedTuple):
    """A candidate span with its lowercased context: the three preceding words and the following word."""

    kind: PiiKind
    start: int
    end: int
    text: str
    before: list[str]
    after: list[str]


def find_candidates(
    text: str, kinds: Iterable[PiiKind] = PII_KINDS
) -> Iterator[Candidate]:
    for kind in kinds:
        for match in re.finditer(kind.proposal, text):
            start, end = match.span(match.lastindex)
            contexts = (
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[end : end + CONTEXT_CHARS // 2],
            )
            before, after = (
                re.findall(r"[^\W_]+", context.lower()) for context in contexts
            )
            yield Candidate(kind, start, end, text[start:end], before[-3:], after[:1])


def usual_form(span: Candidate) -> int:
    return (
        FOR if span.kind.form and re.fullmatch(span.kind.form, span.text) else ABSTAIN
    )


def validity(span: Candidate) -> int:
    return (
        ABSTAIN
        if not span.kind.check
        else FOR if span.kind.check(span.text) else AGAINST
    )


def monotony(span: Candidate) -> int:
    return AGAINST if re.fullmatch(r"(\w)(?:\1|\W)*+|(\w++) \2", span.text) else ABSTAIN


def known_entry(span: Candidate) -> int:
    return (
        FOR
        if span.kind.entries and re.search(span.kind.entries, span.text)
        else ABSTAIN
    )


def common_word(span: Candidate) -> int:
    return (
        AGAINST
        if span.kind.name == "name"
        and COMMON_WORDS.intersection(span.text.lower().split())
        else ABSTAIN
    )


def personal_context(span: Candidate) -> int:
    return ABSTAIN if set(span.before).isdisjoint(span.kind.cues.split()) else FOR


def impersonal_context(span: Candidate) -> int:
    return (
        AGAINST
        if span.kind.name != "name" and NON_PII_CUES.intersection(span.before[-2:])
        else ABSTAIN
    )


# Maps each regex, gazetteer and context labeler to its prior reliability (the probability that a vote is correct).
LABELERS = {
    usual_form: 0.75,
    validity: 0.85,
    monotony: 0.97,
    known_entry: 0.8,
    common_word: 0.9,
    personal_context: 0.9,
    impersonal_context: 0.97,
}
