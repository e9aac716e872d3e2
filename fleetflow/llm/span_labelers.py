"""Rules that detect PII in a single text, or generate candidate spans and vote on them.

*Base* spans are identified by pattern matching and validation alone. Every other kind has a
high-recall pattern that generates candidates, and three labelers that each vote for, vote against
or abstain: one checks the span's format, one looks up its words in a gazetteer, and one checks the
preceding words.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

AGAINST, ABSTAIN, FOR = -1, 0, 1
LABELERS = ("regex", "gazetteer", "context")
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3

EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
# Possessive quantifiers and the lookbehind do not affect matches; they avoid rescanning long runs.
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
IP_OCTET_PATTERN = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT_PATTERN = re.compile("[0-9]")
LETTERS_PATTERN = re.compile(r"[^\W\d_]+")

TITLES = "dear dr frau herr madame miss mme monsieur mr mrs ms mx prof señor señora sir sr sra"
# Capitalised words that start a sentence or form field and are not part of the name that follows.
SENTENCE_STARTERS = (
    "a an and ask at but by call contact for from hello hi if in meet on patient signed thanks "
    "the then this to when with"
)
GIVEN_NAMES = (
    "aisha alexander alice amanda amy andrew anna anthony barbara bob brian carlos carmen carol "
    "charles chloe christopher claire daniel david diego elena elizabeth emily emma fatima george "
    "hannah hans helen isabel ivan jack james jane javier jean jennifer jessica john jose josé "
    "joseph juan julia karen katharina kevin klaus laura linda lisa lucia luis lukas margaret "
    "maria marie mary matthew michael miguel mohammed nancy olga olivia omar patricia paul pedro "
    "peter pierre priya rahul richard robert sandra sarah sofia sophie stefan steven susan thomas "
    "wei william yuki"
)
FAMILY_NAMES = (
    "anderson chen davis doe dubois fischer garcia gonzalez hernandez johnson jones khan kim kumar "
    "lopez martinez meyer miller moreau müller nguyen patel perez rodriguez rossi sanchez schmidt "
    "schneider silva singh smith tanaka taylor wang weber williams wilson zhang"
)
STREET_SUFFIXES = "ave avenue blvd boulevard court drive lane ln place rd road square st street terrace way"
ORGANIZATION_KEYWORDS = (
    "agreement airport association bank center church city college company corporation council "
    "county department foundation group hospital hotel inc institute island lake license ltd "
    "museum office park policy press reserved river school service software states terms university"
)
MONTHS = "january february march april may june july august september october november december"
REFERENCE_CUES = (
    "invoice isbn item model order part ref reference serial sku tracking version"
)


class KeywordLabeler(NamedTuple):
    """A labeler that votes by keyword match, and abstains if both sets match or neither does."""

    for_words: frozenset[str]
    against_words: frozenset[str]

    def vote(self, words: list[str]) -> int:
        has_positive_match = not self.for_words.isdisjoint(words)
        return FOR * has_positive_match + AGAINST * (
            not self.against_words.isdisjoint(words)
        )


class PiiKind(NamedTuple):
    """A kind of PII that is classified from labeler votes.

    ``hint`` is a prefilter: ``candidates`` only runs on texts that match it. The candidate span is
    the last matched capture group, or the whole match if no group matched.
    """

    name: str
    hint: re.Pattern
    candidates: re.Pattern
    form: Callable[[str], int]
    gazetteer: KeywordLabeler
    context: KeywordLabeler


class CandidateSpan(NamedTuple):
    """A span in code points, with one vote per labeler and raw classifier features (``traits``)."""

    kind: str
    start: int
    end: int
    votes: tuple[int, ...]
    traits: tuple[str, ...]


def make_keyword_labeler(
    for_words: str = "", against_words: str = ""
) -> KeywordLabeler:
    return KeywordLabeler(
        frozenset(for_words.split()), frozenset(against_words.split())
    )


def make_regex_labeler(
    plausible: str = "(?!)", implausible: str = "(?!)"
) -> Callable[[str], int]:
    """Build a labeler that votes against ``implausible`` matches, else for ``plausible`` ones."""
    is_plausible = re.compile(plausible).search
    is_implausible = re.compile(implausible).search
    return lambda span: (
        AGAINST if is_implausible(span) else FOR if is_plausible(span) else ABSTAIN
    )


def _label_iban_checksum(span: str) -> int:
    iban = span.replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return FOR if int(digits) % 97 == 1 else AGAINST


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.title().split())})"


_CAPITALISED_WORD_PATTERN = rf"(?!{_regex_alternation(TITLES)}\b)[A-ZÀ-Þ][a-zß-ÿ]++(?:['-]?[A-ZÀ-Þ][a-zß-ÿ]++)?+"
_NAME_CONTINUATION_PATTERN = rf" (?:[A-Z]\. )?{_CAPITALISED_WORD_PATTERN}"

VOTED_KINDS = (
    PiiKind(
        "name",
        re.compile("[A-ZÀ-Þ][a-zß-ÿ]*+\\.? [A-ZÀ-Þ]"),
        re.compile(
            rf"(?=[A-ZÀ-Þ])\b(?:{_regex_alternation(TITLES)}\.? ({_CAPITALISED_WORD_PATTERN}(?:{_NAME_CONTINUATION_PATTERN})*+)"
            rf"|(?!{_regex_alternation(SENTENCE_STARTERS)} ){_CAPITALISED_WORD_PATTERN}(?:{_NAME_CONTINUATION_PATTERN})++)"
        ),
        make_regex_labeler(
            r" [A-Z]\. | (?:Mc|Mac)[A-Z]", implausible=r"^(\S++) \1\b|^(?:\S++ ){4}"
        ),
        make_keyword_labeler(
            f"{GIVEN_NAMES} {FAMILY_NAMES}",
            f"{STREET_SUFFIXES} {ORGANIZATION_KEYWORDS}",
        ),
        make_keyword_labeler(
            f"{TITLES} attn contact name patient regards signed sincerely", "near visit"
        ),
    ),
    PiiKind(
        "address",
        DIGIT_PATTERN,
        re.compile(
            rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}+(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}+"
        ),
        make_regex_labeler(implausible=r"^(?:0|(?:19|20)[0-9]{2} )"),
        make_keyword_labeler(STREET_SUFFIXES, f"{MONTHS} {ORGANIZATION_KEYWORDS}"),
        make_keyword_labeler(
            "address deliver live lives living resides ship", "chapter copyright page"
        ),
    ),
    PiiKind(
        "birth_date",
        DIGIT_PATTERN,
        re.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
            rf"|(?:[0-9]{{1,2}} {_regex_alternation(MONTHS)}|{_regex_alternation(MONTHS)} [0-9]{{1,2}},) [0-9]{{4}})\b"
        ),
        make_regex_labeler(
            implausible=r"\b(?:(?!19|20)[0-9]{4}|00|3[2-9]|[4-9][0-9])\b"
        ),
        make_keyword_labeler(),
        make_keyword_labeler(
            "birth birthday born dob geboren nacida nacido né née",
            "due effective posted published released updated",
        ),
    ),
    PiiKind(
        "national_id",
        DIGIT_PATTERN,
        re.compile(r"[0-9](?<![\w.-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        make_regex_labeler("^...-..-", implausible="^(?:000|666|9)|^...[ -]?00|0000$"),
        make_keyword_labeler(),
        make_keyword_labeler("passport security ssn taxpayer", REFERENCE_CUES),
    ),
    PiiKind(
        "local_phone",
        DIGIT_PATTERN,
        re.compile(
            r"(?=[(0-9])(?<![\w.+-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|0[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{3,4})(?![\w-])"
        ),
        make_regex_labeler(r"^(?:\([2-9]..\) ?|[2-9]..[.-])[2-9]..[.-]"),
        make_keyword_labeler(),
        make_keyword_labeler(
            "call cell fax mobile phone tel telefon telephone", REFERENCE_CUES
        ),
    ),
    PiiKind(
        "iban",
        DIGIT_PATTERN,
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _label_iban_checksum,
        make_keyword_labeler("at be ch cz de dk es fi fr gb ie it lu nl no pl pt se"),
        make_keyword_labeler("account bank iban konto transfer", REFERENCE_CUES),
    ),
    PiiKind(
        "secret",
        DIGIT_PATTERN,
        re.compile(
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?![0-9/-]++\b)[A-Za-z0-9_+/-]{20,}+=*+"
        ),
        make_regex_labeler(
            "^(?=.*[a-z])(?=.*[A-Z])", implausible=r"(?:[/-][a-z]{3,}+\b){2}"
        ),
        make_keyword_labeler(
            "akia ghp glpat pk sk xoxb xoxp",
            "com example html org placeholder www your",
        ),
        make_keyword_labeler(
            "apikey authorization bearer key passwd password secret token",
            "checksum commit digest hash md revision sha uuid",
        ),
    ),
    PiiKind(
        "spelled_email",
        re.compile(r"[\[(]at[\])]"),
        re.compile(
            r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
        ),
        make_regex_labeler(r"[.\]) ][a-z]{2,4}$"),
        make_keyword_labeler(
            "gmail gmx hotmail icloud outlook proton yahoo",
            "info noreply sales support",
        ),
        make_keyword_labeler("contact email mail reach write"),
    ),
)


def find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches that pass validation, grouped by base kind."""
    search_offset = 0
    for domain in EMAIL_DOMAIN_PATTERN.finditer(text):
        # The local part is the longest run before the "@" that does not overlap the previous address.
        start = search_offset + len(
            text[search_offset : domain.start()].rstrip(EMAIL_LOCAL_CHARS)
        )
        search_offset = domain.start() if start == domain.start() else domain.end()
        if start < domain.start():
            yield "email", start, domain.end()
    if not DIGIT_PATTERN.search(text):
        return
    for match in IP_PATTERN.finditer(text):
        if all(map(IP_OCTET_PATTERN.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in CARD_PATTERN.finditer(text):
        digits = DIGIT_PATTERN.findall(match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in PHONE_PATTERN.finditer(text):
        if 9 <= len(DIGIT_PATTERN.findall(match[0])) <= 15:
            yield "phone", *match.span()


def candidates(text: str, kinds: tuple[PiiKind, ...]) -> Iterator[CandidateSpan]:
    """Yield the candidate spans for ``kinds`` with their labeler votes, grouped by kind."""
    matched_hints = {
        hint for hint in {kind.hint for kind in kinds} if hint.search(text)
    }
    for kind in kinds:
        for match in (
            kind.candidates.finditer(text) if kind.hint in matched_hints else ()
        ):
            start, end = match.span(match.lastindex or 0)
            span = text[start:end]
            words = LETTERS_PATTERN.findall(span.lower())
            words_before = LETTERS_PATTERN.findall(
                text[max(start - CONTEXT_CHARS, 0) : start].lower()
            )
            words_after = LETTERS_PATTERN.findall(
                text[end : end + CONTEXT_CHARS].lower()
            )
            votes = (
                kind.form(span),
                kind.gazetteer.vote(words),
                kind.context.vote(words_before[-CONTEXT_WORDS:]),
            )
            word_features = (
                words[:1],
                words[-1:],
                words_before[-2:-1],
                words_before[-1:],
                words_after[:1],
            )
            yield CandidateSpan(
                kind.name,
                start,
                end,
                votes,
                (_word_shape(span), *map("".join, word_features)),
            )


def _passes_luhn(digits: list[str]) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _word_shape(span: str) -> str:
    return re.sub("[0-9]", "0", LETTERS_PATTERN.sub("a", span))
