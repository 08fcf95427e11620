"""Candidate patterns and labeling functions for PII detection.

Every pattern runs in linear time and constant stack space: matching begins only at the start of
a run of eligible characters, and repeated groups use possessive quantifiers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewarden.llm.expressions import bind

# Predicate on a candidate struct, which holds the matched `value` and its `before`/`after` context.
Test = Callable[[Column], Column]


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that emits `vote` (1 or -1) when `test` is true. `trust` is its prior reliability."""

    name: str
    test: Test
    vote: int = 1
    trust: float = 0.8


@dataclass(frozen=True)
class CandidateFinder:
    """Generates candidates by matching `pattern` in texts that pass the prefilter named by `clue`.

    Matches that satisfy `is_certain` are treated as PII regardless of labeling function votes.
    """

    name: str
    kind: str
    pattern: str
    clue: str
    labelers: tuple[LabelingFunction, ...]
    is_certain: Test | None = None


PII_TYPES = (
    "email",
    "ip",
    "card",
    "phone",
    "national_id",
    "birth_date",
    "address",
    "name",
    "secret",
)

# Necessary conditions for a match, which are much cheaper to check than the full patterns.
PREFILTER_PATTERNS = {"at": "@", "bracket": r"[(\[]", "digit": "[0-9]", "space": " "}

# Common given and family names in English, French, German and Spanish.
_GIVEN_NAMES = """
    Ahmed Alice Andrew Anna Anthony Antonio Barbara Bob Camille Carlos Carmen Charles Christopher
    Claire Daniel David Elizabeth Emily Emma Fatima Francisco George Hans Helga Isabel Jacques James
    Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda
    Lisa Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michel Mohammed Nancy Nathalie
    Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Steven Susan Thomas Ursula William Wolfgang
"""
_FAMILY_NAMES = """
    Ali Anderson Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández Fischer
    Garcia García González Harris Hoffmann Jackson Johnson Jones Khan Kim Kumar Lee Lefebvre Lewis
    López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Robinson Rodríguez
    Sánchez Schmidt Schneider Singh Smith Taylor Thompson Wagner Walker Wang Weber Williams Wilson
"""
# Words indicating that a capitalised phrase names a location, organisation or published work.
_NON_PERSON_WORDS = """
    Airport Avenue Bank Bridge Church City College Company Corporation Foundation Hospital Hotel Inc
    Institute Library Licence License Ltd Museum Park Public Road School Street University Version
"""
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Madame Monsieur Mme Señor Señora"
_SALUTATIONS = (
    "Dear Hello Hi Contact Call Ask Email Thanks Regards Sincerely Signed Patient"
)
_STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Way"
_MAIL_PROVIDERS = "gmail googlemail outlook hotmail yahoo icloud protonmail gmx orange"
# Issuer identification number (IIN) prefixes of the major card networks.
_CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
# Access key prefixes used by well-known services.
_KEY_PREFIX_PATTERN = (
    r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abpr]-|[sp]k[-_]|hf_|eyJ)"
)


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _value_matches(pattern: str) -> Test:
    return lambda candidate: candidate["value"].rlike(pattern)


def _preceded_by(words: str) -> Test:
    """Build a predicate for candidates that follow one of `words`, with up to three in between."""
    pattern = (
        rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?:\P{{L}}++\p{{L}}++){{0,3}}\P{{L}}*+\z"
    )
    return lambda candidate: candidate["before"].rlike(pattern)


def _in_longer_token(candidate: Column) -> Column:
    return candidate["before"].rlike(r"[\p{L}\p{N}_]\z") | candidate["after"].rlike(
        r"^[\p{L}_]"
    )


def _extract_digits(candidate: Column) -> Column:
    return F.regexp_replace(candidate["value"], "[^0-9]", "")


def _has_valid_octets(candidate: Column) -> Column:
    octets = F.split(candidate["value"], r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _has_phone_length(candidate: Column) -> Column:
    return F.length(_extract_digits(candidate)).between(10, 15)


def _is_card_number(candidate: Column) -> Column:
    """Check that the candidate has 14 to 19 digits and a valid Luhn checksum."""

    def compute_luhn_term(digit: Column, idx: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(idx % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(digits, compute_luhn_term), F.lit(0), lambda acc, x: acc + x
        )
        return F.size(digits).between(14, 19) & (checksum % 10 == 0)

    return bind(F.split(F.reverse(_extract_digits(candidate)), ""), is_valid)


# Features used by the span classifier in addition to the labeling function predicates.
AUXILIARY_FEATURES: dict[str, Test] = {
    "is_quoted": lambda candidate: candidate["before"].rlike(r"[\"'<]\z"),
    "is_assigned": lambda candidate: candidate["before"].rlike(r"[:=] *+[\"']?\z"),
    "opens_sentence": lambda candidate: candidate["before"].rlike(r"(?:[.!?] |\n)\z"),
    "closes_clause": lambda candidate: candidate["after"].rlike(r"^(?:[.,;\n]|\z)"),
    "is_grouped": _value_matches("[ -]"),
}

_IN_LONGER_TOKEN_LF = LabelingFunction("in_longer_token", _in_longer_token, -1, 0.95)
_REFERENCE_CONTEXT_LF = LabelingFunction(
    "reference_context",
    _preceded_by("order invoice isbn sku serial tracking ticket part"),
    -1,
    0.95,
)
_PHONE_CONTEXT_LF = LabelingFunction(
    "phone_context",
    _preceded_by("phone telephone tel call mobile cell fax téléphone telefon teléfono"),
)
_EMAIL_LFS = (
    LabelingFunction(
        "ends_in_domain", _value_matches(r"[^A-Za-z][A-Za-z]{2,}$"), trust=0.9
    ),
    LabelingFunction(
        "known_provider", _value_matches(rf"(?i)\b{_any_of(_MAIL_PROVIDERS)}\b")
    ),
    LabelingFunction(
        "mail_context", _preceded_by("mail email mailto contact write courriel correo")
    ),
)
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"

FINDERS = (
    CandidateFinder(
        "email",
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at",
        _EMAIL_LFS,
        is_certain=lambda candidate: F.lit(True),
    ),
    CandidateFinder(
        "spelt_out_email",
        "email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++",
        "bracket",
        _EMAIL_LFS,
    ),
    CandidateFinder(
        "ip",
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "digit",
        (
            LabelingFunction("has_octets", _has_valid_octets, trust=0.9),
            LabelingFunction(
                "out_of_range", lambda candidate: ~_has_valid_octets(candidate), -1
            ),
            LabelingFunction(
                "network_context", _preceded_by("ip host client server address login")
            ),
            LabelingFunction(
                "version_context", _preceded_by("version release build section"), -1
            ),
        ),
        is_certain=_has_valid_octets,
    ),
    CandidateFinder(
        "card",
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        "digit",
        (
            LabelingFunction("checksum", _is_card_number, trust=0.9),
            LabelingFunction(
                "sixteen_digits", _value_matches(r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$")
            ),
            LabelingFunction(
                "known_issuer", _value_matches(_CARD_ISSUER_PATTERN), trust=0.65
            ),
            LabelingFunction(
                "card_context",
                _preceded_by("card visa mastercard amex carte karte tarjeta"),
            ),
            _REFERENCE_CONTEXT_LF,
            _IN_LONGER_TOKEN_LF,
        ),
        is_certain=_is_card_number,
    ),
    CandidateFinder(
        "phone",
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        (
            LabelingFunction("full_length", _has_phone_length, trust=0.9),
            _PHONE_CONTEXT_LF,
            _IN_LONGER_TOKEN_LF,
        ),
        is_certain=_has_phone_length,
    ),
    CandidateFinder(
        "national_phone",
        "phone",
        r"[(0-9](?<![+(0-9][(0-9])(?<![0-9][ .-][(0-9])[0-9]{2,4}+\)?[ ./-]"
        r"[0-9]{3,4}+[ .-][0-9]{4}(?![ .-]?[0-9])",
        "digit",
        (
            LabelingFunction(
                "usual_groups",
                _value_matches(r"^(?:\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}$"),
            ),
            _PHONE_CONTEXT_LF,
            _REFERENCE_CONTEXT_LF,
            _IN_LONGER_TOKEN_LF,
        ),
    ),
    CandidateFinder(
        "national_id",
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "digit",
        (
            LabelingFunction(
                "issuable", _value_matches(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)")
            ),
            LabelingFunction(
                "id_context", _preceded_by("ssn security taxpayer insurance")
            ),
            _REFERENCE_CONTEXT_LF,
            _IN_LONGER_TOKEN_LF,
        ),
    ),
    CandidateFinder(
        "birth_date",
        "birth_date",
        r"[0-9](?<![0-9]{2})(?:[0-9]{3}-\d\d-\d\d|[0-9]?[./]\d\d?[./]\d{4})(?![0-9])",
        "digit",
        (
            LabelingFunction(
                "birth_context",
                _preceded_by("born birth birthday dob geboren né née nacido"),
            ),
            LabelingFunction(
                "event_context",
                _preceded_by("published updated posted due expires"),
                -1,
            ),
        ),
    ),
    CandidateFinder(
        "address",
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}+(?: {_CAPITALISED_WORD}){{1,3}} {_any_of(_STREET_TYPES)}\b",
        "digit",
        (
            LabelingFunction(
                "full_street_type",
                _value_matches("(?:Street|Avenue|Road|Lane|Boulevard)$"),
            ),
            LabelingFunction(
                "home_context",
                _preceded_by("address live lives resides home deliver ship"),
            ),
            LabelingFunction(
                "business_context",
                _preceded_by("office store shop headquarters"),
                -1,
                0.9,
            ),
        ),
    ),
    CandidateFinder(
        "name",
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}]\p{{Lu}})\p{{Ll}}++(?= \p{{Lu}})"
        rf"(?<!\b{_any_of(f'{_TITLES} {_SALUTATIONS}')})(?: {_CAPITALISED_WORD}){{1,2}}+",
        "space",
        (
            LabelingFunction(
                "given_name", _value_matches(rf"(?:^| ){_any_of(_GIVEN_NAMES)} ")
            ),
            LabelingFunction(
                "family_name", _value_matches(rf" {_any_of(_FAMILY_NAMES)}$"), trust=0.7
            ),
            LabelingFunction(
                "titled",
                lambda candidate: candidate["before"].rlike(
                    rf"\b(?:{_any_of(_TITLES)}\.?|Dear|[Nn]ame(?: is|:)) \z"
                ),
                trust=0.9,
            ),
            LabelingFunction(
                "not_a_person",
                _value_matches(rf"\b{_any_of(_NON_PERSON_WORDS)}\b"),
                -1,
                0.97,
            ),
        ),
    ),
    CandidateFinder(
        "secret",
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "digit",
        (
            LabelingFunction(
                "known_prefix", _value_matches(_KEY_PREFIX_PATTERN), trust=0.9
            ),
            LabelingFunction(
                "key_context",
                _preceded_by("token secret password passwd key apikey bearer"),
            ),
            LabelingFunction(
                "digest_context",
                _preceded_by("commit sha md checksum hash uuid"),
                -1,
                0.9,
            ),
        ),
    ),
)
