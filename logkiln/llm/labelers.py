"""PII candidate patterns and the labeling functions that vote on them, all implemented as Spark expressions.

A labeler receives a candidate's ``value`` and its ``before`` and ``after`` context. Patterns use Java regex syntax,
with possessive quantifiers and lookbehinds so that long runs of letters or digits match in linear time without
overflowing the stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_overlap,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    substr,
    transform,
    translate,
    when,
)

from logkiln.functions.columns import let

Test = Callable[[Column], Column]

# Gazetteers (lowercase).
TOP_LEVEL_DOMAINS = "com org net edu gov info io at au be br ca ch cn de es eu fr in it jp mx nl pl ru se uk us"
FILE_EXTENSIONS = "css gif html jpeg jpg js json png svg webp"
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster root sales support webmaster"
)
GIVEN_NAMES = """ahmed alice ana andreas anna anne antonio carlos carmen claire daniel david elena elizabeth emma fatima
    françois hans isabel james jane javier jean jennifer john josé juan julia jürgen klaus laura linda luis maria marie
    mary michael mohammed monika nicolas olivia paul peter pierre robert sarah sophie stefan susan thomas ursula wei
    william yuki"""
FAMILY_NAMES = """becker bernard brown chen davis doe dubois durand fernández fischer garcia garcía gonzález hoffmann
    johnson jones khan kim lee leroy lópez martin martínez meyer miller moreau müller nguyen patel petit rodríguez
    sánchez sato schmidt schneider singh smith taylor wagner wang weber williams wilson"""
IMPERSONAL_WORDS = """agreement association avenue bank city college commons company corporation county department
    foundation general group inc institute international kingdom license ltd national office policy project public
    republic road school service software states street the united university version"""
STREET_WORDS = "avenue boulevard drive lane road street"
LOOSE_STREET_WORDS = "ave blvd court place rd square st way"
STREET_SUFFIXES = "allee gasse gatan laan platz straat strasse straße vej weg"
STREET_PREFIXES = "avenida calle corso piazza plaza rua rue via"
IBAN_COUNTRIES = "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se"


@dataclass(frozen=True)
class Labeler:
    """A labeling function that emits ``vote`` (1 or -1) when ``applies`` is true and abstains otherwise."""

    name: str
    vote: int
    applies: Test


@dataclass(frozen=True)
class PiiType:
    """A PII category whose candidates are the ``pattern`` matches that pass the ``plausible`` check.

    ``hint`` is a prefilter: texts that do not match it are skipped. Values that pass ``certain`` are always reported
    as this type. If ``certain`` is set, candidates that fail it but are accepted by the classifier are reported as
    ``<name>_like``.
    """

    name: str
    hint: str
    pattern: str
    labelers: list[Labeler]
    certain: Test | None = None
    plausible: Test | None = None


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _regex_labeler(name: str, vote: int, pattern: str) -> Labeler:
    return Labeler(
        f"regex:{name}", vote, lambda candidate: candidate["value"].rlike(pattern)
    )


def _validation_labelers(name: str, validator: Test) -> list[Labeler]:
    return [
        Labeler(
            f"regex:passes_{name}", 1, lambda candidate: validator(candidate["value"])
        ),
        Labeler(
            f"regex:fails_{name}", -1, lambda candidate: ~validator(candidate["value"])
        ),
    ]


def _gazetteer_labeler(
    name: str, vote: int, token_pattern: str, entries: str
) -> Labeler:
    """Build a labeler that votes when any ``token_pattern`` match in the value is in ``entries``."""

    def matches_gazetteer(candidate: Column) -> Column:
        tokens = regexp_extract_all(lower(candidate["value"]), lit(token_pattern), 0)
        return arrays_overlap(tokens, split(lit(entries), r"\s+"))

    return Labeler(f"gazetteer:{name}", vote, matches_gazetteer)


def _context_labeler(
    name: str, vote: int, keywords: str, words_between: int = 3
) -> Labeler:
    """Build a labeler that votes when a keyword precedes the value with at most ``words_between`` words in between."""
    pattern = (
        rf"(?iU)\b{_regex_alternation(keywords)}\b(?:\W+\w+){{0,{words_between}}}\W*$"
    )
    return Labeler(
        f"context:{name}", vote, lambda candidate: candidate["before"].rlike(pattern)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digit_count_between(min_digits: int, max_digits: int) -> Test:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]?[0-9]?|2[0-4][0-9]|25[0-5])$"),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    return (
        aggregate(
            transform(digits, weight_digit), lit(0), lambda acc, digit: acc + digit
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10)
        return concat(acc.cast("string"), number).cast("int") % 97

    def has_valid_checksum(iban: Column) -> Column:
        rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
        return (
            aggregate(
                regexp_extract_all(rotated, lit("."), 0), lit(0), update_remainder
            )
            == 1
        )

    return let(replace(value, lit(" ")), has_valid_checksum)


_EMAIL_CUE = _context_labeler(
    "mail_cue", 1, "e-?mail mailto contact write reach correo courriel kontakt"
)
_PHONE_CUE = _context_labeler(
    "phone_cue", 1, "call cell fax mobile phone tel telefon teléfono téléphone"
)
_PRODUCT_ID_CUE = _context_labeler(
    "article_cue", -1, "invoice isbn item order part ref serial sku tracking", 1
)
_IS_EMBEDDED = Labeler(
    "context:inside_a_token",
    -1,
    lambda candidate: candidate["before"].rlike(r"(?:[A-Za-z_]|[0-9]\.)\z")
    | candidate["after"].rlike(r"^(?:[A-Za-z_]|\.[0-9])"),
)
_DIGIT = "[0-9]"
_ADDRESS_CUE = _context_labeler(
    "home_cue",
    1,
    "address adresse deliver dirección lives? living moved resides? ship wohnt",
)

PII_TYPES = [
    PiiType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        [
            _regex_labeler("personal_form", 1, r"^[A-Za-z]++[._][A-Za-z0-9]++@"),
            _gazetteer_labeler(
                "top_level_domain", 1, r"(?<=\.)[^.]++$", TOP_LEVEL_DOMAINS
            ),
            _gazetteer_labeler("file_name", -1, r"(?<=\.)[^.]++$", FILE_EXTENSIONS),
            _gazetteer_labeler("role_mailbox", -1, "^[^@]+", ROLE_MAILBOXES),
            _EMAIL_CUE,
        ],
        certain=lambda value: lit(True),
    ),
    PiiType(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        [
            *_validation_labelers("range", _is_ipv4_address),
            _gazetteer_labeler("private_network", -1, "^[0-9]+", "0 10 127 255"),
            _context_labeler("address_cue", 1, "address client host ip server"),
            _context_labeler("version_cue", -1, "build release section v version", 0),
            _IS_EMBEDDED,
        ],
        certain=_is_ipv4_address,
    ),
    PiiType(
        "card",
        _DIGIT,
        "[0-9](?:[ -]?[0-9])++",
        [
            *_validation_labelers("luhn", _passes_luhn),
            _regex_labeler(
                "groups_of_four", 1, r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"
            ),
            _gazetteer_labeler(
                "issuer", 1, "^(?:4|[0-9]{2})", "4 22 27 34 37 51 52 53 54 55 60 62 65"
            ),
            _context_labeler(
                "card_cue",
                1,
                "amex card carte credit debit karte mastercard tarjeta visa",
            ),
            _PRODUCT_ID_CUE,
            _IS_EMBEDDED,
        ],
        certain=_passes_luhn,
        plausible=_digit_count_between(12, 19),
    ),
    PiiType(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        [
            *_validation_labelers("length", _digit_count_between(9, 15)),
            _regex_labeler("decimal_number", -1, r"^\+[0-9]+\.[0-9]+$"),
            _gazetteer_labeler(
                "country_code",
                1,
                r"(?<=\+)[0-9]+",
                "1 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91",
            ),
            _PHONE_CUE,
        ],
        certain=_digit_count_between(9, 15),
        plausible=_digit_count_between(7, 30),
    ),
    PiiType(
        "local_phone",
        _DIGIT,
        r"(?=[(0-9])(?<![\w(.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        [
            _regex_labeler("area_code_in_brackets", 1, r"^\("),
            _regex_labeler("dialling_plan", 1, r"^\(?[2-9][0-9]{2}[).-] ?[2-9]"),
            _regex_labeler("impossible_area_code", -1, r"^\(?[01]"),
            _PHONE_CUE,
            _PRODUCT_ID_CUE,
        ],
    ),
    PiiType(
        "spelled_email",
        r"[\[(]at[\])]",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        [
            _regex_labeler("spelled_dot", 1, r"[\[(]dot[\])]"),
            _gazetteer_labeler(
                "top_level_domain", 1, r"(?<!\w)\w++$", TOP_LEVEL_DOMAINS
            ),
            _gazetteer_labeler("role_mailbox", -1, r"^[\w.-]+", ROLE_MAILBOXES),
            _EMAIL_CUE,
        ],
    ),
    PiiType(
        "national_id",
        _DIGIT,
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        [
            *_validation_labelers(
                "issued_range", lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$")
            ),
            _context_labeler("id_cue", 1, "security ssn taxpayer"),
            _PRODUCT_ID_CUE,
        ],
    ),
    PiiType(
        "iban",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        [
            *_validation_labelers("mod_97", _passes_mod_97),
            _gazetteer_labeler("country", 1, "^..", IBAN_COUNTRIES),
            _context_labeler(
                "account_cue", 1, "account bank compte cuenta iban konto transfer"
            ),
            _PRODUCT_ID_CUE,
        ],
    ),
    PiiType(
        "street_address",
        _DIGIT,
        rf"(?=[0-9])(?<![\w.-])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} "
        rf"{_regex_alternation(f'{STREET_WORDS} {LOOSE_STREET_WORDS}'.title())}(?!\p{{L}})",
        [
            _gazetteer_labeler("street_word", 1, r"(?<= )\w++$", STREET_WORDS),
            _regex_labeler("starts_with_a_year", -1, "^(?:19|20)[0-9]{2} "),
            _ADDRESS_CUE,
        ],
    ),
    PiiType(
        "european_address",
        r"\p{Ll} [0-9]",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= [0-9\p{{Lu}}d])(?:(?<={_regex_alternation(STREET_SUFFIXES)})"
        rf"|(?<=\b{_regex_alternation(STREET_PREFIXES.title())})(?: d\p{{Ll}}{{1,4}})?(?: \p{{Lu}}\p{{Ll}}++){{1,3}})"
        r" [0-9]{1,4}[a-z]?(?!\w)(?:, [0-9]{4,5} \p{Lu}\p{Ll}++)?",
        [
            _regex_labeler("postcode_and_town", 1, r", [0-9]{4,5} "),
            _regex_labeler(
                "plain_street_word", 1, r"stra(?:ß|ss)e |^(?:Calle|Rua|Rue) "
            ),
            _regex_labeler("ends_with_a_year", -1, " (?:19|20)[0-9]{2}$"),
            _ADDRESS_CUE,
        ],
    ),
    PiiType(
        "national_phone",
        _DIGIT,
        r"0(?<![\w+(./-].)(?<![0-9)] .)[1-9][0-9]{0,3}(?:[ /.-][0-9]{2,8}){1,4}(?![\w-]| [0-9])",
        [
            _regex_labeler(
                "usual_groups",
                1,
                r"^[0-9]{3,5} [0-9]{3,4} ?[0-9]{3,4}$|^0[0-9]([ .])[0-9]{2}(?:\1[0-9]{2}){3}$",
            ),
            _regex_labeler(
                "starts_with_a_date", -1, r"^0[0-9]([/.-])[0-9]{2}\1(?:19|20)[0-9]{2}"
            ),
            _PHONE_CUE,
            _PRODUCT_ID_CUE,
        ],
        plausible=_digit_count_between(10, 12),
    ),
    PiiType(
        "name",
        " ",
        r"\p{Lu}(?<![\p{L}0-9].)\p{Ll}++ (?<!\b(?:Mr|Mrs|Ms|Dr|Dear|Herr|Frau|Madame|Monsieur) )"
        r"(?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?(?![\p{L}0-9])",
        [
            _gazetteer_labeler("given_name", 1, r"\p{L}++(?= )", GIVEN_NAMES),
            _gazetteer_labeler("family_name", 1, r"(?<= )\p{L}++", FAMILY_NAMES),
            _gazetteer_labeler("impersonal_word", -1, r"\p{L}++", IMPERSONAL_WORDS),
            _regex_labeler("middle_initial", 1, r" \p{Lu}\. "),
            _context_labeler(
                "title",
                1,
                "dear dr frau herr madame monsieur mr mrs ms named prof señora? signed",
                0,
            ),
        ],
        plausible=lambda value: ~value.rlike(r"^(\p{L}++) \1\b"),
    ),
]

# Features passed to the final classifier in addition to the labeler votes.
CANDIDATE_FEATURES: dict[str, Test] = {
    "is_long": lambda candidate: length(candidate["value"]) > 24,
    "has_spaces": lambda candidate: candidate["value"].contains(" "),
    "follows_a_colon": lambda candidate: candidate["before"].rlike(r"[:=]\s*\z"),
    "opens_a_sentence": lambda candidate: candidate["before"].rlike(
        r"(?:^|[.!?] |\n)\z"
    ),
    "ends_a_clause": lambda candidate: candidate["after"].rlike(r"^(?:[,.;\n]|\z)"),
}
