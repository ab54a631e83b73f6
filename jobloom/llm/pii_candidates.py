"""PII candidate generation, and format and context features for each candidate, in Spark SQL.

Every pattern runs in time linear in the text length: none retries from the middle of a run or recurses over it.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    forall,
    get,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from jobloom.llm.expressions import let, prefix_scan

# Base kinds have a strict format that can be validated; the remaining kinds are detected only by the trees.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate", "address", "secret")

CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates a candidate for each match of `pattern`, using the cheaper `hint` regex to prefilter texts."""

    kind: str
    hint: str
    pattern: str


_DIGIT = "[0-9]"
_NUMBER_START = r"(?=[+(0-9])(?<!\w)"
_DATE = r"(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?!\w)"
_SECRET_PREFIX = r"""(?i:pass(?:word|wd|wort|phrase)|pwd|secret|token|api[ _-]?key|access[ _-]?key)["']? ?[=:] ?["']?"""

_AT = r" ?[\[(]at[\])] ?"
_DOT = r" ?[\[(]dot[\])] ?| dot "
_LABEL = "[a-z0-9-]{1,40}+"
_OBFUSCATED_EMAIL = (
    rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT}{_LABEL}(?:(?:{_DOT}|\.){_LABEL}){{1,5}}"
    rf"|(?: at |@){_LABEL}(?:(?:{_DOT}){_LABEL}){{1,5}})"
)
_US_PHONE = (
    r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"
)
_SEVEN_TO_FIFTEEN_DIGITS = r"(?=(?:[ ()./+-]{0,2}[0-9]){7,15}+(?![ ()./-]{0,2}[0-9]))"
_GENERIC_PHONE = (
    _SEVEN_TO_FIFTEEN_DIGITS + r"[+(]?[0-9]++(?:[ ()./-]{1,2}[0-9]{2,8}+){0,5}(?!\w)"
)
_STREET = r"[0-9]{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9]){11,}+"),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
)
GENERATORS = (
    *BASE_GENERATORS,
    CandidateGenerator("email", r"(?i)[\[(](?:at|dot)[\])]| dot ", _OBFUSCATED_EMAIL),
    CandidateGenerator(
        "ip", "[=:]", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        _NUMBER_START + r"(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4,6}){2,3})(?!\w)",
    ),
    CandidateGenerator("phone", _DIGIT, _NUMBER_START + _US_PHONE),
    CandidateGenerator("phone", _DIGIT, _NUMBER_START + _GENERIC_PHONE),
    CandidateGenerator(
        "ssn",
        _DIGIT,
        _NUMBER_START + r"(?<!-)[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator("birthdate", _DIGIT, _NUMBER_START + _DATE),
    CandidateGenerator("address", _DIGIT, _NUMBER_START + _STREET),
    CandidateGenerator(
        "secret",
        "[0-9]|AKIA",
        r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    ),
    CandidateGenerator("secret", "[=:]", _SECRET_PREFIX + r"""[^\s"',;]{4,}+"""),
)

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "mail|write|contact|courriel|correo",
    "ip": r"\bip|address|host|client",
    "card": "card|visa|amex|karte|carte|tarjeta",
    "phone": r"phone|\btel|\btél|call|mobil|móvil|fax|dial",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "birthdate": r"born|birth|\bdob|gebor|\bnée? |naci",
    "address": "live|address|deliver|home",
    "secret": "pass|pwd|secret|token|key|bearer",
}
# Context keywords that precede a non-personal number or code.
NON_PII_CUE = (
    r"(?i)\b(?:order|invoice|isbn|sku|serial|tracking|ticket|part|version|build|commit|sha[0-9]*|md5|checksum|"
    r"reference|total|population|item)\b"
)
UNIT_SUFFIX = (
    r"(?i)^ ?(?:€|(?:usd|eur|euros?|dollars?|km|kg|bytes|people|units|times|views)\b)"
)

COUNT_FEATURE_PATTERNS = ("[0-9]", "[0-9]+", "[A-Z]", "[a-z]", "[_-]")
FORMAT_PATTERNS = {
    "dialling prefix": r"^[+(]",
    "leading zero": r"^0",
    "digits only": r"^[0-9]+$",
    "American phone number": r"[0-9]{3}[).-] ?[0-9]{3}[.-][0-9]{4}$",
    "social security number": r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "date": f"^{_DATE}",
    "years": r"^(?:(?:1[5-9]|20)[0-9]{2}\W{0,3}){2,6}$",
    "amount": r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3}){1,6}$|^[0-9]++\.[0-9]++$",
    "four dotted parts": r"^[0-9]{1,3}(?:\.[0-9]{1,5}){3}$",
    "hexadecimal": r"^(?i)[0-9a-f-]+$",
    "prefix of a published key format": r"^(?:AKIA|gh[pousr]_|sk[_-]|xox[abp]-)",
    "IPv6 address": r"::|(?:\w{1,4}:){7}",
}


def generate_candidates(text: Column) -> Column:
    """Return all matches, each with generator, kind, start and end in code points, value, and the surrounding text."""
    hints = sorted({generator.hint for generator in GENERATORS})

    def run_generator(
        generator_idx: int, generator: CandidateGenerator, hint_flags: Column
    ) -> Column:
        def with_gaps(bound_matches: Column) -> Column:
            gaps = split(text, generator.pattern).alias("gaps")
            generator_fields = lit(generator_idx).alias("generator"), lit(
                generator.kind
            ).alias("kind")
            return when(
                size(bound_matches) > 0,
                struct(*generator_fields, bound_matches.alias("found"), gaps),
            )

        matches = regexp_extract_all(text, lit(generator.pattern), 0)
        return when(hint_flags[hints.index(generator.hint)], let(matches, with_gaps))

    search_results = let(
        array(*(text.rlike(hint) for hint in hints)),
        lambda hint_flags: array(
            *(
                run_generator(i, generator, hint_flags)
                for i, generator in enumerate(GENERATORS)
            )
        ),
    )
    return flatten(
        transform(
            F.filter(search_results, lambda result: result.isNotNull()), _locate_matches
        )
    )


def is_base_candidate(candidate: Column) -> Column:
    """Return whether the candidate came from a base (strict format) generator."""
    return candidate["generator"] < len(BASE_GENERATORS)


def is_validated_candidate(candidate: Column) -> Column:
    """Return whether the candidate came from a base generator and passes validation for its format."""
    kind = candidate["kind"]
    value = candidate["value"]
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return is_base_candidate(candidate) & (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", _is_card_number(_extract_digits(value)))
        .when(kind == "phone", F.length(_extract_digits(value)).between(9, 15))
        .otherwise(True)
    )


def features(candidate: Column) -> Column:
    """Return the candidate's feature vector for the trees, as an array of ints."""
    value = candidate["value"]
    left_context = candidate["before"]
    has_kind_cue = coalesce(
        *(
            when(candidate["kind"] == kind, left_context.rlike(f"(?iu){cue}"))
            for kind, cue in CUES.items()
        )
    )
    feature_columns = (
        *(
            candidate["generator"] == i
            for i in range(len(BASE_GENERATORS), len(GENERATORS))
        ),
        F.length(value),
        size(array_distinct(split(value, ""))),
        *(
            size(regexp_extract_all(value, lit(pattern), 0))
            for pattern in COUNT_FEATURE_PATTERNS
        ),
        _is_card_number(_extract_digits(value)),
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS.values()),
        has_kind_cue,
        left_context.rlike(NON_PII_CUE),
        left_context.rlike(r"[$€£#/] ?\z|[0-9][.,]\z"),
        candidate["after"].rlike(UNIT_SUFFIX),
    )
    return array(*(feature.cast("int") for feature in feature_columns))


def _locate_matches(search: Column) -> Column:
    """Compute match offsets as a prefix sum of gap and match lengths, since Spark has no function that returns them."""
    matches, gaps = search["found"], search["gaps"]

    def build_candidate(match: Column, i: Column, ends: Column) -> Column:
        prefix = when(
            search["kind"] == "secret", regexp_extract(match, f"^{_SECRET_PREFIX}", 0)
        ).otherwise("")
        length = F.length(match) - F.length(prefix)
        preceding_text = concat_ws("", get(matches, i - 1), gaps[i], prefix)
        return struct(
            search["generator"].alias("generator"),
            search["kind"].alias("kind"),
            (ends[i + 1] - length).alias("start"),
            ends[i + 1].alias("end"),
            right(match, length).alias("value"),
            right(preceding_text, lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    offset_deltas = transform(
        matches, lambda match, i: F.length(gaps[i]) + F.length(match)
    )
    return let(
        prefix_scan(offset_deltas, operator.add),
        lambda ends: transform(
            matches, lambda match, i: build_candidate(match, i, ends)
        ),
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Return whether there are 12 to 19 digits and they pass the Luhn checksum."""

    def luhn_value(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = split(reverse(digits), "")
    checksum = aggregate(
        transform(reversed_digits, luhn_value), lit(0), lambda acc, x: acc + x
    )
    return when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)
