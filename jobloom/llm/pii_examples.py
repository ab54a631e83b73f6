"""Synthetic training data for the PII tree models, for users without annotated text. All values are fictitious."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm.expressions import create_literal_df

# Pattern syntax: # is a digit, N a nonzero digit, h a hex digit, U an uppercase letter, B a Base32 character,
# X an alphanumeric character, w a word and W a capitalised word. {n} repeats a character; backticks quote a literal.
_ALPHABETS = {
    "#": string.digits,
    "N": "123456789",
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase,
    "B": string.ascii_uppercase + "234567",
    "X": string.ascii_letters + string.digits,
}
_FILLER_WORDS = """the of and to in that was for with as on by from this which river morning garden window letter winter
    market harbour maple stone green little village anna marco lena omar smith weber garcia der und les los""".split()

_DATE_TEMPLATES = ("19##-0N-1#", "1#.0N.19##", "N/2#/19##", "200#-0N-2#", "0N/1#/201#")
_NON_PII_PREFIXES = (
    "Order no.|Invoice|Tracking number|Serial|SKU|Ticket|Part number|Reference|Item"
)

# Each template is (PII kind or None for a hard negative, pipe-separated context prefixes, value patterns).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        "||Mail|Write to",
        (
            "w` [at] `w` [dot] com`",
            "w.w`(at)`w`.org`",
            "w##` at `w` dot net`",
            "w`[at]`w`[dot]de`",
        ),
    ),
    (
        "ip",
        "||IP|Client address",
        (
            "h{4}:h{3}::h{3}",
            "h{4}:h{4}:h{4}:h:h:h{4}:h{3}:h{4}",
            "h{4}::h{4}:h{4}:h{2}",
        ),
    ),
    (
        "card",
        "||Card|Visa|Karte",
        (
            "#{16}",
            "N#{15}",
            "N### #### #### ####",
            "N###-####-####-####",
            "3### #{6} #{5}",
        ),
    ),
    ("card", "Card number:|Amex|Tarjeta", ("3#{14}", "4#{12}", "N###.####.####.####")),
    (
        "phone",
        "||Phone:|Call",
        (
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (###) N##-####",
            "1-N##-N##-####",
        ),
    ),
    (
        "phone",
        "||Tel.|Mobile",
        (
            "0N# N### ####",
            "0N ## ## ## ##",
            "0N## N######",
            "(0N#) N#####",
            "+N# N# N### ####",
        ),
    ),
    (
        "phone",
        "Phone|Tel:|Call me on|Fax|Teléfono",
        ("N#{9}", "0#{10}", "N## ### ###", "N##-####", "N## N## ####"),
    ),
    ("ssn", "||SSN", ("N##-##-####", "0##-##-####")),
    ("ssn", "SSN:|Social security number", ("N#{8}", "N## ## ####")),
    (
        "iban",
        "||IBAN|Account",
        (
            "UU#{20}",
            "UU## #### #### #### #### ##",
            "UU## UUUU #### #### #### ##",
            "UU##U{4}#{10}",
        ),
    ),
    (
        "birthdate",
        "Born on|Date of birth:|DOB|geboren am|né le|nacido el",
        _DATE_TEMPLATES,
    ),
    (
        "address",
        "||lives at|Deliver to",
        ("N# W` Street`", "N### W W` Ave`", "N W` Road`", "N## W` Lane`"),
    ),
    (
        "secret",
        'password=|token = "|api_key: |SECRET=|pwd:',
        ("h{18}", "h{40}", "X{23}#", "W##!", "X{9}#", "w#{3}"),
    ),
    ("secret", "Bearer|The access key is|with token", ("h{32}", "X{30}#")),
    ("secret", "", ("`AKIA`B{16}", "`ghp_`X{35}#", "`sk-`X{31}#")),
    (
        None,
        _NON_PII_PREFIXES,
        (
            "N#{15}",
            "N#{12}",
            "N#{8}",
            "#{10}",
            "N###-####-####",
            "N##-N##-####",
            "N##-##-####",
            "UU#{12}",
        ),
    ),
    (None, "ISBN|ISBN|", ("978#{10}", "978-#-##-#{6}-#", "#-###-#{5}-#")),
    (None, "||Published|Updated on", (*_DATE_TEMPLATES, "201#-0N-1# 1#:3#")),
    (None, "||At", ("1#:3#:4#", "N:1#:2#", "N:N:N", "`std::add`")),
    (
        None,
        "||From",
        (
            "19##-19##",
            "(18##-19##)",
            "19## 19## 200#",
            "200# 201# 201# 202#",
            "N##-N###",
        ),
    ),
    (
        None,
        "||$|Total|Population",
        (
            "N ### ###",
            "N#.###.###",
            "N#{6}",
            "N#{7}",
            "N#{8}",
            "N#{9}",
            "N#{12}",
            "N#{4}.##",
        ),
    ),
    (
        None,
        "",
        (
            "N#{15}` bytes`",
            "N## ### ###` people`",
            "#.#{15}",
            "N#.#{6}",
            "0.#{8}",
            "N# N# N# N#",
            "0{16}",
        ),
    ),
    (None, "|Version|Build", ("N#.#.N###.N##", "N##.N#.N##.N#", "N.N#.N#{4}")),
    (
        None,
        "|Commit|sha256|Checksum",
        ("h{40}", "h{32}", "h{64}", "h{8}-h{4}-h{4}-h{4}-h{12}"),
    ),
    (None, "", ("w-w-w-w-w-20##", "w_w_w_w_w_N", "WWWWW#")),
    (None, "password:|token =|secret:", ("w", "`required`", "`None`", "*{8}", "<w>")),
)


def generate_synthetic_examples(
    spark: SparkSession, size: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate short texts that each contain one PII value or one hard negative, with ground-truth `spans`."""
    rng = random.Random(seed)

    def expand_token(match: re.Match) -> str:
        literal, symbol, count = match.groups()
        if literal or symbol in "wW":
            return literal or (str.title if symbol == "W" else str)(
                rng.choice(_FILLER_WORDS)
            )
        return "".join(rng.choices(_ALPHABETS.get(symbol, symbol), k=int(count or 1)))

    def generate_example(
        kind: str | None, prefixes: str, patterns: tuple[str, ...]
    ) -> dict:
        value = re.sub(
            r"`([^`]+)`|(.)(?:\{(\d+)\})?", expand_token, rng.choice(patterns)
        )
        prefix = rng.choice([str, str, str.lower, str.upper])(
            rng.choice(prefixes.split("|"))
        )
        words_before, words_after = (
            rng.choices(_FILLER_WORDS, k=rng.randint(0, 4)) for _ in range(2)
        )
        left_context = " ".join(
            [*words_before, prefix + " " if prefix[-1:] not in '=" $' else prefix]
        )
        span = {
            "kind": kind,
            "start": len(left_context),
            "end": len(left_context + value),
        }
        return {
            "text": " ".join([left_context + value, *words_after]),
            "spans": [span] if kind else [],
        }

    rows = [
        generate_example(*template)
        for template in rng.choices(
            _EXAMPLE_TEMPLATES,
            [len(patterns) for *_, patterns in _EXAMPLE_TEMPLATES],
            k=size,
        )
    ]
    return create_literal_df(
        spark, rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
