"""Synthetic labelled sentences for training until a corpus has its own annotations.

All values are generated from masks: `#` is a digit, `%` a digit from 2 to 8, `~` a hexadecimal
digit, `^` an uppercase letter or digit, and `?` any letter or digit.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

MASK_CHARACTERS = {
    "#": string.digits,
    "%": "2345678",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
}

FILLER_WORDS = "the we it was here and then of a new today for with in le de und que see also".split()

PHONE_MASKS = ["(%##) %##-####", "%##-%##-####", "%##.%##.####", "0% ## ## ## ##"]
NUMBER_MASKS = [
    "%#########",
    "0%# #######",
    "%##-####",
    "%## ### ###",
    "0%##/######",
    "%########",
]
LONG_NUMBER_MASKS = [
    "4###############",
    "5###############",
    "################",
    "37#############",
]
DIGEST_MASKS = ["~" * 32, "~" * 40, "~" * 64, "?" * 24, "?" * 36]
DATE_MASKS = ["19##-0%-1#", "1#.0%.19##", "0%/2%/19##", "200#-1%-0%", "%/1#/201#"]
IBAN_MASKS = ["DE##" + " ####" * 4 + " ##", "FR" + "#" * 25, "ES##" + " ####" * 5]
SECRET_PREFIXES = [
    'token = "',
    "api_key: ",
    'secret="',
    "password: ",
    "PASSWORD=",
    "mot de passe : ",
]
REFERENCE_NUMBER_PREFIXES = [
    "Order ",
    "invoice no. ",
    "Tracking no: ",
    "serial ",
    "ticket #",
    "Rechnung ",
    "ISBN ",
]

# Each entry is (kind, prefixes, masks[, suffixes]). A kind of None marks a hard negative.
SCENARIOS = [
    (
        "email",
        ["", "Write to "],
        ["???? [at] ????? [dot] example", "??????(at)????.example"],
    ),
    (
        "ip",
        ["", "client "],
        ["2001:db8:~~~~::~~", "2001:db8" + ":~~~" * 6, "fe80::~~~~"],
    ),
    (
        "card",
        ["Card number: ", "my visa is ", "Kreditkarte ", "tarjeta "],
        LONG_NUMBER_MASKS,
    ),
    (
        "card",
        ["card ", "carte bancaire : "],
        ["4### #### #### ####", "5###-####-####-####"],
    ),
    ("phone", ["", "Call me on ", "Phone: "], PHONE_MASKS),
    (
        "phone",
        ["Tel. ", "mobile: ", "Telefon ", "teléfono ", "call us at ", "Fax "],
        NUMBER_MASKS,
    ),
    ("national_id", ["", "SSN: "], ["%##-##-####"]),
    (
        "national_id",
        ["SSN ", "social security number is "],
        ["%########", "%## ## ####"],
    ),
    ("iban", ["", "IBAN: ", "to account "], IBAN_MASKS),
    ("secret", [*SECRET_PREFIXES, "Bearer "], DIGEST_MASKS),
    ("secret", SECRET_PREFIXES, ["??????#?", "?#??????!???"]),
    (
        "secret",
        ["", "use "],
        ["AKIA" + "^" * 15 + "#", "ghp_#" + "?" * 35, "sk_live_#" + "?" * 23],
    ),
    (
        "birth_date",
        ["born on ", "Date of birth: ", "DOB ", "geboren am ", "née le "],
        DATE_MASKS,
    ),
    (
        None,
        REFERENCE_NUMBER_PREFIXES,
        [
            *NUMBER_MASKS,
            *LONG_NUMBER_MASKS,
            "%##-##-####",
            "%##-%##-####",
            "978-#-###-#####-#",
        ],
    ),
    (None, [""], [*NUMBER_MASKS, "19##-20##", "#.########", "## ## ## ##"]),
    (None, [""], LONG_NUMBER_MASKS),
    (
        None,
        ["", "card ", "call ", "page ", "key "],
        ["#", "##", "19##", "###", "#####", "+# ##"],
    ),
    (None, ["", "version ", "build "], ["#.#.%##.####", "1#.#.#####.###"]),
    (None, ["", "at ", "login at "], ["1#:3#:0#", "#:##:##"]),
    (None, ["", "commit ", "sha256: ", 'checksum = "', "request id: "], DIGEST_MASKS),
    (None, ["", "published ", "Updated: ", "on "], DATE_MASKS),
    (None, ["", "part ", "item "], ["AB## ^^^^ ^^^^ ^^^^", "XK##^^^^^^^^^^^^^^^^"]),
    (
        None,
        SECRET_PREFIXES,
        ["xxxxxxxx", "your_key_here", "<hidden>", "${NAME}", "required", "missing"],
    ),
    (
        None,
        ["Note: ", "name = ", "https:"],
        ["??????#?", "whatever", "//example.org/????/####/??"],
    ),
    (
        None,
        ["", "calls: "],
        ["%## ### ###", "%#######"],
        [" people", " EUR", " bytes", " km"],
    ),
]


def generate_seed_examples(
    examples_per_scenario: int = 120, seed: int = 0
) -> Iterator[dict]:
    """Yield synthetic rows of `text` and ground-truth `spans`."""
    rng = random.Random(seed)

    def generate_filler() -> str:
        return " ".join(rng.choices(FILLER_WORDS, k=rng.randrange(5)))

    for kind, prefixes, masks, *suffixes in SCENARIOS * examples_per_scenario:
        mask = rng.choice(masks)
        value = "".join(rng.choice(MASK_CHARACTERS.get(char, char)) for char in mask)
        value = _with_check_digits(value) if kind == "iban" else value
        prefix = f"{generate_filler()} {rng.choice(prefixes)}"
        suffix = (
            '"'
            if prefix.endswith('"')
            else rng.choice(suffixes[0] if suffixes else ["", ","])
        )
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        yield {
            "text": f"{prefix}{value}{suffix} {generate_filler()}",
            "spans": [span] if kind else [],
        }


def _with_check_digits(iban: str) -> str:
    rotated = (iban[4:] + iban[:2] + "00").replace(" ", "")
    remainder = int("".join(str(int(char, 36)) for char in rotated)) % 97
    return f"{iban[:2]}{98 - remainder:02}{iban[4:]}"
