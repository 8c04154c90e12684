"""Synthetic training data to bootstrap the PII tagger until you have labelled data of your own.

Each example is a phrase that typically surrounds PII, filled with a random value and embedded in random filler. The
filler mimics the token shapes of natural text, including numbers, capitalised words and symbols that aren't PII.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.session import create_literal_df

EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Placeholders: # is a digit, ^ an uppercase letter or digit, ~ a hex digit, § a capitalised word, ¤ a lowercase word.
_PII_VALUE_TEMPLATES = {
    "name": ("§ §", "§ §", "§ §-§"),
    "address": (
        "## § Street",
        "### § Avenue",
        "#### § Road",
        "## § § Lane",
        "# § Drive",
        "### § Boulevard",
    ),
    "birth_date": ("19##-0#-1#", "0#/2#/19##", "1#.0#.19##"),
    "id_number": ("###-##-####",),
    "local_phone": ("(###) ###-####", "###-###-####", "###.###.####"),
    "account": (
        "DE## #### #### #### #### ##",
        "ES## #### #### #### #### ####",
        "AT## #### #### #### ####",
    ),
    "secret": ("~" * 12, "~" * 18, "~" * 24, "~" * 32, "~" * 40, "§##¤#", "¤####"),
    "access_key": ("AKIA" + "^" * 16, "ASIA" + "^" * 16),
}
_PHRASE_TEMPLATES = (
    "Mr. {name}",
    "Mrs. {name}",
    "Ms. {name}",
    "Dr. {name}",
    "Herr {name}",
    "Frau {name}",
    "Madame {name}",
    "Señor {name}",
    "Dear {name},",
    "my name is {name}",
    "Name: {name}",
    "signed by {name}",
    "contact {name} today",
    "{address}",
    "lives at {address}",
    "Address: {address}",
    "ship to {address},",
    "born on {birth_date}",
    "born {birth_date}",
    "DOB: {birth_date}",
    "date of birth: {birth_date}",
    "{id_number}",
    "SSN {id_number}",
    "social security number: {id_number}",
    "{local_phone}",
    "call {local_phone}",
    "Tel: {local_phone}",
    "phone {local_phone}",
    "{account}",
    "IBAN {account}",
    "account: {account}",
    "password={secret}",
    "password: {secret}",
    "passwd={secret}",
    "secret={secret}",
    "token={secret}",
    'password = "{secret}"',
    'token = "{secret}"',
    'secret = "{secret}"',
    'api_key = "{secret}"',
    "Bearer {secret}",
    "{access_key}",
    "{access_key}",
    "{access_key}",
    "key {access_key}",
)
_NON_PII_TEMPLATES = (
    "§ §",
    "§ § §",
    "§, § #.#.",
    "the § § §,",
    "by § §",
    "is § §",
    "§: § §",
    "#",
    "##",
    "####",
    "#.#.",
    "#.##.#",
    "##%",
    "$#,###.##",
    "####-####",
    "###-###",
    "(####)",
    "##:##",
    "20##-0#-1#",
    "on 19##-0#-2#",
    "0#/2#/19##",
    "## §",
    "### § §",
    "#" * 10,
    "#" * 16,
    "#### #### #### ####",
    "##.###.##.###",
    "###.##.###.#",
    "¤=¤",
    "¤=##",
    '¤ = "¤"',
    "¤: ¤",
    "¤_¤",
    "¤-¤",
    "¤#",
    "^^^",
    "^^-^^ #.#",
    "¤.##@¤#.¤.com",
    "commit " + "~" * 40,
    "~" * 32,
    "~" * 8,
    "the password is",
    "a secret",
    "each token",
    "the name of",
    "the key",
    "the street",
    "was born in",
    "to call",
)
_COMMON_WORDS = "the of and to a i in is it on at as or an be by for with my de la le un en der die und zu el y".split()
_ENDINGS = (
    *[""] * 14,
    ",",
    ",",
    ".",
    ".",
    ":",
    "!!",
    "?",
    " |",
    "%%%",
    "###",
    "***",
    "$$$",
    "&&&",
    " -",
    "'s",
)


def _random_word(rng: random.Random, max_length: int = 11) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, max_length)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "^": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "~": lambda: rng.choice("0123456789abcdef"),
        "§": lambda: _random_word(rng).capitalize(),
        "¤": lambda: _random_word(rng),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def _random_filler(rng: random.Random) -> str:
    apply_case = rng.choice([str, str, str, str, str.capitalize, str.upper])
    parts = []
    for _ in range(rng.choice([0, 1, 3, 6, 9, 12])):
        word = rng.choice(
            [
                rng.choice(_COMMON_WORDS),
                _random_word(rng),
                _random_word(rng),
                _random_word(rng, 28),
            ]
        )
        word = apply_case(
            word.capitalize() if not parts or parts[-1].endswith(".") else word
        ) + rng.choice(_ENDINGS)
        parts.append(
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
            if rng.random() < 0.15
            else word
        )
    return " ".join(parts)


def generate_synthetic_lines(
    count: int, seed: int = 0
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate `count` lines, each paired with its PII spans as (kind, start, end)."""
    rng, lines = random.Random(seed), []
    for _ in range(count):
        prefix, kind, suffix = re.split("[{}]", rng.choice(_PHRASE_TEMPLATES))
        before = f"{_random_filler(rng)} {prefix}".lstrip()
        value = _fill_template(rng.choice(_PII_VALUE_TEMPLATES[kind]), rng)
        after = (
            f"{suffix}{rng.choice(['', '', '.', ','])} {_random_filler(rng)}".rstrip()
        )
        lines.append(
            (before + value + after, [(kind, len(before), len(before) + len(value))])
        )
    return lines


def build_synthetic_examples(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Build a DataFrame of synthetic examples with `text` and `spans` columns."""
    return create_literal_df(
        spark, generate_synthetic_lines(count), StructType.fromDDL(EXAMPLE_SCHEMA)
    )
