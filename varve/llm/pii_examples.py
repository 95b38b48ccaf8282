"""A small labelled dataset for bootstrapping the PII tagger. All names and numbers are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from varve.llm.pii import passes_luhn

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholders: # is a digit, ~ a word, ^ a number up to 255, ` a top-level domain and \ a random key-like string.
# After a number, ! adds a valid Luhn check digit and ? an invalid one.
FORMATS = {
    "email": [
        *[
            "~@~.`",
            "~.~@~.`",
            "~##@~.`",
            "~.##@~#.~.`",
            "~_~@~-~.`",
            "~+~@~.~.`",
            "~-~.#@~##.`",
            "~.~.~@~.`",
        ],
        *[
            "~ [at] ~ [dot] `",
            "~(at)~(dot)`",
            "~.~ (at) ~.`",
            "~[at]~.`",
            "~ at ~ dot `",
            "~ dot ~ at ~ dot `",
        ],
    ],
    "ip": ["^.^.^.^"],
    "card": [
        *["###############!", "##############!", "3### ###### #####"],
        *[sep.join([f"{issuer}###", *["####"] * 3]) for issuer in "45" for sep in " -"],
    ],
    "phone": [
        *[
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "+#-###-###-####",
            "+## ### #######",
        ],
        *[
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ],
        *[
            "0#### ######",
            "0### ### ####",
            "0## #######",
            "(0#) #### ####",
            "1-###-###-####",
            "### ### ####",
        ],
    ],
}

# Formats that count as PII only when preceded by a context cue.
CONTEXT_DEPENDENT_FORMATS = {"card": ["###############?", "##############?"]}

# Hard negatives: formats that resemble PII but are not.
NEGATIVE_FORMATS = [
    *[
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####",
        "##",
        "#",
        "###",
        "####-####",
        "##-##",
    ],
    *[
        "#.#",
        "#.#.",
        "version #.##.#",
        "v#.#.#",
        "$#,###.##",
        "#,###,###",
        "##%",
        "+#",
        "+##.#",
        "(####)",
    ],
    *[
        "######",
        "########",
        "id=##########",
        "ISBN ###-#-##-######-#",
        "#.################",
        "9##.7##.4##.8##",
    ],
    *[
        "@~",
        "~.`",
        "www.~.`",
        "https://~.`/~/##",
        "~.~()",
        "~_~",
        "~-~",
        "~ @ ##",
        "[~]",
        "(~)",
        "# # ## #",
    ],
    *[
        "\\",
        "~=\\",
        '~ = "\\"',
        "~################~",
        "~###############~#",
        "########################",
    ],
    *[
        "############?",
        "##############?",
        "###############?",
        "#################?",
        "order ###############?",
    ],
    *[
        "At ~ on the dot",
        "at at at at at at at at",
        "At At At At At At At At",
        "dot dot dot dot dot dot dot dot",
    ],
    *[
        "20## 20## 20## 20##",
        "19## 19## 20## 20## 20##",
        "19##-20##",
        "20##-##-##",
        "#.#.#.#.#",
        "#.#.##.#.#.#",
    ],
    *[
        "~[at].~",
        "~[~].~",
        "~(at).~",
        "~.at(#)",
        "~ at ~",
        "### ### ### ###",
        "` ` ` ` ` `",
        "~ ###############?",
    ],
]

CONTEXT_CUES = {
    "email": ["mail", "email:", "contact", "write to"],
    "ip": ["host", "address", "IP:", "from"],
    "card": ["card", "card number:", "paid with"],
    "phone": ["call", "phone:", "tel.", "fax"],
}
COMMON_WORDS = (
    "the of and to a in is at for on with by or it as de la der und el".split()
)
TOP_LEVEL_DOMAINS = "com org net edu io de fr es example".split()
PUNCTUATION = [
    ",",
    ",",
    ".",
    ".",
    ".",
    ";",
    ":",
    "?",
    "!!",
    "...",
    " |",
    " -",
    ")",
    "***",
    "%%%",
    "$$$",
    "&&&",
    "###",
]


def generate_training_examples(
    spark: SparkSession, num_rows: int = 2_500, seed: int = 0
) -> DataFrame:
    """Generate sentences of filler words, hard negatives and labelled PII. Add your own rows to cover more formats."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [generate_labelled_sentence(rng) for _ in range(num_rows)], EXAMPLES_SCHEMA
    )


def generate_labelled_sentence(
    rng: random.Random,
) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 10)):
        draw = rng.random()
        if draw < 0.2:
            kind = rng.choice(list(FORMATS))
            formats = FORMATS[kind]
            if rng.random() < 0.2:
                text += rng.choice(CONTEXT_CUES[kind]) + " "
                formats = rng.choice(
                    [formats, CONTEXT_DEPENDENT_FORMATS.get(kind, formats)]
                )
            value = _fill_template(rng.choice(formats), rng)
            spans.append((kind, len(text), len(text) + len(value)))
        elif draw < 0.4:
            value = _fill_template(rng.choice(NEGATIVE_FORMATS), rng)
        else:
            value = rng.choice(COMMON_WORDS) if draw < 0.6 else _random_word(rng)
        text += value + (rng.choice(PUNCTUATION) if rng.random() < 0.25 else "") + " "
    return text.rstrip(), spans


def _random_word(rng: random.Random) -> str:
    word = "".join(rng.choices(string.ascii_lowercase + "éüñ", k=rng.randint(1, 9)))
    return word.capitalize() if rng.random() < 0.2 else word


def _fill_template(template: str, rng: random.Random) -> str:
    key_alphabet = rng.choice(
        [string.hexdigits[:16], string.ascii_uppercase + string.digits]
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_word(rng),
        "^": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "`": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "\\": lambda: "".join(rng.choices(key_alphabet, k=rng.randint(12, 40))),
    }

    def append_check_digit(match: re.Match) -> str:
        candidates = (match[1] + digit for digit in string.digits)
        return rng.choice(
            [
                number
                for number in candidates
                if passes_luhn(number) == (match[2] == "!")
            ]
        )

    return re.sub(
        r"(\d+)([!?])",
        append_check_digit,
        re.sub(r"[#~^`\\]", lambda m: generators[m[0]](), template),
    )
