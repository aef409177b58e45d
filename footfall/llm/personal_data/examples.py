"""Synthetic sentences with labelled PII, used to train the default CRF model."""

import random
import re
import string
from collections.abc import Iterator

from footfall.llm.personal_data.patterns import Span

# Value templates and common preceding context cues for each entity type. In a template, `#` is a
# digit, `%` a hexadecimal digit, `^` an uppercase letter and `*` a letter or digit. Named
# placeholders in braces are generated by `_fill_template`.
_ENTITY_TEMPLATES = {
    "email": (
        ["{user}@{word}#.{word}.{domain}", "{user}@{word}.{domain}"]
        + ["{user}{at}{word}.{domain}", "{user}{at}{word}{dot}{domain}"] * 3,
        ["email:", "write to", "contact", "correo", "courriel"],
    ),
    "phone": (
        [
            "+# (###) ###-####",
            "+## ### #######",
            "+## # ## ## ## ##",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "0# ## ## ## ##",
            "0## #### ####",
            "0###/#######",
        ],
        ["call", "phone:", "tel.", "fax", "Telefon", "teléfono"],
    ),
    "card": (
        [
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ],
        ["card", "card number:", "Visa", "Karte", "tarjeta", "carte"],
    ),
    "ip": (
        [
            "{octet}.{octet}.{octet}.{octet}",
            "2###:%%%%:%%%%:%%%:%%%%:%%%%:%%%:%%%%",
            "2###:%%%::%%%%:%%%",
        ],
        ["host", "address", "from", "IP:"],
    ),
    "national_id": (
        ["###-##-####", "########^"],
        ["SSN", "social security number", "ID:", "DNI"],
    ),
    "iban": (
        [
            "^^## #### #### #### #### ##",
            "^^## #### #### #### #### ####",
            "^^## #### #### #### #### #### ###",
            "^^## ^^^^ #### #### #### ##",
            "^^####################",
        ],
        ["IBAN", "IBAN:", "account", "Konto"],
    ),
    "secret": (
        ["%" * 32, "%" * 40, "%" * 64, "*" * 32, "{word}_" + "*" * 36],
        [
            'token = "',
            "token:",
            "api_key=",
            'secret: "',
            "password =",
            "Bearer",
            "key '",
        ],
    ),
    "person": (
        ["{name}", "{name} {name}", "{name} {name}-{name}", "{name} {name} {name}"],
        "Mr.,Mrs.,Ms,Miss,Dr.,Prof.,Dear,Herr,Frau,Monsieur,Madame,Mme,Señor,Señora,Sr.,Sra.,"
        "my name is,Name:".split(","),
    ),
}
# These entity types are indistinguishable from other text without a preceding context cue.
_CUE_REQUIRED_KINDS = ("secret", "person")
# Values that look like PII but are not.
_HARD_NEGATIVE_TEMPLATES = (
    "20##",
    "19##-20##",
    "#####",
    "######",
    "########",
    "#### ####",
    "20## 20## 20##",
    "###.##",
    "#,###,###",
    "## ### ###",
    "0.########",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "(20##)",
    "20##-0#-2# 1#:3#:0#",
    "1#:2#:4#",
    "version #.##.###",
    "3##.4##.5##.9##",
    "pages ###-###",
    "ISBN 978-#-###-#####-#",
    "order ##########",
    "17###########",
    "^^-####",
    "####x####",
    "# ## ### ## #",
    "+##.##",
    "commit " + "%" * 40,
    "checksum " + "%" * 32,
    "{word} @ {word}",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "@{word}",
    "#" * 24,
)
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits * 2,
}


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (sentence, entity spans) pairs mixing random words, entities and hard negatives."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += _fill_template("{word} " * rng.choice([0, 1, 2, 2, 3, 3]), rng)
            if rng.random() < 0.35:
                text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
            else:
                kind = rng.choices(
                    [*_ENTITY_TEMPLATES],
                    [len(t) + 3 for t, _ in _ENTITY_TEMPLATES.values()],
                )[0]
                template, cue = map(rng.choice, _ENTITY_TEMPLATES[kind])
                if kind in _CUE_REQUIRED_KINDS or rng.random() < 0.3:
                    text += cue if cue[-1] in "=\"'" else f"{cue} "
                value = _fill_template(template, rng)
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value.upper() if rng.random() < 0.1 else value
            text += rng.choice([" ", " ", " ", ", ", ". ", "! ", '" ', ") "])
        yield text + _fill_template(
            rng.choice(["", "{word}", "{word} {word}."]), rng
        ), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "{word}": generate_word,
        "{name}": lambda: generate_word().title(),
        "{user}": lambda: _fill_template(
            rng.choice(["{word}", "{word}.{word}", "{word}.##"]), rng
        ),
        "{at}": lambda: rng.choice([" @ ", "[at]", "(at)", " [at] ", " (at) "]),
        "{dot}": lambda: rng.choice(["[dot]", "(dot)", " [dot] ", " (dot) "]),
        "{domain}": lambda: rng.choice(["com", "org", "net", "de", "fr", "es"]),
        "{octet}": lambda: str(rng.randrange(256)),
    }
    return re.sub(
        r"\{\w+\}|[#%^*]",
        lambda match: (
            generators[match[0]]()
            if match[0] in generators
            else rng.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        ),
        template,
    )
