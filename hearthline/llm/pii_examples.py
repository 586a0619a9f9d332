"""Generate synthetic training examples for a corpus without PII labels.

Synthetic names, secrets and ID numbers are inserted into corpus passages with their typical context cues. Each example
also includes hard negatives: similar-looking non-PII values, and the same cues followed by ordinary words. The passages
give the tagger examples of the corpus's non-PII text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Sequence
from random import Random

from hearthline.llm.pii_lexicon import (
    COMMON_WORDS,
    FORM_WORDS,
    FUNCTION_WORDS,
    STATUS_WORDS,
    VARIANT_LENGTHS,
    WORD_ENDINGS,
)
from hearthline.llm.pii_patterns import Span

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """Alice Anna Barbara Carlos Carmen Claire Daniel David Elizabeth Emily Emma Hans James Jane Javier Jean
    Jennifer John José Juan Julia Klaus Laura Linda Lucía Maria Marie Mary Michael Paul Peter Pierre Robert Sabine Sarah
    Sophie Stefan Susan Thomas William""".split()
SURNAMES = """Becker Bernard Brown Davis Doe Dubois Dupont Fernández Fischer García González Johnson Jones López Martin
    Martínez Meyer Miller Moreau Müller Rodríguez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson""".split()

# Context cues that introduce a name, secret or ID number.
TITLE_CUES = (
    *(
        f"{title} {{{slot}}}"
        for title in "Mr. Mrs. Ms. Dr. Prof. Mr Mrs Dr".split()
        for slot in ("surname", "name")
    ),
    *(
        f"{title} {{surname}}"
        for title in "Herr Frau Monsieur Madame Mme Señor Señora Sr. Sra.".split()
    ),
)
INTRODUCTION_CUES = (
    *(
        f"{intro} {{name}}"
        for intro in ("ich heiße", "mein Name ist", "je m'appelle", "me llamo")
    ),
    *(
        f"{determiner} name is {{name}}"
        for determiner in ("my", "my", "his", "her", "their")
    ),
)
STRONG_CUES = TITLE_CUES + INTRODUCTION_CUES * 2
# Any word can follow these cues, so they indicate a name only if the word is written like one.
WEAK_CUES = (
    *(
        f"{greeting} {{given}},"
        for greeting in "Dear Hello Hi Hallo Bonjour Hola".split()
    ),
    *(
        f"{label} {{name}}"
        for label in (
            "Dear",
            "Name:",
            "Author:",
            "Patient:",
            "contact",
            "signed by",
            "Regards,",
        )
    ),
)
NAME_CUES = STRONG_CUES + WEAK_CUES * 2
SPOKEN_SECRET_CUES = (
    *(
        f"{determiner} password is {{secret}}"
        for determiner in ("my", "your", "our", "the")
    ),
    *(
        f"{intro} {{secret}}"
        for intro in ("mein Passwort ist", "mon mot de passe est", "mi contraseña es")
    ),
)
SECRET_CUES = tuple(
    template.replace("KEY", key)
    for key in "password passwd secret token api_key apikey access_token secret_key Passwort contraseña".split()
    for template in (
        'KEY = "{secret}"',
        "KEY = '{secret}'",
        "KEY={secret}",
        "KEY: {secret}",
        '"KEY": "{secret}"',
    )
) + (
    "Authorization: Bearer {secret}",
    "mot de passe : {secret}",
    *SPOKEN_SECRET_CUES * 2,
)
ID_CUES = tuple(
    f"{label}{colon} {{id}}"
    for label in (
        "SSN",
        "social security number",
        "passport",
        "passport number",
        "account number",
        "IBAN",
        "DNI",
    )
    for colon in ("", ":")
)
# Mentions without a cue, which count as PII only because the entity appears with a cue elsewhere in the same text.
MENTION_TEMPLATES = (
    *(
        "{part}",
        "{part}",
        "{part}'s",
        "{part},",
        "{part}.",
        "{lower}. {part}",
        "{lower}.\n{part}",
    ),
    *("{shouted}", "{whispered}", "{variant}", "{variant}"),
)
# Non-PII text that resembles PII.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "{word}",
        "{word}",
        "{word},",
        "{word}.",
        "{word}'s",
        "{word} {other}",
        "{word} {other}",
        "the {word} {other}",
    ),
    *(
        "in {word}",
        "{other}: {word}",
        "{lower} = {number}",
        '{lower} = "{lower}"',
        "{lower}: {lower}",
    ),
    *(
        "{word}-{other}",
        "{word}-{other}",
        "{lower}-{quiet}",
        "{plain}{symbols}{lower}",
        "{lower}{symbols}{quiet}7",
    ),
    *("{caseless}", "{caseless}", "{caseless},", "{caseless}."),
    *("{acronym}", "{acronym}", "{acronym},", "({acronym})"),
    *("{lower}={code}", "commit {code}", "checksum: {code}", "{code}"),
    *("order {serial}", "ISBN {serial}", "{serial}", "{serial}", "{serial}"),
    *("version {number}", "{number} {serial}", "{serial}.", "{number}"),
    *(
        "the token {lower}",
        "a password. {word}",
        "the name. {word}",
        "dear. {word}",
        "contact. {word}",
    ),
)
_QUOTED_SECRET_CUES = tuple(cue for cue in SECRET_CUES if cue[-1] in "\"'")
_ASSIGNMENT_CUES = tuple(
    cue for cue in SECRET_CUES if cue not in _QUOTED_SECRET_CUES + SPOKEN_SECRET_CUES
)
_CUE_ENDS = ("is", "is", "is", "ist", "est", "es", "by")
# Cues used in negative examples, paired with the non-PII fillers that replace the entity.
_NEGATIVE_CUES = (
    (
        WEAK_CUES,
        (*("{plain}", "{Plain}", "{lower}") * 2, "{plain} {lower}", "{Plain} {other}"),
    ),
    (TITLE_CUES + ID_CUES, ("{plain}", "{status}")),
    (_ASSIGNMENT_CUES, ("{common}", "{status}")),
    (INTRODUCTION_CUES, ("{plain} {lower}", "{plain} {inflected}")),
    (
        SPOKEN_SECRET_CUES,
        ("{plain}", "{status}", "{plain} {inflected}", "{inflected}", "{inflected}"),
    ),
)

_NAME_SLOTS = ("given", "surname", "name", "part", "shouted", "whispered", "variant")
_SLOT_TO_KIND = dict.fromkeys(_NAME_SLOTS, "name") | {"secret": "secret", "id": "id"}
_ENDINGS = ("", "", "", ",", ".")
_ORDINARY_ENTITY_SHARE = 0.25
_UPPER_CASE_SHARE = 0.03
_LOWER_CASE_SHARE = 0.25
_CASELESS_NAME_SHARE = 0.2
# Arabic, Hebrew, Han and Hangul letters.
_CASELESS_SCRIPTS = (
    range(0x627, 0x63B),
    range(0x5D0, 0x5EB),
    range(0x4E00, 0x9FA6),
    range(0xAC00, 0xD7A4),
)
# Corpus words with five or more digits may be real secrets or ID numbers, so they must not be used as negatives.
_POSSIBLE_PII_PATTERN = re.compile(r"(?:\D*\d){5}")


def generate_examples(
    passages: Sequence[str],
    n_examples: int,
    seed: int = 0,
    ordinary_words: Collection[str] = COMMON_WORDS,
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` labeled texts by cycling through ``passages``, or from random text if there are none."""
    rng = Random(seed)
    vocabulary = sorted(ordinary_words)
    tokenized = [
        words for text in passages if (words := re.findall(r"\S+\s*", text + " "))
    ]
    examples = []
    for i in range(n_examples):
        words = (
            tokenized[i % len(tokenized)]
            if tokenized
            else [_random_syllables(rng) + " " for _ in range(40)]
        )
        passage = [word for word in words if not _POSSIBLE_PII_PATTERN.match(word)]
        if rng.random() < _UPPER_CASE_SHARE:
            passage = [word.upper() for word in passage]
        lowercase = rng.random() < _LOWER_CASE_SHARE
        slot_values = _generate_slot_values(rng, vocabulary)
        phrases = _generate_name_phrases(
            rng, slot_values, lowercase
        ) + _generate_code_phrases(rng, slot_values)
        examples.append(
            _annotate(
                passage,
                phrases + _generate_negative_phrases(rng),
                slot_values,
                rng,
                lowercase,
            )
        )
    return examples


def _generate_negative_phrases(rng: Random) -> list[str]:
    phrases = rng.choices(HARD_NEGATIVE_TEMPLATES, k=rng.randint(1, 5))
    # Repeat a non-PII word in the same forms as a name, and more often, so repetition alone does not predict a name.
    mentions = rng.choices(
        MENTION_TEMPLATES, k=rng.choice((0, 0, 2, 3, 5))
    ) * rng.choice((1, 1, 1, 4))
    negative_slots = {
        "part": "{other}",
        "shouted": "{loud}",
        "whispered": "{quiet}",
        "lower": "{lower}",
    }
    negative_slots["variant"] = rng.choice(("{other}s", "{other}-{word}"))
    phrases += [mention.format_map(negative_slots) for mention in mentions]
    for cues, fillers in _NEGATIVE_CUES:
        phrases.append(
            re.sub(r"\{\w+\}", rng.choice(fillers), rng.choice(cues))
            + rng.choice(_ENDINGS)
        )
    # The last word of a multi-word cue does not indicate PII on its own.
    return [
        *phrases,
        f"{rng.choice(_CUE_ENDS)} {rng.choice(('{lower}', '{lower} {quiet}', '{word}'))}",
    ]


def _generate_name_phrases(
    rng: Random, slot_values: dict[str, str], lowercase: bool
) -> list[str]:
    """Return templates for a name cue and further mentions, updating ``slot_values`` in place with their spellings."""
    if rng.random() >= 0.7:
        return ["{name}"] if slot_values["given"] in GIVEN_NAMES else []
    cue = rng.choice(STRONG_CUES if lowercase else NAME_CUES)
    mentions = rng.choices(MENTION_TEMPLATES, k=rng.choice((0, 0, 1, 1, 2, 3, 6)))
    if "{given}" not in cue and not lowercase and rng.random() < _ORDINARY_ENTITY_SHARE:
        # Use an ordinary word as the surname (e.g. "Dr. Brown"). Its lowercase form remains non-PII.
        slot_values["surname"] = slot_values["noun"].title()
        slot_values["name"] = "{given} {surname}".format_map(slot_values)
        mentions = [mention for mention in mentions if mention != "{whispered}"] + [
            "{noun}"
        ] * rng.randint(0, 2)
    cued_name = slot_values[re.findall(r"\{(\w+)\}", cue)[0]]
    part = slot_values["part"] = rng.choice([cued_name, *cued_name.split()])
    slot_values["shouted"], slot_values["whispered"] = part.upper(), part.lower()
    variants = (
        f"{part}s",
        part[:-2] + part[:-3:-1],
        f"{part}-{_random_syllables(rng).title()}",
    )
    has_variants = (
        part.istitle() and not lowercase and len(part.split()[-1]) in VARIANT_LENGTHS
    )
    slot_values["variant"] = rng.choice(variants) if has_variants else part
    return [cue + rng.choice(_ENDINGS), *mentions]


def _generate_code_phrases(rng: Random, slot_values: dict[str, str]) -> list[str]:
    phrases = []
    # Sample secrets more often: they have more cues, and each cue needs enough examples to be learned.
    for slot, cues, probability in (
        ("secret", SECRET_CUES, 0.8),
        ("id", ID_CUES, 0.35),
    ):
        if rng.random() < probability:
            cue = rng.choice(cues)
            n_repeats = rng.choice((0, 0, 1))
            allows_word = cue in _QUOTED_SECRET_CUES or (
                cue in _ASSIGNMENT_CUES and slot_values["noun"] not in COMMON_WORDS
            )
            if allows_word and rng.random() < _ORDINARY_ENTITY_SHARE:
                slot_values[slot], n_repeats = slot_values["noun"], 0
            phrases += [cue + rng.choice(_ENDINGS), *[f"{{{slot}}}"] * n_repeats]
    return phrases


def _annotate(
    passage: list[str],
    phrases: list[str],
    slot_values: dict[str, str],
    rng: Random,
    lowercase: bool,
) -> tuple[str, list[Span]]:
    chunks = [[(word, None)] for word in passage]
    for phrase in phrases:
        parts = re.split(r"\{(\w+)\}", phrase + " ")
        labeled_parts = [
            (slot_values[part], _SLOT_TO_KIND.get(part)) if i % 2 else (part, None)
            for i, part in enumerate(parts)
        ]
        chunks.insert(rng.randint(0, len(chunks)), labeled_parts)
    text, spans = "", []
    for part, kind in (part for chunk in chunks for part in chunk):
        part = part.lower() if lowercase else part
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(part)))
        text += part
    return text, spans


def _generate_slot_values(rng: Random, vocabulary: Sequence[str]) -> dict[str, str]:
    given_name = _random_name(rng, GIVEN_NAMES)
    surname = _random_name(rng, SURNAMES)
    if rng.random() < _CASELESS_NAME_SHARE:
        given_name, surname = _random_caseless_words(rng, 2)
    negative_word = rng.choice(
        (_random_syllables(rng), _random_syllables(rng), rng.choice(vocabulary))
    )
    ordinary_word = rng.choice(rng.choice((vocabulary, FUNCTION_WORDS, FORM_WORDS)))
    return {
        "given": given_name,
        "surname": surname,
        "name": f"{given_name} {surname}",
        "secret": rng.choice(
            (
                _random_code(rng),
                _random_syllables(rng) + rng.choice(("", "", "", "7", "42")),
            )
        ),
        "id": _random_serial(rng),
        "word": _random_syllables(rng).title(),
        "other": negative_word.title(),
        "loud": negative_word.upper(),
        "quiet": negative_word,
        "acronym": "".join(rng.choices(string.ascii_uppercase, k=rng.randint(2, 10))),
        "lower": _random_syllables(rng),
        "caseless": " ".join(_random_caseless_words(rng, rng.randint(1, 4))),
        "symbols": "".join(rng.choices("#$%&*+@|~ ", k=rng.randint(1, 4))),
        "number": str(rng.randrange(10 ** rng.randint(1, 5))),
        "code": _random_code(rng),
        "serial": _random_serial(rng),
        "plain": ordinary_word,
        "Plain": ordinary_word.title(),
        "noun": max(rng.choices(vocabulary, k=3), key=len),
        "common": rng.choice(FUNCTION_WORDS + FORM_WORDS),
        "status": rng.choice(STATUS_WORDS),
        "inflected": _random_syllables(rng)[: rng.randint(3, 7)]
        + rng.choice(WORD_ENDINGS),
    }


def _random_caseless_words(rng: Random, count: int) -> list[str]:
    script = rng.choice(_CASELESS_SCRIPTS)
    return [
        "".join(map(chr, rng.choices(script, k=rng.randint(2, 6))))
        for _ in range(count)
    ]


def _random_name(rng: Random, common_names: Sequence[str]) -> str:
    return (
        rng.choice(common_names)
        if rng.random() < 0.5
        else _random_syllables(rng)[rng.randint(0, 1) :].title()
    )


def _random_syllables(rng: Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 5))
    )


def _random_code(rng: Random) -> str:
    alphabet = rng.choice(
        ("0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits)
    )
    prefix = rng.choice(("", "", "", "key_", "key-"))
    body = rng.choices(alphabet, k=rng.choice((7, 10, 16, 31, 39)))
    return "".join([prefix, *body, rng.choice(string.digits)])


def _random_serial(rng: Random) -> str:
    template = rng.choice(
        (
            "###-##-####",
            "#########",
            "A########",
            "########A",
            "################",
            "AA" + "#" * 20,
        )
    )
    return "".join(
        rng.choice({"#": string.digits, "A": string.ascii_uppercase}.get(c, c))
        for c in template
    )
