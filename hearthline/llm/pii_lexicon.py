"""Context-independent lexical features for the PII tagger: ordinary-word lists and spelling variant matching."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

# Function words of English, German, French and Spanish.
FUNCTION_WORDS = """a about after again all also an and any anyone are as at back be been before being both but by
    each either every everybody everyone for from has have he her here him his how i if in into is it its just me more
    much my never no none not now of off often on one only or other our out she so some someone still such than that
    the their them then there these they this those to too us very was we what when where which who will with yes you
    your alle das dem den der die ein eine nicht noch sehr sie und uns zu de des du et la le les nous pas tous trop
    très un une vous el los muy por que todos una y""".split()
# Words that address or describe a person without naming them.
FORM_WORDS = """admin administrator anonymous author care class client colleague colleagues customer customers details
    editor family folks form friend friends guys info information list madam manager member members name number office
    parents people person reader readers sales service sir staff student students support team unknown user users
    world""".split()
# Words that describe a password without revealing it.
STATUS_WORDS = """blank case-sensitive changed correct different empty encrypted expired false hashed hidden incorrect
    invalid long mandatory missing necessary needed null optional required reset secret secure set short stored string
    strong true valid weak wrong""".split()
COMMON_WORDS = frozenset([*FUNCTION_WORDS, *FORM_WORDS, *STATUS_WORDS])
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
# Suffixes of English participles, adjectives and adverbs.
WORD_ENDINGS = "ed ly al ing ble ive ory ary ent ant ous ful ess".split()

# A word counts as ordinary if it appears in lowercase in at least this fraction of the corpus passages.
_MIN_ORDINARY_WORD_SHARE = 0.004
_MIN_PASSAGES = 4
# Shorter words produce too many fuzzy matches, and longer ones are not names.
VARIANT_LENGTHS = range(5, 41)
# Require at least four letters, since shorter vocabulary tokens are mostly word prefixes.
_WHOLE_WORD = re.compile(rb" [A-Za-z][a-z]{3,}")
# A word is treated as a name if its lowercase rank is at least this many times its capitalized rank.
_NAME_RANK_FACTOR = 2


def extract_dictionary_words(tokens: Sequence[bytes]) -> frozenset[str]:
    """Extract words from the ``tokens`` of a byte-level BPE vocabulary, excluding those that are usually capitalized.

    BPE merges frequent spellings first, so token rank distinguishes words like "applicant" from names like "john".
    """
    ranks = {
        token[1:].decode(): rank
        for rank, token in enumerate(tokens)
        if _WHOLE_WORD.fullmatch(token)
    }
    words = (word for word in ranks if word.islower())
    return frozenset(
        word
        for word in words
        if ranks[word] < _NAME_RANK_FACTOR * ranks.get(word.title(), len(tokens))
    )


def find_ordinary_words(passages: Sequence[str]) -> frozenset[str]:
    """Return :data:`COMMON_WORDS` plus the lowercase words with a high document frequency in ``passages``."""
    doc_freqs = Counter(
        word for passage in passages for word in set(re.findall(r"\w+", passage))
    )
    min_doc_freq = max(_MIN_ORDINARY_WORD_SHARE * len(passages), _MIN_PASSAGES)
    return COMMON_WORDS | {
        word
        for word, n in doc_freqs.items()
        if n >= min_doc_freq and word.isalpha() and word.islower()
    }


def variant_keys(word: str) -> set[str]:
    """Return fuzzy match keys, shared by words that differ by a typo after the first letter or a hyphenated part."""
    parts = (part for part in word.lower().split("-") if len(part) in VARIANT_LENGTHS)
    return {part[:i] + part[i + 1 :] for part in parts for i in range(1, len(part) + 1)}
