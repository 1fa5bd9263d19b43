"""Convert texts to templates, replacing each number, name and unit with a typed *slot*.

"Tom walks 3 miles" and "Ana Li walks 12.5 km" have the same template. A *name* is a run of
capitalised words, and a *number* is a run of digits or number words. Both end at punctuation or a
line break, except for a single internal separator, as in "1,250.50" or "Anne-Marie".

A *unit* is detected by position, regardless of language: it is the word right after a number,
including any "per hour" or "/h", or the word after "how many". A number and its unit share a slot,
so "$15", "15kg", "15 euros" and "15 km per hour" are interchangeable. Function words are never
treated as names or units.
"""

from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

from shelftrace.llm.arrays import mix64
from shelftrace.llm.words import DIGIT, UPPER, Words, split_words

LITERAL, NUMBER, NAME, UNIT, PRONOUN, FUNCTION, RATE, QUANTIFIER = range(8)

# The lowest bits of a value hold its type tag.
TYPE_MASK = 3

# English, German, French and Spanish words by their role in a template.
_WORD_LISTS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen third fourth fifth sixth seventh eighth ninth
        tenth
        zéro deux trois quatre cinq sept huit neuf dix onze douze treize quatorze quinze seize
        vingt vingts trente quarante cinquante soixante mille
        cero diez doce trece catorce quince dieciséis veinte veintidós veintitrés veintiséis
        treinta cuarenta cincuenta sesenta setenta ochenta noventa cien mil""",
    # These words and their plurals are units regardless of position.
    UNIT: """second minute hour day week month year inch inches foot feet yard mile acre ounce pound
        ton cup pint quart gallon cent dollar euro yen rupee degree percent""",
    # Pronouns can change when a name is substituted.
    PRONOUN: "he she him her his hers himself herself er sie ihm ihn ihr il elle él ella",
    FUNCTION: """a an the this that these those there it its i we you they if when while after
        before since because how what which who where why is are was were has have do does did can
        could will would in on at for from to of by with and or but so then now each every all some
        find given let suppose calculate compute
        der die das den dem ein eine und oder wenn wie wer ist sind hat für von mit zu im dann
        le la les un une des du de et ou si quel quelle est sont pour avec dans à
        el los las una del y qué cuál es son para con en""",
    RATE: "per pro par por",
    QUANTIFIER: "many much viele viel cuántos cuántas",
}

# Components of German and Spanish compound numbers and of metric units.
_ONES = "ein zwei drei vier fünf sechs sieben acht neun".split()
_TEENS = "zehn elf zwölf dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn".split()
_GERMAN_TENS = "zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig".split()
_SPANISH_ONES = "uno dos tres cuatro cinco seis siete ocho nueve".split()
_METRIC_PREFIXES = ["", *"milli centi kilo mega giga".split()]
_METRIC_UNITS = "meter metre gram liter litre watt volt joule byte".split()

# Units are compared on a prefix of this length so that singular and plural forms match.
_MAX_UNIT_LETTERS = 3

_SPACES = " \u00a0\u202f"
_WITHIN_NUMBERS = ".,:/-"
_WITHIN_NAMES = "-'’"


class Tokens(NamedTuple):
    """A batch of texts tokenized for matching. The tokens of text ``i`` start at ``offsets[i]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    is_literal: np.ndarray
    is_apart: np.ndarray
    """Whether the token is preceded by anything other than a single space."""
    fillings: np.ndarray
    """One row per slot, holding its value and, for numbers, its unit; 0 if absent."""
    is_one_word: np.ndarray
    """Whether each slot contains exactly one word."""


def _build_compound_numbers() -> list[str]:
    german_small = [
        "eins",
        *_ONES[1:],
        *_TEENS,
        *_GERMAN_TENS,
        *map("und".join, product(_ONES, _GERMAN_TENS)),
    ]
    german_large = product(["", *_ONES], ["hundert", "tausend"], ["", *german_small])
    spanish = product(["", "dieci", "veinti"], _SPANISH_ONES)
    return [*german_small, *map("".join, [*german_large, *spanish])]


@cache
def word_roles() -> dict[str, int]:
    roles = {
        word: role for role, words in _WORD_LISTS.items() for word in words.split()
    }
    units = [
        *map("".join, product(_METRIC_PREFIXES, _METRIC_UNITS)),
        *_WORD_LISTS[UNIT].split(),
    ]
    roles |= {unit + suffix: UNIT for unit in units for suffix in ("", "s")}
    return roles | dict.fromkeys(_build_compound_numbers(), NUMBER)


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted word hashes, their roles, and a prefilter on the top 16 hash bits."""
    hashes = split_words(list(word_roles())).hashes
    order = np.argsort(hashes)
    prefilter = np.zeros(2**16, bool)
    prefilter[hashes >> np.uint64(48)] = True
    return (
        hashes[order],
        np.array(list(word_roles().values()), np.uint8)[order],
        prefilter,
    )


def _lookup_roles(words: Words) -> np.ndarray:
    hashes, lexicon_roles, prefilter = _build_lexicon()
    roles = np.full(len(words.hashes), LITERAL, np.uint8)
    roles[words.initials == DIGIT], roles[words.initials == UPPER] = NUMBER, NAME
    candidates = np.flatnonzero(
        prefilter[(words.hashes >> np.uint64(48)).view(np.int64)]
    )
    entries = np.searchsorted(hashes[:-1], words.hashes[candidates])
    found = hashes[entries] == words.hashes[candidates]
    roles[candidates[found]] = lexicon_roles[entries[found]]
    return roles


def _is_any_char(codes: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([codes == ord(character) for character in characters])


def _get_separators(words: Words) -> np.ndarray:
    """Return the separator before each word, or 0 if it is not exactly one character."""
    has_single_separator = np.zeros(len(words.places), bool)
    has_single_separator[1:] = np.diff(words.places) == words.lengths[:-1] + 1
    return words.codes[words.places - 1] * has_single_separator


def _find_unit_words(
    words: Words, roles: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return indices of units after numbers, their rate words ("per"), and units after quantifiers."""
    roles, separators = np.append(roles, FUNCTION), np.append(separators, 0)

    def match_next(indices: np.ndarray, chars: str, *allowed_roles: int) -> np.ndarray:
        return (
            indices[
                _is_any_char(separators[indices + 1], chars)
                & np.isin(roles[indices + 1], allowed_roles)
            ]
            + 1
        )

    numbers = np.flatnonzero(roles == NUMBER)
    noun_roles = (LITERAL, NAME, UNIT)
    # Numbers like "15kg" and "$15.50" already include a unit.
    last_chars = words.codes[words.places[numbers] + words.lengths[numbers] - 1]
    has_unit_suffix = (words.initials[numbers] == DIGIT) & (last_chars >= ord("A"))
    is_start = ~_is_any_char(separators[numbers], _WITHIN_NUMBERS) | (
        roles[numbers - 1] != NUMBER
    )
    starts = numbers[is_start][np.cumsum(is_start) - 1]
    has_currency = _is_any_char(words.codes[words.places[starts] - 1], "$£€¥₹")
    units = match_next(
        numbers[~has_unit_suffix & ~has_currency], f"{_SPACES}-", *noun_roles
    )
    rates = match_next(np.append(numbers, units), _SPACES, RATE)
    denominators = match_next(rates, _SPACES, *noun_roles)
    number_units = np.concatenate(
        [units, denominators, match_next(units, "/", *noun_roles)]
    )
    return (
        number_units,
        denominators - 1,
        match_next(np.flatnonzero(roles == QUANTIFIER), _SPACES, *noun_roles),
    )


def _hash_units(words: Words, units: np.ndarray) -> np.ndarray:
    char_offsets = np.minimum(
        np.arange(_MAX_UNIT_LETTERS), words.lengths[units, None] - 1
    )
    lowercased = words.codes[words.places[units, None] + char_offsets] | 0x20
    return mix64(lowercased * _MAX_UNIT_LETTERS + char_offsets).sum(axis=1)


def _tag_with_type(values: np.ndarray, roles: np.ndarray | int) -> np.ndarray:
    tagged = values & ~np.uint64(TYPE_MASK) | np.uint64(roles)
    return tagged * ((values != 0) & (roles <= TYPE_MASK))


def to_literal_tokens(words: Words) -> Tokens:
    is_apart = ~_is_any_char(_get_separators(words), _SPACES)
    empty_slots = np.zeros((0, 2), np.uint64), np.zeros(0, bool)
    return Tokens(
        words.offsets, words.hashes, np.ones_like(is_apart), is_apart, *empty_slots
    )


def to_template_tokens(words: Words) -> Tokens:
    roles = _lookup_roles(words)
    separators = _get_separators(words)
    number_units, rates, quantifier_units = _find_unit_words(words, roles, separators)
    roles[quantifier_units] = UNIT
    roles[number_units] = roles[rates] = NUMBER
    roles[roles >= FUNCTION] = LITERAL

    values, units = words.hashes.copy(), np.zeros_like(words.hashes)
    standalone_units = np.flatnonzero(roles == UNIT)
    values[standalone_units], units[number_units] = _hash_units(
        words, standalone_units
    ), _hash_units(words, number_units)
    values[number_units] = values[rates] = 0

    is_apart = ~_is_any_char(separators, _SPACES)
    is_start = np.ones(len(roles), bool)
    repeats = np.flatnonzero((roles == np.roll(roles, 1)) & (roles != LITERAL))
    for role, joiners in ((NUMBER, _WITHIN_NUMBERS), (NAME, _WITHIN_NAMES)):
        is_start[
            repeats[
                (roles[repeats] == role)
                & _is_any_char(separators[repeats], _SPACES + joiners)
            ]
        ] = False
    token_starts = np.flatnonzero(is_start)
    slot_words = np.flatnonzero(roles)
    hashes = words.hashes[token_starts]
    is_literal = roles[token_starts] == LITERAL

    slot_starts = np.flatnonzero(is_start[slot_words])
    values, units = (
        np.add.reduceat(column[slot_words], slot_starts) for column in (values, units)
    )
    hashes[~is_literal] = mix64(roles[slot_words[slot_starts]])
    slot_values = np.stack(
        [
            _tag_with_type(values, roles[slot_words[slot_starts]]),
            _tag_with_type(units, UNIT),
        ],
        axis=1,
    )
    offsets = np.searchsorted(token_starts, words.offsets)
    slot_sizes = np.diff(slot_starts, append=len(slot_words))
    return Tokens(
        offsets,
        hashes,
        is_literal,
        is_apart[token_starts],
        slot_values,
        slot_sizes == 1,
    )
