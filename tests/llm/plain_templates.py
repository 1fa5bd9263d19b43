"""Reference template matcher that parses word by word and compares every window at every offset."""

import re
from dataclasses import dataclass, field
from functools import cache

from shelftrace.llm.templates import (
    FUNCTION,
    LITERAL,
    NAME,
    NUMBER,
    QUANTIFIER,
    RATE,
    UNIT,
    word_roles,
)

NOUNS = (LITERAL, NAME, UNIT)
JOINING_SEPARATORS = {NUMBER: [*" .,:/-"], NAME: [*" -'"]}


@dataclass
class Token:
    kind: int
    gap: str
    words: list[str]
    units: list[str] = field(default_factory=list)

    def shape(self) -> int | str:
        return self.kind or self.words[0]

    def values(self) -> list[tuple]:
        normalized_words = [
            word[:3] if self.kind == UNIT else word for word in self.words
        ]
        return [
            (self.kind, *sorted(normalized_words)),
            (UNIT, *sorted(unit[:3] for unit in self.units)),
        ]


def tokenize_words(content: str) -> list[Token]:
    def classify_word(word: str) -> int:
        default_role = (
            NUMBER if word[0].isdigit() else NAME if word[0].isupper() else LITERAL
        )
        return word_roles().get(word.lower(), default_role)

    matches = re.findall(r"([\W_]*)([^\W_]+)", f"\n{content}")
    return [
        Token(classify_word(word), separator, [word.lower()])
        for separator, word in matches
    ]


@cache
def readings(content: str) -> tuple[list[Token], list[Token]]:
    remaining = tokenize_words(content) + [Token(FUNCTION, "\n", [""])] * 2
    tokens = []

    def next_matches(separators: str, kinds: tuple, offset: int = 0) -> bool:
        return (
            remaining[offset].gap in list(separators)
            and remaining[offset].kind in kinds
        )

    while len(remaining) > 2:
        token = remaining.pop(0)
        if token.kind == QUANTIFIER and next_matches(" ", NOUNS):
            remaining[0].kind = UNIT
        if token.kind == NUMBER:
            while next_matches(".,:/-", (NUMBER,)):
                token.words += remaining.pop(0).words
            has_unit = token.gap.endswith("$") or re.fullmatch(
                r"\d.*\D", token.words[-1]
            )
            if not has_unit and next_matches(" -", NOUNS):
                token.units += remaining.pop(0).words
            if token.units and next_matches("/", NOUNS):
                token.units += remaining.pop(0).words
            elif next_matches(" ", (RATE,)) and next_matches(" ", NOUNS, 1):
                token.units += remaining[1].words
                del remaining[:2]
        token.kind = LITERAL if token.kind >= FUNCTION else token.kind
        if (
            tokens
            and tokens[-1].kind == token.kind
            and token.gap in JOINING_SEPARATORS.get(token.kind, [])
        ):
            tokens[-1].words += token.words
            tokens[-1].units += token.units
        else:
            tokens.append(token)
    return [
        Token(LITERAL, word.gap, word.words) for word in tokenize_words(content)
    ], tokens


def get_windows(tokens: list[Token]) -> list[range]:
    literal_positions = [i for i, token in enumerate(tokens) if token.kind == LITERAL]
    if len(literal_positions) < 4:
        return [range(len(tokens))] if literal_positions else []
    full_span = range(literal_positions[0], literal_positions[-1] + 1)
    windows = []
    for start in full_span:
        spans = (range(start, end) for end in range(start + 13, full_span.stop + 1))
        windows += [
            span for span in spans if sum(i in span for i in literal_positions) >= 7
        ][:1]
    return windows or [full_span]


def is_consistent(pairs: list[tuple[Token, Token]]) -> bool:
    value_pairs = (
        pair
        for item_token, doc_token in pairs
        for pair in zip(item_token.values(), doc_token.values())
    )
    bindings = {
        (item_value, doc_value)
        for item_value, doc_value in value_pairs
        if item_value[1:] and doc_value[1:]
    }
    for kind, num_sides, tolerance in ((NAME, 2, 0), (NUMBER, 2, 1), (UNIT, 1, 0)):
        kind_bindings = [pair for pair in bindings if pair[0][0] == kind]
        distinct_count = min(
            len({pair[side] for pair in kind_bindings}) for side in range(num_sides)
        )
        if 5 * (distinct_count + tolerance) < 4 * len(kind_bindings):
            return False
    return True


def contains_item(content: str, question: str) -> bool:
    for doc_tokens, item_tokens in zip(readings(content), readings(question)):
        doc_shapes, item_shapes = (
            [token.shape() for token in tokens] for tokens in (doc_tokens, item_tokens)
        )
        windows, separators = get_windows(item_tokens), [
            token.gap for token in doc_tokens
        ] + ["\n"]
        is_phrase = sum(token.kind == LITERAL for token in item_tokens) < 4
        for offset in range(-len(item_tokens), len(doc_tokens)):
            spans = [
                span
                for span in windows
                if span.start + offset >= 0
                and doc_shapes[span.start + offset : span.stop + offset]
                == item_shapes[span.start : span.stop]
                and not (
                    is_phrase
                    and " "
                    in (separators[span.start + offset], separators[span.stop + offset])
                )
            ]
            pairs = [
                (item_tokens[i], doc_tokens[i + offset]) for span in spans for i in span
            ]
            for i in (
                span.start - 1 for span in spans if span.start and span.start + offset
            ):
                item_token = item_tokens[i]
                doc_token = doc_tokens[i + offset]
                if (
                    item_token.kind == doc_token.kind
                    and len(
                        item_token.words
                        + item_token.units
                        + doc_token.words
                        + doc_token.units
                    )
                    == 2
                ):
                    pairs.append((item_token, doc_token))
            if pairs and is_consistent(pairs):
                return True
    return False
