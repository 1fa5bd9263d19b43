"""Synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from shelftrace.llm.tokens import get_tokenizer_path
from tests.support import make_df

# Force small tables to shuffle across multiple partitions, as large tables would.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """key row start end part rank target shard slot score spans new first kept fingerprints
    n_removed""".split()


def prose(seed: int, count: int) -> list[str]:
    """Generate a sequence of random words that is distinct for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuéß"
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(prose(seed, count))


def mutate_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            prose(-seed, num_edits),
        )
    )
    return [
        f"{replacements[i]}x" if i in replacements else word
        for i, word in enumerate(words)
    ]


def documents(spark, rows):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows plus conflicting columns."""
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs_df.selectExpr(
        "*",
        *(f"nullif('{name}', 'end') AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
    )


def make_edge_case_rows(first_id: int = 9000, long_words: int = 30_000) -> list[tuple]:
    """Return null and empty texts, a null id, a duplicate row, a duplicate id and a long text."""
    ids = iter(range(first_id, first_id + 9))
    duplicate_row = (next(ids), text(901, 60))
    shared_id = next(ids)
    return [
        *[
            duplicate_row,
            duplicate_row,
            (shared_id, text(902, 60)),
            (shared_id, text(903, 60)),
        ],
        *[(next(ids), value) for value in (None, "", " \n ", "?!", "一二三 😀")],
        (None, text(904, 60)),
        (next(ids), text(905, long_words)),
    ]


def word_shingles(content: str, width: int = 5) -> list[tuple]:
    words = re.findall(r"[^\W_]+", content.lower())
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def label_connected_components(items: list, has_edge) -> list[int]:
    """Label each item with the lowest index in its connected component."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return labels


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(content or "", add_special_tokens=False).ids + [eos_id]
        for content in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
