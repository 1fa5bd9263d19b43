from pathlib import Path

import numpy as np
import pytest

from shelftrace.llm.packing import (
    split_into_powers_of_two,
    pack_documents,
    write_buckets,
)
from shelftrace.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    unpack_token_ids,
)
from tests.support import assert_same_rows

TOKENIZER = "byte_bpe_50k.json"


def test_splits_lengths_into_powers_of_two():
    rows, lengths = split_into_powers_of_two(np.array([2600, 1, 4096, 2047]), 2048)
    assert lengths[rows < 3].tolist() == [2048, 512, 32, 8, 1, 2048, 2048]
    assert lengths[rows == 3].tolist() == [2**bit for bit in range(10, -1, -1)]


def test_each_token_is_stored_in_exactly_one_sequence(spark, target):
    rows = make_edge_case_rows()
    packed_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(TOKENIZER), 1, max_length=256
    )
    stored_rows = write_buckets(packed_df, target).collect()

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(TOKENIZER, [row[1] for row in rows], 1)
    ):
        start = 0
        while start < len(ids):
            length = min(256, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    assert_same_rows(
        [(*row[1:-1], unpack_token_ids(row.ids)) for row in stored_rows], expected
    )
    assert len({row.sequence_id for row in stored_rows}) == len(stored_rows)
    partition_dirs = {path.name for path in Path(target).glob("length=*")}
    assert partition_dirs == {f"length={row.length}" for row in stored_rows}


def test_empty_input_returns_no_sequences(spark, target):
    packed_df = pack_documents(documents(spark, []), get_tokenizer_path(TOKENIZER), 1)
    assert write_buckets(packed_df, target).collect() == []


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []), get_tokenizer_path(TOKENIZER), 1, max_length=1000
        )
