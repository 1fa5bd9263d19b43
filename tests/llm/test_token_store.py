from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from shelftrace.llm import token_store
from shelftrace.llm.perfect_hash import PerfectHash
from shelftrace.llm.token_store import TokenStore, write_token_store
from shelftrace.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    text,
    unpack_token_ids,
)
from tests.support import assert_same_rows

TOKENIZER = "word_bpe_49k.json"


def write(spark, rows, store_dir, end_id=2):
    return write_token_store(
        documents(spark, rows), store_dir, get_tokenizer_path(TOKENIZER), end_id
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = (np.arange(count) - count // 2) * 2**40
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).numbers(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) < 4 * count + 1000


def test_token_ids_are_stored_in_order_and_retrieved_by_key(spread, tmp_path):
    store_dir = tmp_path / "a folder"
    keys = [-(2**63), *range(-20, 300, 3), 2**63 - 1]
    rows = [(key, text(key, key % 40)) for key in keys]
    ids = reference_token_ids(TOKENIZER, [row[1] for row in rows], 2)
    store = write(spread, rows[::-1], str(store_dir))

    assert len(store.manifest.shards) > 1
    payload = b"".join(
        (store_dir / name).read_bytes() for name in store.manifest.shards
    )
    assert np.frombuffer(payload, "<u2").tolist() == sum(ids, [])

    all_records = list(
        zip(keys, accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    actual = store.read(spread.range(-10, 2000, 2).toDF("doc_id")).collect()
    expected = [row for row in all_records if row[0] in range(-10, 2000, 2)]
    assert_same_rows(
        [(*row[:3], unpack_token_ids(row.ids)) for row in actual], expected
    )

    reopened = TokenStore.open(str(store_dir))
    assert [reopened.get(key).tolist() for key in keys] == ids
    assert all(reopened.get(key) is None for key in range(1000, 1300))
    with pytest.raises(FileExistsError):
        write(spread, rows, str(store_dir))


def test_writes_all_edge_case_rows_and_indexes_each_doc_id_once(spark, target):
    rows = make_edge_case_rows()
    ids = reference_token_ids(TOKENIZER, [row[1] for row in rows], 70_000)
    store = write(spark, rows, target, end_id=70_000)
    assert store.manifest.shard_starts[-1] == sum(map(len, ids))
    actual = store.read(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        {key for key, _ in rows} - {None}
    )
    written_records = [(key, token_ids) for (key, _), token_ids in zip(rows, ids)]
    assert all(
        (row.doc_id, unpack_token_ids(row.ids)) in written_records for row in actual
    )


def test_empty_store_returns_no_results(spark, target):
    store = write(spark, [], target)
    assert (
        store.get(1) is None
        and store.read(spark.range(3).toDF("doc_id")).collect() == []
    )


def test_store_excludes_files_from_failed_task_attempts(spark, target, monkeypatch):
    original_create = token_store._create

    def create_and_fail_once(store_dir, name):
        file = original_create(store_dir, name)
        if TaskContext.get() and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return file

    monkeypatch.setattr(token_store, "_create", create_and_fail_once)
    store = write(spark, [(1, "one"), (2, "two")], target)
    assert len(list(Path(target).glob("tokens-*"))) == 2 * len(store.manifest.shards)
    assert [store.get(key).tolist() for key in (1, 2)] == reference_token_ids(
        TOKENIZER, ["one", "two"], 2
    )
