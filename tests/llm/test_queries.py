"""Test the queries and pipeline on the sample tables against pure Python reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelftrace.llm import __main__ as command_line
from shelftrace.llm import queries
from shelftrace.storage import materialize
from tests.llm.support import (
    documents,
    reference_token_ids,
    make_edge_case_rows,
    text,
    unpack_token_ids,
)
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_same_rows


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    data = pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()
    return sorted(zip(*(data[column] for column in columns)))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(small_data) -> dict[int, str]:
    return dict(table(small_data, "documents", "doc_id", "text"))


def test_page_texts_extracts_article_content(spark, small_data):
    expected = []
    for page_id, url, page in table(small_data, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        article = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, article, len(article)))
    assert_same_rows(queries.page_texts(spark, small_data), expected)


def test_packed_piece_checksums_match_reference_token_ids(spark, small_data, texts):
    ids_by_doc = dict(
        zip(texts, reference_token_ids(queries.PACKING_TOKENIZER, texts.values(), 1))
    )
    token_counts = Counter()
    for doc_id, start, length, crc, total, _, offset in sorted(
        queries.packed_pieces(spark, small_data).collect()
    ):
        assert (start, total, offset) == (
            token_counts[doc_id],
            len(ids_by_doc[doc_id]),
            0,
        )
        assert crc == checksum(ids_by_doc[doc_id][start : start + length])
        token_counts[doc_id] += length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_shards_contain_each_document_exactly_once(spark, small_data, texts):
    assignments = queries.shard_places(spark, small_data).collect()
    payloads = {doc_id: content.encode() for doc_id, content in texts.items()}
    expected = [
        (doc_id, len(payload) + 8, zlib.crc32(payload), "rows")
        for doc_id, payload in payloads.items()
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    expected_positions = [divmod(i, 24) for i in range(len(texts))]
    assert sorted((row.slot, row.shard) for row in assignments) == expected_positions


def test_repeated_bytes_match_brute_force(spark, small_data, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(
            list(texts.items()), 100
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_data), expected)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_data, texts
):
    benchmark_items = [item for (item,) in table(small_data, "benchmark", "text")]
    expected = [
        (doc_id, any(item in content for item in benchmark_items))
        for doc_id, content in texts.items()
    ]
    flags_df = queries.contamination_flags(spark, small_data)
    assert_same_rows(flags_df.select("doc_id", "contaminated"), expected)


def test_toxicity_is_predicted_for_held_out_documents(spark, medium_data):
    labels = dict(table(medium_data, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out_rows
    )
    assert confusion_matrix[0, 0] + confusion_matrix[1, 1] >= 0.96 * len(held_out_rows)
    assert confusion_matrix[1, 1] >= 0.6 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_stored_tokens_round_trip(spark, small_data, texts):
    ids = reference_token_ids(queries.STORE_TOKENIZER, texts.values(), 2)
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_same_rows(queries.stored_tokens(spark, small_data), expected)


def test_urls_without_a_matching_rule_are_classified_by_score(spark, medium_data):
    rows = queries.url_verdicts(spark, medium_data).collect()
    assert sorted((row.page_id,) for row in rows) == table(
        medium_data, "pages", "page_id"
    )
    assert all((row.score >= 0.5) == (row.verdict == "block") for row in rows)
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}


def test_whitened_embeddings_have_identity_covariance(spark, small_data):
    rows = queries.whitened_embeddings(spark, small_data).collect()
    vectors = np.array([row.whitened for row in rows])
    assert np.abs(vectors.T @ vectors / len(vectors) - np.eye(32)).max() < 1e-12


def test_repaired_conversations_alternate_roles_and_match_audit_hashes(
    spark, small_data
):
    turns = sorted(queries.repaired_turns(spark, small_data).collect())
    for audit in queries.conversation_audits(spark, small_data).collect():
        lines = [
            f"{row.role}:{row.text}" for row in turns if row.conv_id == audit.conv_id
        ]
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
        assert (
            hashlib.sha256("\n".join(lines).encode()).hexdigest()
            == audit.repaired_sha256
        )


def test_cli_writes_query_result(spark, small_data, texts, target, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(["document_fingerprints", small_data, target])
    assert spark.read.parquet(target).count() == len(texts)


def test_each_stage_removes_only_its_target_content(spark, medium_data):
    # Synthetic documents, one to trigger each stage.
    benchmark_item = table(medium_data, "benchmark", "text")[0][0]
    rows = [
        (1, text(1, 100)),
        (2, f"{text(2, 50)} stupid idiot moron loser"),
        (3, text(1, 99)),
    ]
    rows += [
        (4, f"{text(4, 80)}|{text(1, 60)}"),
        (5, f"{text(5, 50)} {benchmark_item}"),
    ]
    long_text = " ".join(map(str, range(10**5, 2 * 10**5)))
    docs = documents(
        spark, [*rows, *make_edge_case_rows(long_words=100), (50, long_text)]
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, medium_data))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(
            dict(docs.filter("doc_id < 10").select("doc_id", "text").collect())
        )
    assert [sorted(output) for output in stage_outputs] == [
        [1, 3, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
        [1, 4],
    ]
    assert stage_outputs[-1] == {1: text(1, 100), 4: f"{text(4, 80)}|"}
    assert docs.filter("doc_id = 50").first().text == long_text

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, medium_data).filter(
        "doc_id = 4"
    )
    ids = [
        token_id
        for row in packed_df.orderBy("start").collect()
        for token_id in unpack_token_ids(row.ids)
    ]
    assert [ids] == reference_token_ids(
        queries.PACKING_TOKENIZER, [stage_outputs[-1][4]], 1
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, small_data, target, monkeypatch
):
    started_stages = []

    def drop_multiples(factor, spark, docs, sf_dir):
        started_stages.append(factor)
        if started_stages == [2, 3]:
            raise InterruptedError
        return docs.filter(docs.doc_id % factor > 0)

    stages = [(f"without_{n}", partial(drop_multiples, n)) for n in (2, 3, 5)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, small_data, target)
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, small_data, target).filter("doc_id < 12")
        assert_same_rows(result_df.select("doc_id"), [(1,), (7,), (11,)])
    assert (
        started_stages == [2, 3, 3, 5]
        and len(list(Path(target).glob("without_*"))) == 1
    )


def test_pipeline_handles_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_table = pq.read_table(f"{small_data}/{name}.parquet").slice(0, 0)
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
