"""Tests for the built-in queries and corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm import queries
from farelake.llm.tokenizing import TOKEN_DTYPE, get_tokenizer_path
from farelake.registry import equivalent_sql
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_substrings import run_reference_removal


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    columns = pq.read_table(sample / "documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def token_ids(texts: dict, tokenizer_name: str, end_id: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {
        doc_id: np.array([*encoding.ids, end_id], TOKEN_DTYPE)
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.embedding_groups,
        queries.near_duplicate_documents,
    ],
)
def test_query_matches_equivalent_sql(spark, sample, query):
    assert_matches_sql(
        query(spark, str(sample)), sample, equivalent_sql(query.__name__)
    )


def test_token_records(spark, sample, texts):
    tokens = token_ids(texts, "word_bpe_49k.json", 2)
    offsets = accumulate(map(len, tokens.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens[doc_id]), zlib.crc32(tokens[doc_id]))
        for doc_id, start in zip(tokens, offsets)
    ]
    assert_same_rows(queries.token_records(spark, str(sample)).collect(), expected)


def test_packed_pieces(spark, sample, texts):
    tokens = token_ids(texts, "byte_bpe_50k.json", 0)
    sequence_lengths = Counter()
    chunks_df = queries.packed_pieces(spark, str(sample))
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        _,
    ) in chunks_df.collect():
        assert checksum == zlib.crc32(tokens[doc_id][start:][:length])
        assert doc_tokens == len(tokens[doc_id])
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) == 1024
    assert (
        sequence_lengths.total()
        == sum(map(len, tokens.values()))
        > 0.97 * 1024 * len(sequence_lengths)
    )


def test_source_mix_plan_has_no_python_udfs(spark, sample, texts):
    mix_df = queries.source_mix(spark, str(sample))
    total_size, sampled_size, row_count = mix_df.selectExpr(
        "sum(size)", "sum(taken)", "count(*)"
    ).first()
    assert (sampled_size, row_count) == (
        pytest.approx(1.5 * total_size, abs=10),
        len(texts),
    )
    assert not any(
        node in get_physical_plan(mix_df) for node in ("Python", "Arrow", "NestedLoop")
    )


def test_repeated_passages(spark, sample, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in run_reference_removal(
            texts.items(), 100
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, str(sample)).collect(), expected)


def test_licence_scan(spark, sample, texts):
    detected_df = queries.licence_scan(spark, str(sample)).where(
        "category NOT IN ('none', 'unknown')"
    )
    expected_ids = [
        doc_id
        for doc_id, text in texts.items()
        if "License" in text or "rights reserved" in text
    ]
    assert sorted(row.doc_id for row in detected_df.collect()) == expected_ids


def test_personal_data(spark, sample, texts):
    for row in queries.personal_data(spark, str(sample)).collect():
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        pii_counts = Counter(s[0] for s in spans)
        assert row[1:5] == (
            pii_counts["email"],
            pii_counts["ip"],
            pii_counts["card"],
            pii_counts["phone"],
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)


def test_quality_scores_agree_with_held_out_labels(spark, data_root):
    scores_df = queries.quality_scores(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    labels_df = spark.read.parquet(str(data_root / "sf0.01" / "labels.parquet"))
    rows = scores_df.join(labels_df, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.93


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The spam texts and email address are synthetic test data.
    rng = Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(60)]
    spam_texts = [f"BUY{n}!! " * rng.randrange(20, 90) for n in range(30)]
    texts = [
        *clean_texts,
        *spam_texts,
        f"{clean_texts[0]} more",
        f"{generate_text(rng, 150)} jo@example.org",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "ab"[doc_id % 2] if text else None, 0)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[5], (None, clean_texts[6], None, 0)]
    docs_df = documents(spark, rows, ", source string, n_chars long")
    labels_df = spark.range(90).selectExpr("id AS doc_id", "int(id < 60) AS quality")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results, expected_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert (
        {*range(60), 90, 91}
        <= set(id_counts["quality"]) - set(range(60, 90))
        == set(id_counts["quality"])
    )
    assert id_counts["quality"] - id_counts["near_duplicates"] == Counter([5, 90])
    assert id_counts["personal_data"] == id_counts["near_duplicates"]
    assert [row.text[-8:] for row in results["personal_data"] if row.doc_id == 91] == [
        " <EMAIL>"
    ]
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert (
        Counter(chunk.doc_id for chunk in results["packing"] if not chunk.start)
        == id_counts["mixing"]
    )


def test_pipeline_handles_empty_tables(spark, sample, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(sample / table).slice(0, 0), tmp_path / table)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
