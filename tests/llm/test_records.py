"""Tests for token IDs and binary records against the tokenizers library and a reference parser."""

import struct
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models

from farelake.llm import tokenizing
from farelake.llm.checksums import crc32c
from farelake.llm.records import (
    fetch_records,
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from farelake.llm.tokenizing import TOKEN_DTYPE, DocumentEncoder, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = (
    *"aZé'.,!<|> \n\t\r1\xa0\u2003\u0301\x1c\x85Σ東İ×ж\u2029\u3000",
    *("  ", "'s", "'ll", " the", "<|endoftext|>", "<|startoftext|>"),
)


def plain_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def compute_masked_crc(message: bytes) -> bytes:
    checksum = plain_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def encode_texts(encoder: DocumentEncoder, texts) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(get_tokenizer_path("word_bpe_49k.json"), end_id=2)


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300_000),
        *(generate_text(rng, 80) for _ in range(60)),
    ]
    rows = list(zip(rng.sample(range(-100, 2**40), len(texts)), texts))
    return [*rows, rows[-1], (None, "no id")]


@pytest.fixture(scope="module")
def data_set(spark, encoder, corpus, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "set [1] 100%"
    write_token_records(documents(spark, corpus), str(path), encoder, shard_bytes=4000)
    return path


def test_crc32c_matches_bitwise_reference():
    messages = [
        Random(size).randbytes(size) for size in (0, 1, 3, 63, 64, 65, 128, 5000)
    ]
    assert crc32c(messages).tolist() == list(map(plain_crc32c, messages))
    assert crc32c([b"123456789"])[0] == 0xE3069283


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_KNOWN_WORD_BYTES", 2000)
    word_encoder = DocumentEncoder(get_tokenizer_path(name), end_id=7)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
    ).map("".join)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            text_strategy | st.sampled_from(EDGE_CASE_TEXTS), min_size=1, max_size=5
        )
    )
    def assert_encodings_match(texts):
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert encode_texts(word_encoder, texts) == expected

    assert_encodings_match()


def test_supports_multiword_tokens_and_ids_wider_than_16_bits(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, "?")).save(
        str(tmp_path / "phrases.json")
    )
    phrase_encoder = DocumentEncoder(str(tmp_path / "phrases.json"), end_id=1)
    write_token_records(
        documents(spark, [(1, "a b")]), str(tmp_path / "set"), phrase_encoder
    )
    record = read_token_records(spark, str(tmp_path / "set")).first()
    assert np.frombuffer(record.token_ids, TOKEN_DTYPE).tolist() == [70_000, 1]


def test_records_round_trip_with_offsets_in_doc_id_order(spark, corpus, data_set):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    sorted_rows = sorted(corpus, key=lambda row: (row[0] is None, row[0]))
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]
    expected = [
        (doc_id, len(doc_tokens), np.array(doc_tokens, TOKEN_DTYPE).tobytes(), start)
        for (doc_id, _), doc_tokens, start in zip(
            sorted_rows, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert_same_rows(read_token_records(spark, str(data_set)).collect(), expected)


def test_shard_framing_matches_index(spark, corpus, data_set):
    parsed_rows = []
    shards = sorted((data_set / "records").iterdir())
    for shard in shards:
        content, offset = shard.read_bytes(), 0
        while offset < len(content):
            (length,) = struct.unpack_from("<Q", content, offset)
            frame = content[offset : offset + length + 16]
            assert frame[8:12] == compute_masked_crc(frame[:8])
            assert length > 10_000 or frame[-4:] == compute_masked_crc(frame[12:-4])
            doc_id, has_id, token_width = struct.unpack_from("<q?B", frame, 12)
            index_fields = (
                shard.name,
                offset,
                len(frame),
                (length - 10) // token_width,
            )
            parsed_rows.append((doc_id if has_id else None, *index_fields))
            offset += len(frame)
    assert len(shards) > 3
    assert [row[0] for row in parsed_rows] == [
        *sorted(doc_id for doc_id, _ in corpus[:-1]),
        None,
    ]
    assert_same_rows(read_index(spark, str(data_set)).collect(), parsed_rows)


def test_shuffled_reads_are_complete_and_deterministic_per_seed(spark, data_set):
    rows, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, str(data_set), seed).collect() for seed in (1, 1, 2)
    )
    assert rows == same_seed_rows != other_seed_rows
    assert_same_rows(
        other_seed_rows,
        read_token_records(spark, str(data_set)).drop("start").collect(),
    )


@pytest.mark.parametrize("damage", ["length", "payload", "cut"])
def test_detects_corrupt_records(spark, encoder, tmp_path, damage):
    write_token_records(
        documents(spark, [(1, "a b c"), (2, "d e f")]), str(tmp_path), encoder
    )
    (shard,) = (tmp_path / "records").iterdir()
    # Deliberately corrupt the shard.
    content = bytearray(shard.read_bytes())
    if damage == "cut":
        del content[len(content) // 2 :]
    else:
        content[3 if damage == "length" else 24] ^= 1
    shard.write_bytes(content)
    fetched_df = fetch_records(read_index(spark, str(tmp_path)), str(tmp_path))
    for records_df in (read_token_records(spark, str(tmp_path)), fetched_df):
        with pytest.raises(PythonException, match="CorruptRecordError"):
            records_df.collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, encoder, tmp_path
):
    write_token_records(documents(spark, []), str(tmp_path), encoder)
    assert read_token_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, [(1, "a")]), str(tmp_path), encoder)
