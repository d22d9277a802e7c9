"""Test chunked BPE encoding against whole-text encoding by the tokenizers library."""

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellferry.llm import queries
from cellferry.llm.bpe import (
    chunk_bounds,
    decode_tokens,
    encode_shared_chunks,
    encode_texts,
)
from cellferry.llm.vocabulary import Vocabulary
from tests.helpers import read_rows, collect_rows
from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


@pytest.mark.parametrize(
    ("chunk_bytes", "max_shared_bytes"), [(20, 1 << 20), (64, 500)]
)
def test_chunked_encoding_matches_reference_and_round_trips(
    spark, tokenizer, chunk_bytes, max_shared_bytes
):
    fragments = [" ", " ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c"]
    fragments += ["'s", "'", "ll", "the", "à", "日本", "😀", "12", "!", ".", "&"]
    rng = random.Random(chunk_bytes)
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=400)) for _ in range(100)
    ]
    texts += [f"{generate_text(i, i)} {generate_text(0, 300)}" for i in range(5)]
    texts += [generate_text(7, 2000).replace(" ", ""), " " * 5000 + "x", "a" * 5000]
    rows = with_edge_case_rows(texts)
    vocabulary = queries.load_default_vocabulary(spark)
    docs_df = with_conflicting_columns(
        create_df(spark, rows), "token_ids", "decoded_text"
    )
    encoded_df = encode_texts(
        docs_df, vocabulary, chunk_bytes=chunk_bytes, max_shared_bytes=max_shared_bytes
    )
    actual = (
        decode_tokens(encoded_df, vocabulary)
        .select("doc_id", "text", "token_ids", "decoded_text")
        .toArrow()
    )
    assert Counter(actual["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual.to_pylist():
        assert row["token_ids"] == pack_token_ids(
            tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded_text"] == (row["text"] or "")


def test_chunk_boundaries_are_shift_resistant():
    def get_boundary_offsets_from_end(text):
        data = np.frombuffer(text.encode(), np.uint8)
        return set(len(data) - chunk_bounds(data, np.array([0, len(data)]), 64))

    baseline = get_boundary_offsets_from_end(generate_text(0, 1000))
    assert (
        len(baseline) > 30
        and len(
            baseline
            - get_boundary_offsets_from_end(
                generate_text(1, 13) + generate_text(0, 1000)
            )
        )
        <= 1
    )


def test_shared_chunks_are_deduplicated_and_within_size_limit(spark):
    texts_df = create_df(
        spark,
        [(f"{generate_text(i, 50)} {generate_text(0, 1000)}",) for i in range(1, 9)],
        "text string",
    )
    chunks = (
        encode_shared_chunks(texts_df, queries.load_default_vocabulary(spark), 64, 3000)
        .toArrow()["chunk"]
        .to_pylist()
    )
    assert len(chunks) == len(set(chunks)) and 2000 < sum(map(len, chunks)) <= 3000


def test_decoding_edge_case_ids_matches_reference(spark, tokenizer):
    id_lists = [[], [50256, 447], [447, 99_999, 247, 127], list(range(94, 256))]
    tokens_df = create_df(
        spark,
        [*((pack_token_ids(ids),) for ids in id_lists), (None,)],
        "token_ids binary",
    )
    decoded = [
        row.decoded_text
        for row in decode_tokens(
            tokens_df, queries.load_default_vocabulary(spark)
        ).collect()
    ]
    assert decoded == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]


def test_rejects_unsupported_tokenizer_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(spark, Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
    assert (
        encode_texts(
            create_df(spark, []), queries.load_default_vocabulary(spark)
        ).collect()
        == []
    )


def test_round_trip_query_hashes_token_ids_and_decoded_text(spark, data_dir, tokenizer):
    def build_expected_row(document):
        ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(output).hexdigest() for output in outputs),
        )

    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == Counter(
        map(build_expected_row, read_rows(data_dir, "documents"))
    )
