import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from panelcast.llm import bit_packing, jobs, token_store, tokens
from panelcast.llm.tokens import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    prose,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, collect_rows

BYTE_TOKENIZER = "byte_bpe_50k"


def encode_with_reference(path: str, texts: list, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def encode_with_encoder(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode([(text or "").encode() for text in texts])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def generate_fuzz_texts(seed: int) -> list[str]:
    whitespace = "    \n\n\t\r\x1c\x85\xa0\u2003\u2028\u3000\u180e"
    fragments = [*whitespace, *"\u0301'.,7aBsΣİ漢😀à", "'ll", "<|endoftext|>"]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHE_BYTES", 50_000)
    encoder = Encoder(get_tokenizer_path(name), end_id=1)
    batches = [
        generate_fuzz_texts(1),
        [""],
        EDGE_CASE_TEXTS,
        generate_fuzz_texts(2),
        ["x" * 20_000],
    ]
    expected = encode_with_reference(get_tokenizer_path(name), sum(batches, []), 1)
    assert [
        ids for texts in batches for ids in encode_with_encoder(encoder, texts)
    ] == expected


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert encode_with_encoder(
        Encoder(str(path), 0), generate_fuzz_texts(3)
    ) == encode_with_reference(str(path), generate_fuzz_texts(3), 0)


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packing_round_trips_at_exact_bit_width(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150, np.uint32)
    bitstream = sum(value << bits * index for index, value in enumerate(ids.tolist()))
    packed = bit_packing.pack(ids, bits)
    assert packed == bitstream.to_bytes(192 * bits // 8, "little")
    assert bit_packing.unpack(packed, bits)[:150].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [
        bit_packing.required_bit_width(n) for n in (0, 1, 31_999, 65_535, 65_536)
    ] == [1, 1, 15, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        bit_packing.pack(np.uint32([8]), 3)


def test_edge_case_documents_round_trip_in_order_with_random_access(spark, tmp_path):
    rows = [(n * 7 % 50, prose(n, 20 * n)) for n in range(50)] + make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    encoder = Encoder(get_tokenizer_path(BYTE_TOKENIZER), end_id=70_000)
    manifest = token_store.write_tokens(
        create_documents_df(spark, rows), output_dir, encoder, 9000, 128
    )
    assert manifest["bits"] == 17 and len(manifest["files"]) > 3

    stored_rows = sorted(
        collect_rows(token_store.read_tokens(spark, output_dir)), key=lambda row: row[1]
    )
    ids = [np.frombuffer(row[3], "<u4").tolist() for row in stored_rows]
    expected = encode_with_reference(
        get_tokenizer_path(BYTE_TOKENIZER), [text for _, text in rows], 70_000
    )
    assert_same_rows(
        zip((row[0] for row in stored_rows), ids),
        zip((row[0] for row in rows), expected),
    )
    assert [row[0] for row in stored_rows] == sorted(
        n for n, _ in rows if n is not None
    ) + [None, None]
    assert [row[1] for row in stored_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    for start, stop in (
        (0, 1),
        (127, 129),
        (256, 256),
        (5000, 40_000),
        (100_000, 10**9),
    ):
        assert (
            token_store.read_span(output_dir, start, stop).tolist()
            == sum(ids, [])[start:stop]
        )

    content = bytearray(Path(output_dir, manifest["files"][0]["name"]).read_bytes())
    content[0] ^= 1
    corrupt_file = bit_packing.TokenFile(pa.BufferReader(content))
    assert corrupt_file.document(3).tolist() == ids[3]
    with pytest.raises(ValueError, match="damaged"):
        corrupt_file.document(0)
    with pytest.raises(ValueError, match="not a complete"):
        bit_packing.TokenFile(pa.BufferReader(content[:-1]))
    with pytest.raises(FileExistsError):
        token_store.write_tokens(create_documents_df(spark, rows), output_dir, encoder)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    encoder = Encoder(get_tokenizer_path(BYTE_TOKENIZER), 0)
    assert (
        token_store.write_tokens(
            create_documents_df(spark, []), str(tmp_path), encoder
        )["files"]
        == []
    )
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0


def test_token_files_job_matches_reference_tokenizer(spark, sample_tables):
    table = pq.read_table(sample_tables / "sf0.001/documents.parquet").sort_by("doc_id")
    ids = encode_with_reference(
        get_tokenizer_path(BYTE_TOKENIZER), table["text"].to_pylist(), 0
    )
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in ids)
    expected = zip(table["doc_id"].to_pylist(), offsets, map(len, ids), checksums)
    assert_same_rows(jobs.token_files(spark, str(sample_tables / "sf0.001")), expected)
