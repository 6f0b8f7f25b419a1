import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from regtrail import JobError
from regtrail.llm import queries
from regtrail.llm.block_codec import IDS_PER_BLOCK, decode_blocks, encode_blocks
from regtrail.llm.token_files import (
    TokenFile,
    read_token_files,
    write_file,
    write_token_files,
)
from regtrail.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import to_multiset, read_table_rows


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE


def reference_token_ids(
    tokenizer_file: Path, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        e.ids
        for e in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("percentile", [0.01, 0.5, 0.95, 1.0])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(1 << width, size=IDS_PER_BLOCK * 2) for width in range(33)]
    )
    ids[rng.integers(len(ids), size=200)] = rng.integers(1 << 32, size=200)
    for length in (0, 1, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, len(ids)):
        data, sizes = encode_blocks(ids[:length], percentile)
        assert np.array_equal(
            decode_blocks(data, sizes.cumsum() - sizes)[:length], ids[:length]
        )


def test_outlier_is_patched_without_increasing_block_bit_width():
    ids = 50_000 + np.arange(IDS_PER_BLOCK) % 8
    ids[9] = 50_000 + (300 << 3) + 1
    data = encode_blocks(ids)[0].tobytes()
    assert data[:7] == (50_000).to_bytes(4, "little") + bytes([3, 1, 2])
    assert (
        data[7:-3]
        == sum(value << 3 * value for value in range(8)).to_bytes(3, "little") * 32
    )
    assert data[-3:] == bytes([9]) + (300).to_bytes(2, "little")


def test_document_lookup_reads_only_required_blocks():
    ids = np.random.default_rng(1).integers(50_000, size=5000)
    sink = pa.BufferOutputStream()
    chunks = [
        ([1, 2], ids[:3000], np.array([2900, 3000])),
        ([3], ids[3000:], np.array([2000])),
    ]
    write_file(sink, chunks, 10**6, 0.95)
    content = bytearray(sink.getvalue())
    # Zero out the leading blocks, which the lookup should not need.
    content[:2000] = bytes(2000)
    assert (
        TokenFile(pa.BufferReader(content)).document(1).tolist()
        == ids[2900:3000].tolist()
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(tokenizer_file, name):
    rng = random.Random(0)
    file = tokenizer_file.with_name(name)
    fragments = [
        *"   \n\n\t\r.,.,'!aZ09é×ñ語😀\x1c\x85\xa0 　",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    encoder = TextEncoder(file.read_text())
    for batch in (texts[:2000], texts[2000:], [""]):
        ids, end_offsets = encoder.encode([text.encode() for text in batch])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == reference_token_ids(file, batch)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer_file, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = f"{tmp_path}/a corpus"
    assert (
        write_token_files(
            make_edge_case_documents(spark), output_dir, tokenizer_file, end_id=50256
        ).count()
        > 3
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    assert to_multiset(
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ) == to_multiset(
        (doc_id, [*token_ids, 50256])
        for doc_id, token_ids in zip(
            doc_ids, reference_token_ids(tokenizer_file, texts)
        )
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i in doc_ids if i is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_files_roll_over_and_truncation_is_detected(spark, tmp_path, tokenizer_file):
    docs = documents(spark, [make_random_text(random.Random(0), 2000, 20)] * 700)
    manifest = write_token_files(docs, str(tmp_path), tokenizer_file, file_tokens=1000)
    assert manifest.filter("sequence > 0").count() > 0
    tokens_df = read_token_files(spark, str(tmp_path))
    assert tokens_df.filter("start = doc_id * n_tokens").count() == 700
    with pytest.raises(JobError):
        write_token_files(docs, str(tmp_path), tokenizer_file)
    file = min(tmp_path.rglob("*.pfor"))
    file.write_bytes(file.read_bytes()[:-5])
    with pytest.raises(PythonException, match="not a whole token file"):
        tokens_df.count()


def test_empty_input(spark, tmp_path, tokenizer_file):
    assert write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_token_ids_query_matches_reference_tokenizer(
    spark, data_dir, tokenizer_file
):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        )
    )
    tokens = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in reference_token_ids(tokenizer_file, texts)
    ]
    start_offsets = accumulate(map(len, tokens), initial=0)
    expected = zip(doc_ids, start_offsets, map(len, tokens), map(zlib.crc32, tokens))
    assert to_multiset(queries.stored_token_ids(spark, data_dir)) == to_multiset(
        expected
    )
