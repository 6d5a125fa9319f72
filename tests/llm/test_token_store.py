"""Tests that token files round-trip exactly, through both full scans and random access."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    get_tokenizer_path,
    unpack_token_ids,
)
from tillhouse.errors import TillhouseError
from tillhouse.llm.addressable_codes import CHUNK_WIDTHS, TokenFileReader, encode_file
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.tokenizing import Vocabulary


class CountingReader:
    def __init__(self, content: bytes):
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


def encode_single_document(ids: np.ndarray, widths=CHUNK_WIDTHS) -> bytes:
    return b"".join(encode_file(pa.array([5]), ids, np.array([0, len(ids)]), widths))


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8, 8, 8, 8), (1, 2, 1, 4, 8, 8, 8)])
def test_random_access_reads_bounded_number_of_bytes(widths):
    rng = np.random.default_rng(1)
    ids = rng.permutation(
        np.concatenate([np.arange(70_000), rng.zipf(1.3, 200_000) % 70_000])
    ).astype(np.uint32)
    source = CountingReader(encode_single_document(ids, widths))
    reader = TokenFileReader(source)
    assert np.array_equal(reader.tokens(0, len(ids)), ids) and np.array_equal(
        reader.tokens(511, 1003), ids[511:1514]
    )
    for position in [0, 511, 512, len(ids) - 1, *rng.integers(len(ids), size=200)]:
        source.bytes_read = 0
        assert reader.tokens(position).tolist() == [ids[position]]
        assert source.bytes_read <= 75 * len(widths)
    with pytest.raises(IndexError):
        reader.tokens(len(ids))


def test_rejects_corrupt_file():
    content = encode_single_document(np.arange(1000, dtype=np.uint32))
    for corrupt_content in (content[:-1], b"????" + content[4:]):
        with pytest.raises(TillhouseError):
            TokenFileReader(CountingReader(corrupt_content)).tokens(0, 1000)


def test_documents_round_trip_in_id_order_across_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), *(prose(seed) for seed in range(60))]
    rows = [(n * 37 % 101 - 50, text) for n, text in enumerate(texts)]
    rows += [(900, "twice"), (900, "twice"), (None, "last")]
    path = get_tokenizer_path("word_bpe_49k")
    store = TokenStore(spark, f"{tmp_path}/tokens [1]")
    store.write(
        documents(spark, rows),
        Vocabulary.load(spark, path, 1),
        text_bytes_per_file=2000,
    )

    tokenizer, token_stream, expected = Tokenizer.from_file(path), [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((len(token_stream), doc_id, len(ids), ids))
        token_stream += ids
    (tmp_path / "tokens [1]/tokens/of-a-lost-attempt.dac").write_bytes(b"TDAC")
    actual_rows = store.documents().collect()
    assert (
        sorted(
            (row.start, row.doc_id, row.n_tokens, unpack_token_ids(row.ids))
            for row in actual_rows
        )
        == expected
    )
    assert store.manifest().count() > 10

    valid_positions = [*range(0, len(token_stream), 97), len(token_stream) - 1]
    positions_df = table(
        spark,
        [(position,) for position in (*valid_positions, -1, len(token_stream), None)],
        "position long",
    )
    assert dict(store.tokens_at(positions_df).collect()) == {
        position: token_stream[position] for position in valid_positions
    }


def test_empty_store_reads_as_empty_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(spark, f"{tmp_path}/t")
    vocabulary = Vocabulary.load(spark, get_tokenizer_path("word_bpe_49k"), 1)
    store.write(documents(spark, []), vocabulary)
    assert store.documents().isEmpty()
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), vocabulary)
