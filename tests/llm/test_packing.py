import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cindergrid.llm import packing
from cindergrid.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    karmarkar_karp_partition,
    pack_bins,
    pack_chunks,
)
from cindergrid.llm.queries import WORD_TOKENIZER
from cindergrid.llm.word_cache import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\x85\xa0́'.0AΣİ火😀",
    "'S",
    "<|endoftext|>",
    "<|startoftext|>",
    " the",
    "s,",
    "a\nb",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return packing._build_encoder(read_tokenizer(WORD_TOKENIZER))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=6,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_karmarkar_karp_returns_known_partitions():
    # Greedy partitioning of these sizes gives sums of 13 and 17.
    assert [total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)] == [
        14,
        16,
    ]
    assert [total for total, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 3)] == [
        8,
        11,
        11,
    ]


def test_bin_count_increases_until_all_items_fit():
    assert len(pack_bins([6, 6, 6], 10)) == 3


@given(st.lists(st.integers(1, 50), max_size=60))
def test_bins_contain_every_item_once_within_capacity(sizes):
    bins = pack_bins(sizes, 50)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in bin_items) <= 50 for bin_items in bins)


def test_sequences_contain_every_token_once(spark, library, as_if_large):
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(200)]
        + EDGE_CASE_ROWS
        + [(7, "a repeated row")] * 300
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents(spark, rows), WORD_TOKENIZER, 1, 128),
        128,
        group_pieces=100,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 128, -1).collect()
    }
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "").ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 128])
            for start in range(0, len(ids), 128)
        )
    actual = Counter()
    for chunk in packed_df.collect():
        ids = sequences[chunk.sequence_id].token_ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        actual[(chunk.doc_id, chunk.start, chunk.doc_tokens, *ids)] += 1
    assert actual == expected
    assert all(
        row.token_ids[row.n_tokens :] == [-1] * (128 - row.n_tokens)
        for row in sequences.values()
    )
    assert sum(row.n_tokens for row in sequences.values()) > 0.97 * 128 * len(sequences)


def test_packing_does_not_depend_on_partitioning(spark):
    chunks = spark.range(300).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id * 7 % 90 AS length", "0L AS ids_crc32"
    )
    assert collect_sorted_rows(
        pack_chunks(chunks.repartition(5), 100, 50)
    ) == collect_sorted_rows(pack_chunks(chunks.coalesce(1), 100, 50))
    with pytest.raises(ValueError, match="longer"):
        pack_chunks(chunks, 50)
