import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cindergrid.llm import bpe
from cindergrid.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from cindergrid.llm.word_cache import read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, preserves_extra_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　'.0aé火😀",
    "  ",
    "'ll",
    "aaaa",
    "====",
    "<|endoftext|>",
    "<|",
    " the",
    "s,",
    "a\nb",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return bpe._build_encoder(read_tokenizer(BYTE_TOKENIZER))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=6,
    )
)
def test_token_ids_match_reference_tokenizer(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_edge_case_rows_round_trip(spark, library):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, "a" * 5001 + " x  <|endoftext|> y")]
    )
    result = bpe.decode(bpe.encode(docs, BYTE_TOKENIZER), BYTE_TOKENIZER)
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and preserves_extra_columns(result)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    assert bpe.decode(
        bpe.encode(docs.limit(0), BYTE_TOKENIZER), BYTE_TOKENIZER
    ).isEmpty()


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    tokens_df = spark.createDataFrame(
        [(truncated_ids,), ([64, None, -5, 99999, 50256],), (None,)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(tokens_df, BYTE_TOKENIZER).collect()] == [
        library.decode(truncated_ids),
        "a<|endoftext|>",
        "",
    ]


def test_invalid_bytes_are_encoded_as_the_replacement_character(spark, library):
    docs = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        bpe.encode(docs, BYTE_TOKENIZER).first().token_ids == library.encode("a�").ids
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents(spark, []), WORD_TOKENIZER)
