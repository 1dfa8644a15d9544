"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, unhex

from offblock.llm.bpe.tokenizer import Codec
from offblock.llm.bpe.vocabulary import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85  　﻿\x00",
    *"'''stmdSé1²Ⅷ!-=.中😀́",
    *(
        "  ",
        "re",
        "ve",
        "ll",
        "'s",
        "'ll",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return Codec(tokenizer_file.read_bytes())


def assert_encoding_matches(reference, codec, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == texts


def test_encodes_mixed_whitespace_contractions_and_special_tokens(
    library_tokenizer, codec
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    assert_encoding_matches(library_tokenizer, codec, texts)


def test_encodes_characters_across_unicode_range(library_tokenizer, codec):
    code_points = [*range(0, 0xD800, 3), *range(0xE000, 0x110000, 61)]
    assert_encoding_matches(
        library_tokenizer,
        codec,
        [f"a{chr(code_point)}'s 1" for code_point in code_points],
    )


def test_encodes_long_words_and_repeated_characters(library_tokenizer, codec):
    rng = random.Random(1)
    words = [
        library_tokenizer.decode([rng.randrange(50_000)]).strip() for _ in range(20_000)
    ]
    runs = [character * length for character in "a-=. \n0" for length in range(1, 140)]
    assert_encoding_matches(
        library_tokenizer, codec, [*runs, "".join(filter(str.isalpha, words))]
    )


def test_encodes_batch_of_empty_strings(library_tokenizer, codec):
    assert_encoding_matches(library_tokenizer, codec, ["", ""])


def test_decoding_random_ids_matches_library(library_tokenizer, codec):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(6)]
        for _ in range(3000)
    ]
    expected = library_tokenizer.decode_batch(sequences, skip_special_tokens=False)
    assert (
        codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_edge_case_rows_round_trip(spark, tokenizer, library_tokenizer):
    token_ids = tokenizer.encode(col("text"))
    columns = (
        "text",
        token_ids,
        tokenizer.decode(token_ids),
        tokenizer.round_trip(col("text")),
    )
    rows = documents(spark, EDGE_CASE_ROWS).select(*columns).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, encoded, decoded, round_trip in rows:
        assert (
            encoded
            == library_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert decoded == (text or "")
        assert round_trip == (encoded, decoded)


def test_handles_null_ids_and_invalid_utf8(spark, tokenizer):
    invalid_utf8 = unhex(lit("61FF")).cast("string")
    result_df = spark.range(1).select(
        tokenizer.decode(lit(None)),
        tokenizer.decode(expr("array(64, NULL, -1, 65)")),
        tokenizer.round_trip(invalid_utf8)["decoded"],
    )
    assert tuple(result_df.first()) == ("", "ab", "a�")


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert documents(spark, []).select(tokenizer.encode(col("text"))).collect() == []


def test_rejects_unsupported_tokenizer_config(tokenizer_file):
    config = json.loads(tokenizer_file.read_bytes()) | {"normalizer": {"type": "NFC"}}
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.dumps(config).encode())
