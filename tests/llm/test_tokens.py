"""Tests for encoding, decoding and token counting, using the tokenizers library as the reference."""

import os
import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlab.llm import bpe
from cohortlab.llm.token_counts import apply_edits, add_token_counts
from cohortlab.llm.tokenizer import DEFAULT_TOKENIZER_FILE, ByteTokenizer
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0\u2003\u3000'!=.a1é語😀",
    *(
        "  ",
        "'s",
        "'re",
        "ll",
        "the",
        "ing",
        "2024",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "a" * 70,
        " " * 70,
    ),
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=250).map("".join)
EDITS_SCHEMA = "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>"


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer(spark) -> ByteTokenizer:
    return ByteTokenizer(spark)


def reference_token_ids(reference: Tokenizer, text: str | None) -> list[int]:
    return reference.encode(text or "", add_special_tokens=False).ids


def random_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=num_fragments))


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=4))
def test_batch_encoding_matches_reference(library, tokenizer, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_unicode_pretokenization_matches_reference(library, tokenizer):
    texts = [
        f"a{x}1{x}!{x} {x}'s {x}  a{x}\n\na"
        for x in map(chr, [*range(0x600), *range(0x2000, 0x2070)])
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, text) for text in texts
    ]


def test_merged_encodings_match_reference_for_any_split_points(library, tokenizer):
    rng = random.Random(1)
    for text in [
        *(random_text(rng, 400) for _ in range(40)),
        "a" * 1501,
        "=" * 9001,
        "12" * 700,
        "語😀" * 300,
    ]:
        offsets = [0, *sorted(rng.choices(range(len(text)), k=12)), len(text)]
        leaves = [
            tokenizer.encode_text(text[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        assert bpe.tree_merge_encodings(
            tokenizer, leaves
        ).tolist() == reference_token_ids(library, text)


@pytest.mark.parametrize("leaf_chars", [301, bpe.LEAF_CHARS])
def test_document_encoding_matches_reference_and_round_trips(
    spark, library, tokenizer, leaf_chars
):
    long_text = random_text(random.Random(2), 12_000)
    rows = [
        *enumerate(
            [None, "", "x", prose(1, 20_000), "ab" * 20_001, "a😀" * 20_000, long_text]
        ),
        (6, long_text),
        (None, long_text),
    ]
    expected = [
        (id_, reference_token_ids(library, text), text or "") for id_, text in rows
    ]
    encode = partial(
        bpe.encode, documents(spark, rows), tokenizer, leaf_chars=leaf_chars
    )
    assert_same_rows(bpe.decode(encode(), tokenizer), expected)
    assert_same_rows(encode(round_trip=True), expected)


def test_decoding_arbitrary_ids_matches_reference(spark, library, tokenizer):
    rng = random.Random(3)
    sequences = [
        [],
        [50256, 60000],
        *(rng.choices(range(limit), k=20) for limit in (256, 50257) for _ in range(50)),
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -1]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert [
        row.decoded
        for row in bpe.decode(with_conflicting_columns(df), tokenizer).collect()
    ] == [*expected, "", ""]


def test_token_counts_match_reference_after_successive_edits(spark, library, tokenizer):
    rng, rows, expected = random.Random(4), [], []
    for id_ in range(80):
        text = random_text(rng, id_ * 4) if id_ % 2 else prose(id_, id_ * 4)
        starts = [rng.randrange(len(text) + 5) for _ in range(12)]
        edits = [
            (
                x,
                x + rng.choice([0, 1, 9, 300]),
                random_text(rng, rng.choice([0, 1, 3, 400])),
            )
            for x in starts
        ]
        rows.append((id_, text, edits))
        for start, end, replacement in edits * 2:
            text = text[:start] + replacement + text[end:]
        expected.append((id_, text, len(reference_token_ids(library, text))))
    edited_df = apply_edits(
        add_token_counts(
            spark.createDataFrame(rows, EDITS_SCHEMA).coalesce(2), tokenizer
        ),
        tokenizer,
    )
    assert_same_rows(
        apply_edits(edited_df, tokenizer).select("doc_id", "text", "n_tokens"), expected
    )


def test_apply_edits_handles_edge_cases_and_reencodes_incrementally(
    spark, library, tokenizer
):
    long_text = prose(5, 100_000)
    cases = [
        (None, None, ""),
        (None, [(3, 9, "new text")], "new text"),
        ("gone soon", [(-4, 99, None), (0, 0, "back")], "back"),
        ("a b", [None, (None, 1, "x"), (1, None, "y"), (2, 1, "z")], "ayz b"),
        *[
            (
                long_text,
                [(300_000, 300_004, " x ")],
                f"{long_text[:300_000]} x {long_text[300_004:]}",
            )
        ]
        * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(
            [(None, *case[:2]) for case in cases], EDITS_SCHEMA
        ).coalesce(1)
    )
    edited_df = apply_edits(add_token_counts(docs, tokenizer), tokenizer)
    results = edited_df.select("text", "n_tokens", "reencoded_chars").collect()
    assert [row[:2] for row in results] == [
        (text, len(reference_token_ids(library, text))) for *_, text in cases
    ]
    assert 0 < results[-1].reencoded_chars < 200


def test_empty_input_returns_no_rows(spark, tokenizer):
    empty_df = spark.createDataFrame([], EDITS_SCHEMA)
    assert bpe.decode(bpe.encode(empty_df, tokenizer), tokenizer).collect() == []
    assert apply_edits(add_token_counts(empty_df, tokenizer), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer(spark, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
