"""Tests for BPE parity with tiktoken and encode/decode round trips."""

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest
import tiktoken

from squadbook.llm import bpe, queries
from squadbook.llm.pre_tokens import Splitter
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_id,
    read_column_by_id,
    corpus,
    generate_text,
)
from tests.support import frame, collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\v\0\x1c\x85\xa0\u2003\u3000\ufeff▁Ā'é漢😀7٣Ⅳ.",
    "  ",
    "'s",
    "'LL",
    "the",
    "<unk>",
]


def get_rank_file_path(name=queries.RANK_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def load_tiktoken_encoder(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = Random(1)
    texts = [
        *BLANK_TEXTS,
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5_000 + "x",
        generate_text(rng, 300_000),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3_000)
    ]
    vocabulary = bpe.Vocabulary.from_rank_file(get_rank_file_path(name))
    encoded = bpe.encode(corpus(spark, enumerate(texts)), vocabulary)
    expected = map(
        load_tiktoken_encoder(get_rank_file_path(name)), (text or "" for text in texts)
    )
    assert collect_by_id(encoded, "token_ids") == dict(enumerate(expected))
    decoded = collect_by_id(bpe.decode(encoded, vocabulary), "decoded")
    assert decoded == {n: (text or "").encode() for n, text in enumerate(texts)}


def test_splitting_matches_tiktoken_for_all_code_points(spark):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    # "'s" remains a single token only after a letter, a number or whitespace.
    texts = [
        "'s".join(chars[start : start + 4096]) for start in range(0, len(chars), 4096)
    ]
    encoded = bpe.encode(
        corpus(spark, enumerate(texts), partitions=4), queries.vocabulary()
    )
    actual = encoded.toArrow().sort_by("doc_id")["token_ids"]
    for ids, expected in zip(
        actual, map(load_tiktoken_encoder(get_rank_file_path()), texts), strict=True
    ):
        assert ids.values.to_numpy().tolist() == expected


def test_splitter_accepts_custom_patterns_and_rejects_capturing_groups():
    pattern = r"(?i:'s)|\[|[^\r\n\p{L}\p{N}]?\p{L}++|\p{N}{1,3}|\p{Gothic}|\S"
    assert Splitter.of(pattern).split("It'S[é 12345") == [
        "It",
        "'S",
        "[",
        "é",
        "123",
        "45",
    ]
    with pytest.raises(ValueError, match="capturing"):
        Splitter.of(r"(\p{L})+")


def test_token_digests_match_tiktoken_on_sample_corpus(spark, small_dir):
    encode = load_tiktoken_encoder(get_rank_file_path())
    expected = []
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        ids = encode(text)
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_digests(spark, small_dir)) == sorted(
        expected
    )


def test_handles_duplicates_nulls_and_empty_input(spark):
    vocabulary = queries.vocabulary()
    round_tripped = bpe.round_trip(
        corpus(spark, [(1, "a"), (1, "a"), (None, None)]), vocabulary
    )
    assert collect_sorted_rows(round_tripped) == [(1, [64], b"a", True)] * 2 + [
        (None, [], b"", True)
    ]
    encoded = frame(
        spark, "doc_id int, token_ids array<int>", [(1, None), (2, [64, None, 65])]
    )
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == [
        (1, b""),
        (2, b"ab"),
    ]
    assert bpe.round_trip(corpus(spark, []), vocabulary).isEmpty()


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.serialise_model([b"a", b"b"])
