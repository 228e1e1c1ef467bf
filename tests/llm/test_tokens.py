"""Test the BPE automaton against reference tokenizers, and per-document token counting in token files."""

import base64
import itertools
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.llm import token_files
from riskloom.llm.bpe import compile_tokenizer, decode, encode, load_rank_file
from riskloom.llm.texts import TextBlock
from riskloom.llm.token_automaton import TokenAutomaton
from riskloom.llm.token_files import count_tokens, list_token_files, write_token_files
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TEXT_FRAGMENTS = (
    *"'stdm a1é中!\n\t\0\x1c\x85\xa0\u2003\u3000\u0301²😀",
    *(
        "re",
        "ve",
        "ll",
        "'",
        " ",
        " ",
        "S",
        "the",
        "....",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
)


def test_edge_case_encoding_matches_reference_tokenizer(tokenizer, library_tokenizer):
    rng = random.Random(0)
    random_chars = [
        chr(codepoint)
        for codepoint in rng.sample(range(0x32000), 6000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    texts += [f"a{character}'s {character}1" for character in random_chars]
    texts += ["a" * 5000, "=" * 3001, " " * 999, generate_text(1, 500).replace(" ", "")]
    expected = [
        encoded.ids
        for encoded in library_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encode_block(TextBlock.of(pa.array(texts))).to_pylist() == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    rng = random.Random(0)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    special_tokens = {"<|endoftext|>": len(ranks)}
    words = [token.decode(errors="ignore") for token in ranks]
    texts = words + [
        "".join(rng.choices(fragments, k=6))
        for fragments in (TEXT_FRAGMENTS, words)
        for _ in range(5000)
    ]
    reference = tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    results = (
        load_rank_file(spark, str(path), special_tokens)
        .encode_block(TextBlock.of(pa.array(texts)))
        .to_pylist()
    )
    assert [
        text
        for text, ids in zip(texts, results)
        if ids != reference.encode(text, allowed_special="all")
    ] == []


def test_rejects_invalid_rank_files(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    path = tmp_path / "ranks"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    with pytest.raises(InvalidInputError, match="two earlier"):
        load_rank_file(spark, str(path))
    with pytest.raises(InvalidInputError, match="of its own"):
        load_rank_file(spark, str(path), {"<end>": 5})


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    vocab = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = (
            min(rng.randrange(len(vocab)), rng.randrange(len(vocab))) for _ in range(2)
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [
        "".join(word)
        for size in range(1, 10)
        for word in itertools.product("ab", repeat=size)
    ]
    expected = "\xff".join(words).translate({ord("a"): 0, ord("b"): 1})
    for left, right, merged in merges:
        expected = expected.replace(chr(left) + chr(right), chr(merged))
    ids, _ = TokenAutomaton.compile(vocab, [0, 1], merges).encode(
        TextBlock.of(pa.array(words))
    )
    assert "".join(map(chr, ids)) == expected.replace("\xff", "")


def test_encode_decode_round_trip(spark, tokenizer, spread_out):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "a<|endoftext|> b")] * 2,
        (None, "😀\0"),
        (4, generate_text(1, 450_000)),
    ]
    encoded_df = encode(
        make_documents_df(spark, rows).withColumn("token_ids", F.lit("old")), tokenizer
    )
    decoded_df = encoded_df.select("doc_id", decode("token_ids", tokenizer))
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode(make_documents_df(spark, []), tokenizer).collect() == []
    assert collect_sorted_rows(
        encode(make_documents_df(spark, [(1, None)]), tokenizer), "token_ids"
    ) == [([],)]


def test_decoding_invalid_ids_matches_reference_tokenizer(
    spark, tokenizer, library_tokenizer
):
    sequences = [[172, 253], [64, 99_999, 50_256], []]
    ids_df = make_documents_df(
        spark,
        [*enumerate(sequences), (3, None), (4, [None, -1, 64])],
        "number int, ids array<int>",
    )
    expected = [
        library_tokenizer.decode(sequence, skip_special_tokens=False)
        for sequence in sequences
    ]
    assert collect_sorted_rows(
        ids_df.select("number", decode("ids", tokenizer))
    ) == list(enumerate([*expected, "", "a"]))


def test_rejects_unsupported_vocabularies(library_tokenizer):
    with pytest.raises(InvalidInputError, match="byte-level"):
        compile_tokenizer(
            (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_bytes()
        )
    config = json.loads(library_tokenizer.to_str())
    config["model"]["merges"].reverse()
    with pytest.raises(InvalidInputError, match="two earlier"):
        compile_tokenizer(json.dumps(config).encode())


@pytest.mark.parametrize("block_tokens", [1, 4, 1000])
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_GROUP", 3)
    doc_sizes_by_file = {
        "a b.bin": [0, 3, 0, 0, 40, 1, 7],
        "open.bin": [2, 30],
        "none.bin": [5],
        "empty.bin": [],
    }
    expected = []
    for name, sizes in doc_sizes_by_file.items():
        ids = [token for size in sizes for token in [0x0900] * size + [9]]
        is_unterminated = name != "a b.bin"
        (tmp_path / name).write_bytes(
            np.array(ids[:-1] if is_unterminated else ids, "<u2").tobytes() + b"\x09"
        )
        for i, size in enumerate(sizes):
            expected.append(
                (
                    name,
                    i,
                    sum(sizes[:i]) + i,
                    size,
                    not is_unterminated or i < len(sizes) - 1,
                )
            )
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(
        make_documents_df(spark, [(None, 4), ("x", None)], "path string, length long")
    )
    counts_df = count_tokens(
        files_df.withColumn("block", F.lit(0)), 9, block_tokens=block_tokens
    )
    assert collect_sorted_rows(
        counts_df.withColumn("path", F.url_decode(F.substring_index("path", "/", -1)))
    ) == sort_rows(expected)


def test_token_counts_match_written_documents(
    spark, tokenizer, library_tokenizer, tmp_path
):
    rows = [
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>b"),
        (3, "a<|endoftext|>b"),
        (None, "x"),
        (4, generate_text(1, 50_000)),
    ]
    manifest_df = write_token_files(
        make_documents_df(spark, rows), tokenizer, str(tmp_path / "full"), 50_256
    )
    (tmp_path / "full" / "left-by-a-lost-executor.bin").write_bytes(b"made up")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path / "full")), 50_256, block_tokens=10_000
    )
    library_tokenizer.encode_special_tokens = True
    expected = [
        (doc_id, len(library_tokenizer.encode(text or "").ids)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        counts_df.join(manifest_df, ["path", "document"], "full"), "doc_id", "n_tokens"
    ) == sort_rows(expected)

    assert (
        write_token_files(
            make_documents_df(spark, []), tokenizer, str(tmp_path / "empty"), 50_256
        ).collect()
        == []
    )
    assert (
        count_tokens(list_token_files(spark, str(tmp_path / "empty")), 50_256).collect()
        == []
    )
