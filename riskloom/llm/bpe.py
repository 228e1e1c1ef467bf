"""Byte-level BPE encoding and decoding of a text column using a compiled automaton.

The merges are compiled once into tables that are serialized with the tasks. Their size depends only on
the vocabulary. Each task encodes every distinct word once per batch, and no shuffle is required.
"""

import base64
import functools
import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InvalidInputError
from riskloom.llm.arrays import list_offsets, to_list_array, concat_ranges
from riskloom.llm.texts import BATCH_BYTES, TextBlock, with_block_columns
from riskloom.llm.token_automaton import Merge, TokenAutomaton
from riskloom.llm.word_splitting import find_word_boundaries
from riskloom.storage.filesystem import read_bytes, require_path_exists

# Vocabulary files map these bytes to the same code points, and all other bytes to code points from U+0100.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer holding each token's bytes, the automaton and the special token ids."""

    labels: pa.BinaryArray
    automaton: TokenAutomaton
    special_ids: dict[bytes, int]

    def encode_block(
        self, block: TextBlock, match_special: bool = True
    ) -> pa.ListArray:
        """Return the token ids of each text in the block. The texts must be valid UTF-8."""
        special_tokens = self.special_ids if match_special else {}
        boundaries = find_word_boundaries(block, list(special_tokens))
        words = TextBlock(block.data, boundaries).to_arrow().dictionary_encode()
        ids, offsets = self.automaton.encode(TextBlock.of(words.dictionary))
        token_counts = np.diff(offsets)
        for text, special_id in special_tokens.items():
            if (word_index := words.dictionary.index(text).as_py()) >= 0:
                ids[offsets[word_index]], token_counts[word_index] = special_id, 1
        word_index = words.indices.to_numpy()
        token_counts = token_counts[word_index]
        text_offsets = np.append(0, np.cumsum(token_counts))[
            np.searchsorted(boundaries, block.offsets)
        ]
        return to_list_array(
            text_offsets, ids[concat_ranges(offsets[word_index], token_counts)]
        )


def load_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load and compile a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` format."""
    require_path_exists(spark, path)
    return compile_tokenizer(read_bytes(spark, path))


@functools.lru_cache(maxsize=2)
def compile_tokenizer(definition: bytes) -> Tokenizer:
    """Compile a tokenizer from its JSON definition. Truncation and padding settings are ignored."""
    config = json.loads(definition)
    _check_supported(config)
    vocabulary = config["model"]["vocab"]
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    remapped_bytes = [byte for byte in range(256) if byte not in VISIBLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in VISIBLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
    if not char_to_byte.keys() <= vocabulary.keys():
        raise InvalidInputError(
            "the vocabulary must have a token for each of the 256 bytes"
        )

    id_to_bytes = {token_id: text for text, token_id in special_ids.items()}
    id_to_bytes |= {
        token_id: bytes(map(char_to_byte.get, text))
        for text, token_id in vocabulary.items()
        if token_id not in id_to_bytes
    }
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    alphabet = [vocabulary[character] for character in char_to_byte]
    automaton = TokenAutomaton.compile(
        token_bytes, alphabet, _parse_merges(config["model"], alphabet)
    )
    return Tokenizer(pa.array(token_bytes, pa.binary()), automaton, special_ids)


def load_rank_file(
    spark: SparkSession, path: str, special_ids: Mapping[str, int] | None = None
) -> Tokenizer:
    """Load and compile a ``tiktoken`` rank file, which has one Base64-encoded token and its id per line.

    Rank files define neither special tokens nor a split pattern. Pass special tokens in ``special_ids``.
    The vocabulary must have been trained with the pattern in :mod:`riskloom.llm.word_splitting`.
    """
    require_path_exists(spark, path)
    lines = filter(None, map(bytes.split, read_bytes(spark, path).splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    alphabet = [ranks.get(bytes([byte])) for byte in range(256)]
    special_tokens = {
        text.encode(): token_id for text, token_id in (special_ids or {}).items()
    }
    id_to_bytes = {
        token_id: text for text, token_id in (*ranks.items(), *special_tokens.items())
    }
    if None in alphabet or len(id_to_bytes) < len(ranks) + len(special_tokens):
        raise InvalidInputError(
            "each of the 256 bytes needs a token, and each token an id of its own"
        )
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    merges = [
        _find_last_merge(text, ranks)
        for text in sorted(ranks, key=ranks.get)
        if len(text) > 1
    ]
    return Tokenizer(
        pa.array(token_bytes, pa.binary()),
        TokenAutomaton.compile(token_bytes, alphabet, merges),
        special_tokens,
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, match_special: bool = True
) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncating or adding BOS/EOS tokens.

    Special token strings in the text map to their ids unless ``match_special`` is false. Null and empty
    texts produce no tokens, invalid UTF-8 is treated as U+FFFD, and duplicate rows are preserved.
    """

    def encode_block(block: TextBlock) -> list[pa.Array]:
        return [tokenizer.encode_block(block, match_special)]

    return with_block_columns(
        docs,
        encode_block,
        "token_ids array<int>",
        [F.make_valid_utf8("text")],
        BATCH_BYTES,
    )


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    token_bytes = tokenizer.labels

    def decode_batch(column: pa.Array) -> pa.Array:
        return _tokens_to_bytes(token_bytes, column)

    return _decode_utf8(F.arrow_udf(decode_batch, "binary")(token_ids))


def with_token_round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``decoded_text``, equivalent to :func:`encode` followed by :func:`decode`.

    ``id_bytes`` holds the ids as little-endian unsigned 32-bit integers. This uses one Python worker
    per task, whereas chaining the two functions uses two.
    """

    def round_trip(block: TextBlock) -> list[pa.Array]:
        ids = tokenizer.encode_block(block)
        id_bytes = TextBlock(
            ids.flatten().to_numpy().astype("<u4").view(np.uint8), 4 * list_offsets(ids)
        )
        return [ids, id_bytes.to_arrow(), _tokens_to_bytes(tokenizer.labels, ids)]

    schema = "token_ids array<int>, id_bytes binary, decoded_text binary"
    tokenized_df = with_block_columns(
        docs, round_trip, schema, [F.make_valid_utf8("text")], BATCH_BYTES
    )
    return tokenized_df.withColumn("decoded_text", _decode_utf8(F.col("decoded_text")))


def _tokens_to_bytes(token_bytes: pa.BinaryArray, token_ids: pa.ListArray) -> pa.Array:
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    decoded = TextBlock.of(token_bytes.take(pc.if_else(in_range, ids, None)))
    return TextBlock(decoded.data, decoded.offsets[list_offsets(token_ids)]).to_arrow()


def _decode_utf8(binary_col: Column) -> Column:
    return F.make_valid_utf8(binary_col.cast("string"))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise InvalidInputError(
            "only plain byte-level BPE is supported, without normalizer or prefix space"
        )


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> Merge:
    """Recover the merge that produces ``token`` by applying lower-ranked merges until two parts remain."""
    parts = [bytes([byte]) for byte in token]
    rank = ranks[token]
    while len(parts) > 2:
        min_rank, index = min(
            (ranks.get(a + b, rank), index)
            for index, (a, b) in enumerate(pairwise(parts))
        )
        if min_rank >= rank:
            raise InvalidInputError(f"token {rank} must be made from two earlier ones")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return ranks[parts[0]], ranks[parts[1]], rank


def _parse_merges(model: dict, alphabet: list[int]) -> list[Merge]:
    vocabulary = model["vocab"]
    seen_ids = set(alphabet)
    merges = []
    for merge in model["merges"]:
        parts = merge.split(" ") if isinstance(merge, str) else merge
        left, right, merged = (vocabulary[text] for text in (*parts, "".join(parts)))
        if left not in seen_ids or right not in seen_ids or merged in seen_ids:
            raise InvalidInputError(
                f"merge {parts} must make a new token from two earlier ones"
            )
        seen_ids.add(merged)
        merges.append((left, right, merged))
    return merges
