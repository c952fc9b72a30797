"""Exact token counts for byte-level BPE, with a fast path for single-token pre-tokens.

A string in the vocabulary does not necessarily encode as one token, because the merge order may
split it differently. Every vocabulary string is therefore encoded once before the job. Tasks then
count verified single-token pre-tokens by lookup and run BPE merges only for the rest.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from stockpot.errors import ConfigurationError
from stockpot.llm.columns import text_bytes
from stockpot.llm.vocabularies import read_vocabulary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_PIECES = 500_000
_MAX_CACHED_LENGTH = 64
_PROBE_CHARACTERS = 1 << 14

# The pre-tokenization pattern of byte-level BPE, and its mapping of bytes to printable characters.
_PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)
}


@dataclass(frozen=True)
class TokenizerFastPath:
    """Precomputed tokenizer data for fast token counting.

    ``whole_tokens`` are the strings that encode as a single token. ``disputed`` holds characters
    that the regex and the tokenizer classify differently because their Unicode versions differ.
    """

    definition: str
    whole_tokens: tuple[str, ...]
    special_strings: tuple[str, ...]
    disputed: str


def _check_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or model.get("dropout")
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ConfigurationError(
            "Only plain byte-level BPE tokenizers can be counted this way"
        )


def _find_single_token_strings(tokenizer: Tokenizer) -> Iterator[str]:
    code_point_to_byte = {
        code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
    }
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if [token.value for token in tokenizer.model.tokenize(entry)] == [entry]:
            raw_bytes = entry.translate(code_point_to_byte).encode("latin-1")
            text = raw_bytes.decode(errors="ignore")
            # Skip partial UTF-8 sequences, since pre-tokens contain only complete characters.
            if text.encode() == raw_bytes:
                yield text


def _find_mismatched_characters(tokenizer: Tokenizer) -> Iterator[str]:
    """Pre-tokenize Unicode into same-class runs and yield characters ``regex`` classifies differently."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    mismatch_patterns = {
        "a": r"\P{L}",
        "1": r"\P{N}",
        "\t": r"\S",
        "!": r"[\s\p{L}\p{N}]",
    }
    for block_start in range(0x80, sys.maxunicode + 1, _PROBE_CHARACTERS):
        code_points = range(
            block_start, min(block_start + _PROBE_CHARACTERS, sys.maxunicode + 1)
        )
        block = "".join(
            chr(code) for code in code_points if not 0xD800 <= code <= 0xDFFF
        )
        for _, (start, end) in pre_tokenize(block):
            char_class = next(
                probe
                for probe in mismatch_patterns
                if len(pre_tokenize(probe + block[start])) == 1
            )
            yield from regex.findall(mismatch_patterns[char_class], block[start:end])


def build_fast_path(tokenizer_path: str = DEFAULT_TOKENIZER) -> TokenizerFastPath:
    """Build the fast path for a byte-level BPE tokenizer from its ``tokenizers`` JSON file."""
    definition = read_vocabulary(tokenizer_path).decode()
    config = json.loads(definition)
    _check_plain_byte_level(config)
    tokenizer = Tokenizer.from_str(definition)
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    return TokenizerFastPath(
        definition,
        tuple(_find_single_token_strings(tokenizer)),
        tuple(reversed(special_tokens)),
        "".join(_find_mismatched_characters(tokenizer)),
    )


class TokenCountCache(dict):
    """A bounded cache of token counts per pre-token, seeded with the single-token strings."""

    def __init__(self, fast_path: TokenizerFastPath) -> None:
        self._proven = dict.fromkeys(fast_path.whole_tokens, 1)
        super().__init__(self._proven)
        tokenizer = Tokenizer.from_str(fast_path.definition)
        self._merge = tokenizer.model.tokenize
        self._own_split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._split = regex.compile(_PRE_TOKEN).findall
        special_pattern = "|".join(map(regex.escape, fast_path.special_strings))
        self._between_specials = regex.compile(special_pattern or "(?!)").split
        self._disputed = frozenset(fast_path.disputed)

    def __missing__(self, pre_token: str) -> int:
        count = len(
            self._merge(
                pre_token.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
        )
        if len(self) >= len(self._proven) + MAX_REMEMBERED_PIECES:
            self.clear()
            self.update(self._proven)
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = count
        return count

    def in_text(self, text: str) -> int:
        """Count the tokens in a text. Each special token counts as one."""
        segments = self._between_specials(text)
        count = len(segments) - 1
        for segment in segments:
            if segment.isascii() or self._disputed.isdisjoint(segment):
                count += sum(map(self.__getitem__, self._split(segment)))
            else:
                count += sum(
                    len(self._merge(pre_token))
                    for pre_token, _ in self._own_split(segment)
                )
        return count


def count_tokens(documents: DataFrame, fast_path: TokenizerFastPath) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each text without a shuffle. Both are 0 for empty text.

    Counts match the tokenizer's output without truncation, padding or added special tokens.
    """
    fast_path_broadcast = documents.sparkSession.sparkContext.broadcast(vars(fast_path))

    @arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = None
        for texts in batches:
            cache = cache or TokenCountCache(
                TokenizerFastPath(**fast_path_broadcast.value)
            )
            counts = [
                cache.in_text(text.as_py().decode(errors="replace")) for text in texts
            ]
            yield pa.array(counts, pa.int64())

    n_bytes = octet_length(text_bytes()).cast("bigint")
    return documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count_udf(text_bytes())}
    )
