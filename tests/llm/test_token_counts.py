"""Tests for token counts, checked against the reference tokenizer."""

import random
import sys

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from stockpot.errors import ConfigurationError
from stockpot.llm import token_counts
from stockpot.llm.token_counts import TokenCountCache, count_tokens, build_fast_path
from tests.llm.corpora import get_physical_plan, prose


@pytest.fixture(scope="module")
def shortcut():
    return build_fast_path()


@pytest.fixture(scope="module")
def own_count(shortcut):
    tokenizer = Tokenizer.from_str(shortcut.definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_counts_match_tokenizer(documents, shortcut, own_count):
    counts_df = count_tokens(documents, shortcut)
    assert "Exchange" not in get_physical_plan(counts_df)
    for row in counts_df.collect():
        assert (row.n_bytes, row.n_tokens) == (
            len((row.text or "").encode()),
            own_count(row.text),
        )


def test_counts_match_tokenizer_on_random_unicode(shortcut, own_count):
    rng = random.Random(1)
    cache = TokenCountCache(shortcut)
    code_points = [*range(0x300), *rng.sample(range(0xE000, sys.maxunicode // 8), 1500)]
    common_pieces = [
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "the",
        "7",
        "<|endoftext|>",
        "<|",
    ] * 300
    pieces = [*map(chr, code_points), *shortcut.disputed[::50], *common_pieces]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=12))
        assert cache.in_text(text) == own_count(text), ascii(text)


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(tmp_path):
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tiny.json"))
    fast_path = build_fast_path(str(tmp_path / "tiny.json"))
    assert set(fast_path.whole_tokens) == vocabulary.keys() - {"abc"}
    assert TokenCountCache(fast_path).in_text("abc") == 2


def test_whole_tokens_skip_bpe_and_cache_size_is_bounded(
    shortcut, own_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED_PIECES", 10)
    cache = TokenCountCache(shortcut)
    assert cache.in_text("The cat sat") == 3 and len(cache) == len(
        shortcut.whole_tokens
    )
    assert cache.in_text(prose(1, 500)) == own_count(prose(1, 500))
    assert len(cache) <= len(shortcut.whole_tokens) + 10


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "missing.json"])
def test_rejects_unsupported_or_missing_tokenizer(name):
    with pytest.raises(ConfigurationError):
        build_fast_path(name)
