"""Tokenizers that represent the words in a batch of texts as spans of its lowercased bytes."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardpulse.llm.arrays import get_bytes_and_offsets, hash_spans

WORD_BATCH_SIZE = 1 << 15
SPACED, SIGN, IDEOGRAPH, KANA, LETTER = range(5)
# Code point ranges of scripts written without spaces. LETTER covers Thai, Lao, Myanmar and Khmer.
UNSPACED_SCRIPT_RANGES = {
    IDEOGRAPH: "3005-3007 3400-4DBF 4E00-9FFF F900-FAFF 20000-3FFFF",
    KANA: "3040-30FF 31F0-31FF FF66-FF9F",
    LETTER: "0E00-0EFF 1000-109F 1780-17FF",
    SIGN: "0F0B-0F12 104A-104B 17D4-17D6 3000-3004 3008-3020 3030-3030 30FB-30FB FE10-FE1F"
    " FE30-FE6F FF01-FF0F FF1A-FF20 FF3B-FF40 FF5B-FF65",
}
LETTERS_PER_WORD = 4
# Approximate fraction of a word that a token represents, indexed by character class.
TOKEN_WEIGHTS = np.array([1, 0, 0.5, 0.25, 1 / LETTERS_PER_WORD])


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:stops[i]]``; text ``t`` starts at word index ``offsets[t]``."""

    data: np.ndarray
    byte_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = np.empty(len(self.starts), np.uint64)
        for batch_start in range(0, len(hashes), WORD_BATCH_SIZE):
            starts, stops = (
                bounds[batch_start:][:WORD_BATCH_SIZE]
                for bounds in (self.starts, self.stops)
            )
            data = self.data[starts[0] : stops[-1]]
            hashes[batch_start:][:WORD_BATCH_SIZE] = hash_spans(
                data, starts - starts[0], stops - starts
            )
        return hashes

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets from the start of their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.byte_offsets[text_indices]
        skipped_bytes = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - skipped_bytes


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray, *breaks: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[np.concatenate([offsets, *breaks])] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    stops = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, offsets, starts, stops, np.searchsorted(starts, offsets))


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    return _find_word_spans(
        data, offsets, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    mask = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    latin1_starts = np.flatnonzero(data == 0xC2)
    symbol_starts = np.flatnonzero(data == 0xE2)
    punctuation_starts = symbol_starts[data[symbol_starts + 1] == 0x80]
    mask[latin1_starts[:, None] + np.arange(2)] = False
    mask[punctuation_starts[:, None] + np.arange(3)] = False
    return mask


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of letters and digits, ignoring case and punctuation.

    All non-ASCII characters count as letters, except Latin-1 symbols and general punctuation.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    return _find_word_spans(data, offsets, _alphanumeric_mask(data))


@cache
def _build_char_class_table() -> np.ndarray:
    classes = np.full(0x110000, SPACED, np.uint8)
    for char_class, ranges in UNSPACED_SCRIPT_RANGES.items():
        for first, last in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(first, 16) : int(last, 16) + 1] = char_class
    return classes


def _find_unspaced_chars(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and class of each character that falls in ``UNSPACED_SCRIPT_RANGES``."""
    starts = np.flatnonzero(data >= 0xE0)
    lead, *rest = (
        data.take(starts + offset, mode="clip").astype(np.int32) for offset in range(4)
    )
    codes = (lead & 15) << 12 | (rest[0] & 63) << 6 | rest[1] & 63
    is_four_byte = lead >= 0xF0
    classes = _build_char_class_table()[
        np.where(is_four_byte, codes << 6 | rest[2] & 63, codes)
    ]
    return tuple(
        values[classes != SPACED]
        for values in (starts, starts + 3 + is_four_byte, classes)
    )


def tokenize_multilingual(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Extend ``tokenize_alphanumeric`` to unspaced scripts; return tokens and their word-count weights.

    Each ideograph or kana is one token. Single letters would match by chance, so they form
    overlapping n-grams of length ``LETTERS_PER_WORD``. Punctuation in these scripts is dropped.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    word_mask, (starts, stops, classes) = _alphanumeric_mask(
        data
    ), _find_unspaced_chars(data)
    word_mask[starts[classes == SIGN, None] + np.arange(3)] = False
    words = _find_word_spans(data, offsets, word_mask, starts, stops)
    class_by_byte = np.zeros(len(data), np.uint8)
    class_by_byte[starts] = classes
    starts = words.starts
    stops = words.stops
    classes = class_by_byte[words.starts]
    if (is_letter := classes == LETTER).any():
        continues_run = np.append(
            False, is_letter[1:] & is_letter[:-1] & (starts[1:] == stops[:-1])
        )
        continues_run &= ~np.isin(starts, offsets)
        run_starts = np.maximum.accumulate(starts * ~continues_run)
        ngram_starts = stops - 3 * LETTERS_PER_WORD
        keep = (ngram_starts >= run_starts) | ~np.append(continues_run[1:], False)
        starts = np.where(continues_run, np.maximum(run_starts, ngram_starts), starts)[
            keep
        ]
        classes = classes[keep]
        words = WordSpans(
            data, offsets, starts, stops[keep], np.searchsorted(starts, offsets)
        )
    return words, TOKEN_WEIGHTS[classes]
