"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams.

Words are delimited by ASCII whitespace. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dayledger.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_ROW = 64


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``size`` bytes of ``text`` to bound task memory.

    Texts are never split, so a batch can exceed ``size`` by at most the size of its last text.
    """
    buffered_slices, remaining_bytes = [], size
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        offsets = np.concatenate(([0], np.cumsum(row_sizes)))
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered_slices.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered_slices)
                buffered_slices, remaining_bytes = [], size
    if buffered_slices:
        yield pa.concat_batches(buffered_slices)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: a vocabulary and each text's indices into it (``codes``)."""

    vocabulary: pa.StringArray
    codes: RaggedArray


def tokenize(texts: pa.Array) -> TokenizedTexts:
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    lengths = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), lengths)
    )


def hash_vocabulary(vocabulary: pa.StringArray) -> np.ndarray:
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def trailing_ngram_hashes(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash the ``width``-word n-gram ending at each word, using fewer words at a text's start."""
    ngram_hashes = word_hashes.values
    starts = word_hashes.starts()
    for _ in range(width - 1):
        shifted_hashes = np.roll(ngram_hashes, 1)
        shifted_hashes[starts] = 0
        shifted_hashes *= GOLDEN_GAMMA
        shifted_hashes += word_hashes.values
        ngram_hashes = mix64(shifted_hashes)
    return word_hashes.like(ngram_hashes)


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A text with fewer words produces one shingle of all its words. A text without words has none.
    """
    vocabulary, codes = tokenize(pc.ascii_lower(texts))
    ngram_hashes = trailing_ngram_hashes(
        codes.like(hash_vocabulary(vocabulary)[codes.values]), width
    )
    first_shingle_end = np.repeat(np.minimum(codes.lengths, width) - 1, codes.lengths)
    return ngram_hashes.where(codes.positions() >= first_shingle_end).distinct()
