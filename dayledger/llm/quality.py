"""Document quality classifier: ``nbsvm`` on hashed n-grams of words and word shapes.

A word's shape encodes which character classes it contains, whether it is very long and whether it
repeats the previous word. Shapes let the model recognise all-caps text, symbol noise, menus and
keyword stuffing, even for words and languages absent from the training data.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayledger.execution import create_summary_df
from dayledger.llm import nbsvm
from dayledger.llm.arrays import RaggedArray, mix64
from dayledger.llm.frames import (
    sample_by_hash,
    select_id_and_text,
    store,
    text_for_python,
)
from dayledger.llm.words import (
    rebatch_by_text_size,
    trailing_ngram_hashes,
    hash_vocabulary,
    tokenize,
)
from dayledger.operators.joins import shuffled

FEATURE_BITS = 20
THRESHOLD = 0.3
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 40_000_000

_WORD_WIDTHS = (1, 2)
_SHAPE_WIDTHS = (1, 2, 3, 4)
_BATCH_BYTES = 1_000_000
_LONG_WORD_BYTES = 30

# Bit 0 covers lowercase letters and non-ASCII bytes. Each additional class takes the next bit.
_CLASSES = (string.ascii_uppercase, string.digits, *string.punctuation)
_CLASS_BITS = np.array(
    [
        next((2 << i for i, chars in enumerate(_CLASSES) if chr(byte) in chars), 1)
        for byte in range(256)
    ],
    dtype=np.uint64,
)
_LONG_BIT, _REPEAT_BIT = 1 << 62, 1 << 63


def _word_shapes(vocabulary: pa.StringArray) -> np.ndarray:
    sizes = pc.binary_length(vocabulary).to_numpy()
    joined = b"".join(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False))
    bits = RaggedArray(_CLASS_BITS[np.frombuffer(joined, dtype=np.uint8)], sizes)
    shapes = np.bitwise_or.reduceat(bits.values, bits.starts())
    shapes[sizes > _LONG_WORD_BYTES] |= _LONG_BIT
    return shapes


def extract_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashed feature indices of each text."""
    vocabulary, codes = tokenize(texts)
    words = codes.like(hash_vocabulary(pc.utf8_lower(vocabulary))[codes.values])
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[codes.starts()] = False
    shapes = _word_shapes(vocabulary)[codes.values]
    shapes[is_repeat] |= _REPEAT_BIT
    shapes = codes.like(mix64(shapes))
    ngram_specs = [(words, width) for width in _WORD_WIDTHS]
    ngram_specs += [(shapes, width) for width in _SHAPE_WIDTHS]
    feature_indices = np.empty((len(codes.values), len(ngram_specs)), dtype=np.int32)
    for column, (tokens, width) in enumerate(ngram_specs):
        feature_indices[:, column] = (
            trailing_ngram_hashes(tokens, width).values >> 64 - FEATURE_BITS
        )
    return RaggedArray(
        feature_indices.ravel(), codes.lengths * len(ngram_specs)
    ).distinct()


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return a bounded sample of labelled texts, one per id, with the sample order in ``lot``."""
    doc_labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min("quality") == 1).alias("good"))
    sizes = docs.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    labelled = store(sizes.join(shuffled(doc_labels), "doc_id"), "labelled")
    sample_rows, remaining_bytes = [], max_bytes
    for doc_id, size, is_good in sample_by_hash(
        labelled, "doc_id", max_examples
    ).collect():
        if (size or 0) <= remaining_bytes:
            sample_rows.append((doc_id, len(sample_rows), is_good))
            remaining_bytes -= size or 0
    sample_df = create_summary_df(
        docs.sparkSession, sample_rows, "doc_id long, lot long, good boolean"
    )
    texts = docs.join(F.broadcast(sample_df), "doc_id")
    return texts.groupBy("lot", "good").agg(F.max("text").alias("text"))


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        features = extract_features(batch["text"]).to_arrow()
        yield batch.drop_columns("text").append_column("features", features)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> nbsvm.Model:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from ``docs`` texts.

    The model is fitted in a single process, on a deterministic random sample of at most
    ``max_examples`` untruncated texts totalling at most ``max_bytes``.

    Labels that are null, invalid or match no document are ignored. Examples are deduplicated by id,
    and are negative if any of their labels is 0. Unless both classes are present, all texts get the
    same score: 0.5 if there are no examples at all. Other columns are ignored.
    """
    examples = _sample_training_examples(
        select_id_and_text(docs), labels, max_examples, max_bytes
    )
    table = examples.mapInArrow(
        _with_features, "lot long, good boolean, features array<int>"
    )
    table = table.toArrow()
    order = table["lot"].to_numpy().argsort()
    rows = [table["features"][i].values.to_numpy() for i in order]
    return nbsvm.fit(
        rows, table["good"].to_numpy().astype(bool)[order], 1 << FEATURE_BITS
    )


def _score(docs: DataFrame, model: nbsvm.Model) -> Column:
    """Build the score column. The model (8 bytes per feature) is broadcast in the UDF closure."""

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch({"text": texts})], _BATCH_BYTES)
        scores = [
            model.probabilities(extract_features(batch["text"])) for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return quality_score(text_for_python(docs))


def score_quality(docs: DataFrame, model: nbsvm.Model) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is high quality.

    Each text is scored independently and without truncation. Null and blank texts get the score of
    an empty feature set. Ids are passed through, so null ids are preserved and duplicate rows each
    get a result. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(F.col("doc_id").cast("long"), _score(docs, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: nbsvm.Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.where(_score(docs, model) >= threshold)
