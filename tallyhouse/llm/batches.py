"""Helpers for applying NumPy and Arrow code to a column in batches of a few megabytes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 1024 * 1024

_MEMO_BYTES = 32 * 1024 * 1024


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to long texts, unless already configured. Memory use is a multiple of this size."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def map_batches(
    spark: SparkSession,
    values: Column,
    result_type: str,
    start_task: Callable[[], Callable[[pa.Array], object]],
) -> Column:
    """Compute a column from `values` with an Arrow UDF. All other columns stay in the JVM.

    `start_task` runs once per task and returns a function that converts a batch to an Arrow array or a list.
    """
    configure_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert_batch = start_task()
        for batch in batches:
            yield pa.array(convert_batch(batch), arrow_type)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(compute, spark_type).asNondeterministic()(values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_range(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element in a ragged array with the given row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )


class WordTokenCache:
    """Tokenize texts word by word, caching each distinct word's token ids up to a memory limit.

    `word_starts` flags the UTF-8 byte offsets that no token can span, and `encode_word` returns a word's token ids.
    """

    def __init__(
        self,
        word_starts: Callable[[np.ndarray], np.ndarray],
        encode_word: Callable[[str], list[int]],
    ):
        self._word_starts = word_starts
        self._encode_word = encode_word
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(self._word_starts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        ids_by_word = self._look_up(words)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            ids_by_word.values,
        )

    def _look_up(self, words: pa.Array, batch_size: int = 1024) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        n_cached = len(self._words)
        # Dictionary indices are assigned in order of first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        uncached_batches = (
            self._words[start : start + batch_size]
            for start in range(n_cached, len(self._words), batch_size)
        )
        encoded_batches = (
            list(map(self._encode_word, batch.to_numpy(zero_copy_only=False)))
            for batch in uncached_batches
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(ids, self._ids.type) for ids in encoded_batches)]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])
