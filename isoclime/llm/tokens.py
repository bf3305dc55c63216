"""Tokenise documents and split them into chunks that fit a training sequence."""

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers
from xxhash import xxh64_intdigest

from isoclime.llm.batches import slice_by_cost
from isoclime.llm.text import or_empty
from isoclime.sources.folders import Folder

# Token ids are stored in binary columns as little-endian uint32.
ID = np.dtype("<u4")
CACHED_WORDS = 2_000_000
CACHED_ID_BYTES = 48 << 20
_TEXT_BYTES_AT_ONCE = 4 << 20
_WORDS_PER_CALL = 200
# A UTF-8 whitespace character starts with a byte <= 0x20 or with one of these lead bytes.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PIECE = "doc_id long, ticket long, piece int, start long, length long, ids binary"


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id` and split the token ids into chunks.

    Returns one (doc_id, ticket, piece, start, length, ids) row per chunk. Only documents longer than
    `capacity` tokens are split, and every chunk is full except possibly the first. `piece` is the
    zero-based chunk index and `start` is the chunk's token offset within the document.

    `tokenizer_path` points to a `tokenizers` JSON file on any file system Spark can read. The
    tokenizer adds no special tokens. Null text is treated as empty and produces only `end_id`. Each
    row is a separate document, even if its id is null or duplicated. `ticket` is a hash used to
    distribute documents; it differs between duplicate rows and is stable when a retried task
    receives its rows in a different order.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    directory, filename = os.path.split(tokenizer_path)
    # Safe to broadcast: a tokenizer's size depends on its vocabulary, not on the corpus.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Folder(spark, directory or ".").read_file(filename)}
    )
    schema = to_arrow_schema(StructType.fromDDL(_PIECE))
    end_id_bytes = np.array(end_id, ID).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        hash_counts = Counter()
        for batch in batches:
            for rows in slice_by_cost(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BYTES_AT_ONCE
            ):
                chunks = []
                for doc_id, ids in zip(
                    batch["doc_id"][rows].to_pylist(),
                    encoder.encode(batch["text"][rows]),
                ):
                    doc_hash = _compute_document_hash(doc_id, ids, hash_counts)
                    chunks += [
                        (doc_id, doc_hash, *chunk)
                        for chunk in _pieces(ids + end_id_bytes, capacity)
                    ]
                yield pa.record_batch(list(zip(*chunks)), schema)
            # The word cache is reallocated as it grows, and Arrow's pool would otherwise retain the old buffers.
            pa.default_memory_pool().release_unused()

    return documents.select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text")
    ).mapInArrow(tokenize_partition, _PIECE)


def _compute_document_hash(doc_id: int | None, ids: bytes, hash_counts: Counter) -> int:
    content_hash = xxh64_intdigest(ids, xxh64_intdigest(repr(doc_id).encode()))
    hash_counts[content_hash] += 1
    salt = (
        b"%d %d" % (TaskContext.get().partitionId(), hash_counts[content_hash])
        if hash_counts[content_hash] > 1
        else b""
    )
    return xxh64_intdigest(salt, content_hash) >> 1


def _pieces(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, bytes]]:
    num_tokens = len(ids) // ID.itemsize
    boundaries = [
        0,
        *range(num_tokens % capacity or capacity, num_tokens + 1, capacity),
    ]
    for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
        yield chunk_index, start, stop - start, ids[
            start * ID.itemsize : stop * ID.itemsize
        ]


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word, making it several times faster on prose.

    Byte-level BPE never merges across the boundary before a word's leading space, so a text's ids
    are the concatenation of its words' ids. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not any(
                token.lstrip or token.rstrip or re.search("[^!-~]", token.content)
                for token in added_tokens
            )
        )
        # In a byte-level vocabulary, each character of a token represents one byte.
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        if not self._by_word:
            return self._encode_whole(texts)
        text_offsets, data = _get_arrow_buffers(texts.cast(pa.string()), np.int32)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _strings_from_buffers(word_offsets, data).dictionary_encode()
        id_offsets, ids = _get_arrow_buffers(
            self._ids_of(words.dictionary).take(words.indices), np.int64
        )
        return [
            ids[start:stop].tobytes()
            for start, stop in pairwise(
                id_offsets[np.searchsorted(word_offsets, text_offsets)]
            )
        ]

    def _ids_of(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        if len(self._words) > CACHED_WORDS or self._ids.nbytes > CACHED_ID_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        # Building the hash table from this batch's words is much cheaper than building it from the whole cache.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        if len(new_words):
            updated_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                updated_ids,
            )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """Encode each run of words as a single text, then split the ids per word by byte offset."""
        word_offsets, data = _get_arrow_buffers(words, np.int32)
        continues_run = _word_start_mask(data)[word_offsets] & (
            np.diff(word_offsets, append=0) > 1
        )
        continues_run[::_WORDS_PER_CALL] = False
        ids = b"".join(
            self._encode_whole(
                _strings_from_buffers(word_offsets[~continues_run], data)
            )
        )
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, ID)])
        id_offsets = np.searchsorted(token_ends, word_offsets, "right") * ID.itemsize
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(words),
            [None, pa.py_buffer(id_offsets), pa.py_buffer(ids)],
        )

    def _encode_whole(self, texts: pa.StringArray) -> list[bytes]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID).tobytes() for (encoding,) in encodings]


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag each space followed by a byte that cannot start whitespace. Includes an entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = ~_MAY_BEGIN_SPACE[data[space_indices + 1]]
    return mask


def _get_arrow_buffers(
    values: pa.Array, offset_type: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's zero-based offsets, including the end offset, and a zero-copy view of its data."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, offset_type, values.offset + len(values) + 1
    )[values.offset :]
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _strings_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
