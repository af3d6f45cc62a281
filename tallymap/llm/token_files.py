"""Store a tokenized corpus as flat binary files that a training loop can memory-map.

A folder contains ``manifest.json`` and three little-endian arrays for each part listed in it:

- ``<part>.tokens``: the concatenated token ids of the part's documents, as unsigned 16-bit or 32-bit integers;
- ``<part>.offsets``: unsigned 64-bit, each document's start offset in that file, followed by the final end offset;
- ``<part>.documents``: signed 64-bit, each document's id, with the minimum value as the null sentinel.

Parts are ordered by document id. A part's ``base`` is the total token count of the preceding parts, so base plus
offset gives a document's global offset in the corpus. Each task attempt writes to unique file names, and the
manifest is written last, so orphaned files from a lost executor are never read.
"""

import json
import os
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64
from tokenizers import Tokenizer

from tallymap.filesystem import (
    exists,
    resolve_arrow_path,
    open_file,
    qualify_path,
    replacing,
)
from tallymap.llm.frames import (
    BYTES_PER_CHUNK,
    MIN_LONG,
    chunk_slices,
    column,
    share,
    sanitize_text,
)
from tallymap.llm.word_cache import TOKEN_ID, WordCache, find_punctuation_splits
from tallymap.llm.words import NON_WHITESPACE, Words, split_bytes, flatten_bytes
from tallymap.session import get_parallelism

MANIFEST = "manifest.json"
OFFSET = np.dtype("<u8")
DOCUMENT_ID = np.dtype("<i8")
# Remote parts are downloaded in full, so a larger corpus produces more parts rather than larger ones.
PART_BYTES = 2**28


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    tasks: int | None = None,
    part_bytes: int = PART_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> dict:
    """Tokenize all rows, append ``end_id`` to each, write them to ``folder`` in id order and return the manifest.

    A null or empty text produces only the end id. Null ids sort first, and rows that share an id are all written,
    ordered by text hash. Raises ``FileExistsError`` if the folder already has a manifest.

    Each of the ``tasks`` (by default one per shuffle partition) writes a range of ids. It rolls over to a new part
    once the current part's three files total ``part_bytes``. Documents are never split across parts.

    ``by_word`` tokenizes each distinct word once, which is many times faster. It gives the same ids for tokenizers
    that drop whitespace and split letters from punctuation, and must not be used with other tokenizers.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files.")
    spec = Path(tokenizer_path).read_text(encoding="utf-8")
    token_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(spec).get_vocab().values()) < 2**16
        else "<u4"
    )
    encoder = share(spark, _Encoder(spec, end_id, by_word))

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], min(part_bytes, BYTES_PER_CHUNK))
        )
        for part_idx, first_chunk in enumerate(chunks):
            name = f"part-{TaskContext.get().partitionId():06d}-{part_idx:04d}-{uuid.uuid4().hex}"
            counts = _write_part(
                chain([first_chunk], chunks),
                f"{folder}/{name}",
                encoder.value,
                token_type,
                part_bytes,
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    doc_id = coalesce(column(id_col).cast("bigint"), lit(MIN_LONG))
    keyed_df = docs.select(
        doc_id.alias("id"), sanitize_text(text_col).alias("text")
    ).withColumn("tie", xxhash64("text"))
    sorted_df = keyed_df.repartitionByRange(
        tasks or get_parallelism(spark), "id", "tie"
    ).sortWithinPartitions("id", "tie")
    written_parts = sorted_df.mapInArrow(
        write_parts, "name string, documents bigint, tokens bigint"
    ).collect()
    base_offsets = accumulate((part.tokens for part in written_parts), initial=0)
    part_entries = [
        part.asDict() | {"base": base}
        for part, base in zip(written_parts, base_offsets)
    ]
    manifest = {"token_type": token_type, "end_id": end_id, "parts": part_entries}
    with replacing(f"{folder}/{MANIFEST}") as out:
        out.write(json.dumps(manifest, indent=1).encode())
    return manifest


def read_manifest(folder: str) -> dict:
    """Read the manifest (``token_type``, ``end_id`` and ``parts``) from a folder of token files."""
    with open_file(f"{folder}/{MANIFEST}") as source:
        return json.loads(source.read())


def load_part(
    folder: str, name: str, token_type: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load the tokens, offsets and document ids of one part. Does not require Spark.

    Files on a local or mounted disk are memory-mapped. Remote files cannot be mapped and are downloaded instead.
    """
    filesystem, root = resolve_arrow_path(folder)
    open_array = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    arrays = []
    for suffix, dtype in (
        ("tokens", token_type),
        ("offsets", OFFSET),
        ("documents", DOCUMENT_ID),
    ):
        with open_array(f"{root}/{name}.{suffix}") as source:
            arrays.append(np.frombuffer(source.read_buffer(), dtype))
    return tuple(arrays)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, its global ``start`` offset, ``n_tokens`` and ``packed_ids``.

    ``packed_ids`` contains the token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    folder = qualify_path(spark, folder)
    manifest = read_manifest(folder)
    token_type = manifest["token_type"]
    part_entries = manifest["parts"]

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                *load_part(folder, part["name"], token_type), part["base"]
            )

    parts_df = spark.createDataFrame(
        pa.Table.from_pylist(
            part_entries, pa.schema({"name": pa.string(), "base": pa.int64()})
        )
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    return parts_df.repartition(max(len(part_entries), 1)).mapInArrow(
        read_parts, schema
    )


class _Encoder:
    """Encode texts as token ids with the tokenizers library. Each worker loads the tokenizer lazily."""

    def __init__(self, spec: str, end_id: int, by_word: bool):
        self.spec = spec
        self.end_id = end_id
        self.tokenizer = None
        self.special = [token["content"] for token in json.loads(spec)["added_tokens"]]
        self.cache = WordCache(self._encode_each) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and each text's end offset."""
        if self.cache:
            words = Words(
                texts,
                NON_WHITESPACE,
                find_punctuation_splits(flatten_bytes(texts)[0], self.special),
            )
            ids, offsets = self.cache.token_ids(words.strings, words.bounds)
        else:
            data, offsets = flatten_bytes(
                pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())
            )
            ids = data.view(TOKEN_ID)
            offsets = offsets // TOKEN_ID.itemsize
        return np.insert(ids, offsets[1:], self.end_id), offsets[1:] + np.arange(
            1, len(offsets)
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            # Disable tokenizer threading by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.spec)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID).tobytes() for encoding in encodings]


def _write_part(
    chunks: Iterator[pa.RecordBatch],
    path_prefix: str,
    encoder: _Encoder,
    token_type: str,
    target_bytes: int,
) -> dict:
    """Write chunks until ``target_bytes`` is reached, leaving the rest unconsumed. Return document and token counts."""
    counts = {"documents": 0, "tokens": 0}
    with (
        replacing(f"{path_prefix}.tokens") as tokens_file,
        replacing(f"{path_prefix}.offsets") as offsets_file,
        replacing(f"{path_prefix}.documents") as documents_file,
    ):
        bytes_written = offsets_file.write(np.zeros(1, OFFSET).tobytes())
        for chunk in chunks:
            ids, end_offsets = encoder.encode(chunk["text"])
            bytes_written += tokens_file.write(ids.astype(token_type).tobytes())
            bytes_written += offsets_file.write(
                (counts["tokens"] + end_offsets).astype(OFFSET).tobytes()
            )
            bytes_written += documents_file.write(
                chunk["id"].to_numpy().astype(DOCUMENT_ID).tobytes()
            )
            counts["tokens"] += len(ids)
            counts["documents"] += len(chunk)
            if bytes_written >= target_bytes:
                break
    return counts


def _read_part(
    tokens: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, base: int
) -> Iterator[pa.RecordBatch]:
    offsets, start = offsets.view(np.int64), 0
    while start < len(doc_ids):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + BYTES_PER_CHUNK)),
            len(doc_ids),
        )
        bounds = offsets[start : stop + 1]
        ids = doc_ids[start:stop]
        packed_ids = split_bytes(
            tokens[bounds[0] : bounds[-1]].astype(TOKEN_ID),
            (bounds - bounds[0]) * TOKEN_ID.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(ids, mask=ids == MIN_LONG),
                "start": base + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "packed_ids": packed_ids.cast(pa.binary()),
            }
        )
        start = stop
