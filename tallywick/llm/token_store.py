"""A token id store that compresses each document independently with a shared Zstandard dictionary.

Short documents compress poorly on their own. The shared dictionary improves the compression ratio while preserving
random access to individual documents. A store is a directory containing these files:

``dictionary.zstd``
    The dictionary, trained on the id arrays of a sample of short documents.
``shard-*.bin``
    One Zstandard frame per document, in ascending ``doc_id`` order within and across shards. A frame holds
    little-endian unsigned 16-bit ids (32-bit if the vocabulary requires it) and a checksum.
``shard-*.idx``
    The dictionary's SHA-256, followed by one ``INDEX_ENTRY`` per document.
``manifest.json``
    The dictionary's SHA-256, the id dtype and the ordered list of shards. It is written last and lists only files
    from successful task attempts, so orphaned files from a lost executor are never read.

Tasks open the files directly. The directory may be on a shared mount, HDFS, S3, GCS or Azure storage; see
``task_files``.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, octet_length, shiftright

from tallywick.llm.arrays import (
    groups,
    lengths_to_offsets,
    pack_binary,
    stretches,
    slice_text_batches,
    unpack_binary,
)
from tallywick.llm.corpus import repartition_by_group, lot, select_document_texts
from tallywick.llm.task_files import TaskFolder, create_task_folder
from tallywick.llm.tokens import Encoder, Vocabulary, worker_encoder
from tallywick.sources.filesystem import Location

# ``offset`` and ``n_bytes`` locate the frame; ``start`` is the document's token offset within its shard.
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<u4"),
        ("n_bytes", "<u4"),
    ]
)
DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids binary, stored_bytes bigint"
)

# Maximum size of a document used for dictionary training.
SHORT_DOCUMENT_BYTES = 4_096
# Cap the shard count to bound the manifest size. Past this limit, shards get larger instead.
MAX_SHARDS = 2**16
_DIGEST_BYTES = 32
_READ_TOKENS = 2**20


def _train_dictionary(
    texts_df: DataFrame, vocabulary: Vocabulary, share: float, limit: int, size: int
) -> bytes:
    """Train a dictionary on at most ``limit`` short documents, sampled with fraction ``share``."""
    candidates_df = texts_df.filter(
        (lot("doc_id") < share) & (octet_length("text") <= SHORT_DOCUMENT_BYTES)
    )
    sample = (
        candidates_df.orderBy(lot("doc_id"))
        .limit(limit)
        .toArrow()["text"]
        .combine_chunks()
    )
    id_arrays = pack_binary(*Encoder(vocabulary).encode(sample)).to_pylist()
    content = b"".join(id_arrays)
    # Training needs input several times the dictionary size. Use a smaller sample as a raw-content dictionary.
    if len(content) < 4 * size or len(id_arrays) < 16:
        return content[:size].ljust(8, b"\0")
    return zstandard.train_dictionary(size, id_arrays, k=256, d=6).as_bytes()


def _compress(
    encoder: Callable[[], Encoder],
    dictionary: bytes,
    level: int,
    borders: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for batch in slice_text_batches(batches):
        ids, offsets = encoder().encode(batch["text"])
        yield pa.record_batch(
            {
                "shard": np.searchsorted(borders, batch["doc_id"].to_numpy()).astype(
                    np.int32
                ),
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "frame": pa.array(
                    map(compressor.compress, np.split(ids, offsets[1:-1])), pa.binary()
                ),
            }
        )


def _write_shards(
    folder: TaskFolder, digest: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each shard under a name unique to the task attempt, and yield its summary row."""
    for shard, shard_batches in groups(batches, "shard"):
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        n_documents = 0
        n_tokens = 0
        with folder.writer(f"{name}.bin") as data_file, folder.writer(
            f"{name}.idx"
        ) as index_file:
            index_file.write(digest)
            for batch in shard_batches:
                data, offsets = unpack_binary(batch["frame"])
                starts = n_tokens + lengths_to_offsets(batch["n_tokens"].to_numpy())
                fields = (
                    batch["doc_id"],
                    starts[:-1],
                    data_file.tell() + offsets[:-1],
                    batch["n_tokens"],
                    np.diff(offsets),
                )
                index_file.write(np.rec.fromarrays(fields, INDEX_ENTRY).tobytes())
                data_file.write(data)
                n_documents, n_tokens, last_id = (
                    n_documents + len(batch),
                    int(starts[-1]),
                    batch["doc_id"][-1].as_py(),
                )
        summary = {
            "name": name,
            "last_id": last_id,
            "n_documents": n_documents,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([summary])


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shard_documents: int = 10_000,
    sample_documents: int = 2_000,
    dictionary_bytes: int = 64 * 2**10,
    level: int = 3,
    filesystem: FileSystem | None = None,
) -> "TokenStore":
    """Tokenize ``docs`` (``doc_id, text``) into a new store. An empty or null text is stored as just the EOS id.

    Documents are compressed map-side, so only compressed frames are shuffled. Shards are id ranges of about
    ``shard_documents`` documents, computed from the id column alone. The dictionary is trained on at most
    ``sample_documents``. A path that tasks cannot access, directly or through ``filesystem``, is rejected before any
    text is read.

    Rows with a null id are dropped, ids are deduplicated, and other columns are not read. Empty input gives an empty
    store.
    """
    spark = docs.sparkSession
    folder = Location(docs.sparkSession, path)
    shard_folder = create_task_folder(folder, filesystem)
    texts_df = select_document_texts(docs)
    n_documents = max(texts_df.count(), 1)
    n_shards = min(math.ceil(n_documents / shard_documents), MAX_SHARDS)
    quantiles = (np.arange(1, n_shards) / n_shards).tolist()
    shard_bounds = np.array(
        texts_df.approxQuantile("doc_id", quantiles, 0.1 / n_shards)
        if quantiles
        else []
    )

    sample_fraction = 2 * sample_documents / n_documents
    dictionary = _train_dictionary(
        texts_df, vocabulary, sample_fraction, sample_documents, dictionary_bytes
    )
    digest = hashlib.sha256(dictionary).digest()
    (folder / "dictionary.zstd").write_bytes(dictionary)

    compress = partial(
        _compress, worker_encoder(spark, vocabulary), dictionary, level, shard_bounds
    )
    frames_df = texts_df.mapInArrow(
        compress, "shard int, doc_id bigint, n_tokens bigint, frame binary"
    )
    sorted_df = repartition_by_group(frames_df, n_shards, "shard", "doc_id")
    write = partial(_write_shards, shard_folder, digest)
    shards = sorted_df.mapInArrow(
        write, "name string, last_id bigint, n_documents bigint, n_tokens bigint"
    ).toArrow()
    manifest = {
        "dictionary_sha256": digest.hex(),
        "dtype": vocabulary.dtype,
        "end_id": vocabulary.end_id,
        "shards": shards.sort_by("name").to_pylist(),
    }
    (folder / "manifest.json").write_atomically(json.dumps(manifest))
    return TokenStore.open(spark, path, filesystem)


def _read_shards(
    folder: TaskFolder, dictionary: bytes, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress the documents listed in each shard row's ``wanted`` column, or all of them if it is absent."""
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with folder.reader(f"{shard['name']}.idx") as index_file:
            if index_file.read(_DIGEST_BYTES) != hashlib.sha256(dictionary).digest():
                raise ValueError(
                    f"{shard['name']} was compressed with another dictionary"
                )
            entries = np.frombuffer(index_file.read(), INDEX_ENTRY)
        if "wanted" in shard:
            entries = entries[np.isin(entries["doc_id"], shard["wanted"])]
        with folder.reader(f"{shard['name']}.bin") as data_file:
            for rows in stretches(
                lengths_to_offsets(entries["n_tokens"]), _READ_TOKENS
            ):
                chunk = entries[rows]
                ids = np.frombuffer(
                    b"".join(
                        map(
                            decompressor.decompress,
                            _read_indexed_frames(data_file, chunk),
                        )
                    ),
                    dtype,
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].copy(),
                        "start": shard["start"] + chunk["start"],
                        "n_tokens": chunk["n_tokens"].astype(np.int64),
                        "ids": pack_binary(
                            ids.astype("<u4"), lengths_to_offsets(chunk["n_tokens"])
                        ),
                        "stored_bytes": chunk["n_bytes"].astype(np.int64),
                    }
                )


def _read_indexed_frames(
    data_file: pa.NativeFile, entries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the frames for the given index entries, coalescing adjacent frames into a single read."""
    ends = entries["offset"] + entries["n_bytes"]
    for run in np.split(
        entries, np.flatnonzero(entries["offset"][1:] != ends[:-1]) + 1
    ):
        offsets = lengths_to_offsets(run["n_bytes"])
        yield from np.split(
            np.frombuffer(data_file.read_at(offsets[-1], run["offset"][0]), np.uint8),
            offsets[1:-1],
        )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a committed token store.

    Documents are returned with ``DOCUMENT_SCHEMA``: ``start`` is the document's token offset within the whole store,
    and ``ids`` holds little-endian unsigned 32-bit integers, ending with the EOS id.
    """

    spark: SparkSession
    folder: TaskFolder
    dictionary: bytes
    manifest: dict

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, filesystem: FileSystem | None = None
    ) -> "TokenStore":
        """Open a store. Raises if it is incomplete or its dictionary does not match the hash in the manifest."""
        folder = Location(spark, path)
        manifest = json.loads((folder / "manifest.json").read_text())
        dictionary = (folder / "dictionary.zstd").read_bytes()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary of {path} does not have the recorded hash"
            )
        return cls(spark, TaskFolder.at(folder.uri(), filesystem), dictionary, manifest)

    def read(self) -> DataFrame:
        """Read all documents, using one task per shard."""
        return self._decoded(
            self._shards().repartitionById(
                max(len(self.manifest["shards"]), 1), "shard"
            )
        )

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Look up documents by the distinct ids in ``wanted.doc_id``, reading only the matching frames."""
        last_ids = np.array(
            [shard["last_id"] for shard in self.manifest["shards"]], np.int64
        )

        @arrow_udf("int")
        def find_shard(ids: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(last_ids, ids.to_numpy()), pa.int32())

        ids_df = wanted.select(col("doc_id").cast("bigint")).dropna().distinct()
        # Ids missing from the store can skew toward one shard, so bucket by id range to bound each request's size.
        id_bucket = shiftright("doc_id", 20)
        requests_df = ids_df.groupBy(
            find_shard("doc_id").alias("shard"), id_bucket
        ).agg(collect_list("doc_id").alias("wanted"))
        return self._decoded(
            requests_df.select("shard", "wanted").join(self._shards(), "shard")
        )

    def _shards(self) -> DataFrame:
        shards = self.manifest["shards"]
        columns = {
            "shard": np.arange(len(shards), dtype=np.int32),
            "name": pa.array([shard["name"] for shard in shards], pa.string()),
            "start": lengths_to_offsets(
                np.array([shard["n_tokens"] for shard in shards], np.int64)
            )[:-1],
        }
        return self.spark.createDataFrame(pa.table(columns))

    def _decoded(self, shards: DataFrame) -> DataFrame:
        read = partial(
            _read_shards, self.folder, self.dictionary, self.manifest["dtype"]
        )
        return shards.mapInArrow(read, DOCUMENT_SCHEMA)
