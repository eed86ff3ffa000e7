"""Store a corpus as binary files of token ids, with random access by token position.

Documents are stored in ascending ``doc_id`` order in shards of bounded size, which the executors
write and read. A Parquet manifest lists the shards and their start positions. The shard layout is::

    8 bytes MAGIC, i64 number of documents n, n i64 doc ids, n + 1 i64 positions within the shard,
    the ids as a directly addressable code (`wordvote.llm.dac`)

Every task attempt writes to unique file names and only files listed in the manifest are read, so a
lost executor or a speculative task cannot corrupt the output. The output may be on any file system
supported by both Spark and ``pyarrow.fs``.

See `wordvote.llm.documents` for how malformed rows are handled. An empty text is stored as just the
end id.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordvote.llm import dac
from wordvote.llm.documents import select_document_texts
from wordvote.llm.encoding import sanitize_text, load_encoder
from wordvote.operators.lookup import Lookup
from wordvote.operators.ranking import with_running_totals
from wordvote.ragged import Ragged, run_start_mask, lengths_to_offsets
from wordvote.sources import storage
from wordvote.sources.folders import open_tree
from wordvote.sources.versions import publish, resolve_read_path
from wordvote.tasks import Batches, Columns, map_partitions, split_batches

MAGIC = b"WVDAC\x00\x00\x01"
SHARD_TOKENS = 2**24

_TOKENS_PER_BATCH = 2**18
_POSITIONS_PER_RANGE = 2**24


@dataclass(frozen=True)
class TokenFiles:
    """Token shards. ``manifest`` has file, first_doc_id, n_docs, n_tokens, n_bytes and start."""

    manifest: DataFrame
    shards: _ShardFolder

    def documents(self) -> DataFrame:
        """Return one row per document: doc_id, start, n_tokens and ids (little-endian uint32)."""
        n_partitions = self.manifest.sparkSession.sparkContext.defaultParallelism * 4
        return map_partitions(
            self.manifest.select("file", "start").repartitionByRange(
                n_partitions, "start"
            ),
            partial(_read_documents, shards=self.shards),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position``, dropping those out of range."""
        first = F.col("start")
        last = F.col("start") + F.col("n_tokens") - 1
        position = F.col("position").cast("long")
        range_ids = [
            F.floor(col / _POSITIONS_PER_RANGE) for col in (first, last, position)
        ]
        shards_by_range = (
            self.manifest.withColumn(
                "range", F.explode(F.sequence(range_ids[0], range_ids[1]))
            )
            .groupBy("range")
            .agg(F.collect_list(F.struct("file", "start", "n_tokens")).alias("shards"))
        )
        requested = positions.select(
            position.alias("position"), range_ids[2].alias("range")
        ).distinct()
        candidates = (
            Lookup.of(shards_by_range, "range")
            .join(requested)
            .select("position", F.inline("shards"))
        )
        return map_partitions(
            candidates.where(position.between(first, last)).orderBy("position"),
            partial(_read_tokens, shards=self.shards),
            "position long, token_id long",
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    overwrite: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Encode every document, append ``end_id`` and publish the files.

    A shard is closed soon after it reaches ``shard_tokens``; documents never span shards.
    """
    spark = docs.sparkSession
    texts = (
        select_document_texts(docs)
        .withColumn("text", sanitize_text("text"))
        .orderBy("doc_id")
    )
    with publish(spark, path, overwrite) as folder:
        storage.make_folder(spark, f"{folder}/shards")
        write_partition = partial(
            _write_shards,
            shards=_ShardFolder(*open_tree(spark, f"{folder}/shards")),
            tokenizer=tokenizer,
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        shard_metadata = map_partitions(
            texts,
            write_partition,
            "file string, first_doc_id long, n_docs long, n_tokens long, n_bytes long",
        )
        manifest = with_running_totals(
            shard_metadata, [], ["first_doc_id"], {"start": "n_tokens"}
        )
        manifest = manifest.withColumn("start", F.col("start") - F.col("n_tokens"))
        manifest.write.parquet(f"{folder}/manifest")
    return open_token_files(spark, folder)


def open_token_files(spark: SparkSession, path: str) -> TokenFiles:
    """Open the current version of the `write_token_files` output at ``path``."""
    folder = resolve_read_path(spark, path)
    shards = _ShardFolder(*open_tree(spark, f"{folder}/shards"))
    return TokenFiles(spark.read.parquet(f"{folder}/manifest"), shards)


class Shard:
    """An open shard file; ``ids[i]`` is its i-th token. Usable in a training loop without Spark."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(16, 0)
        if header[:8] != MAGIC:
            raise ValueError("not a shard of token ids")
        self._file = file
        self._n_docs = int.from_bytes(header[8:], "little")
        self.ids = dac.Reader(file.read_at, 24 + 16 * self._n_docs)

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and token offsets (each document's start, then the final end)."""
        index = np.frombuffer(self._file.read_at(8 + 16 * self._n_docs, 16), "<i8")
        return index[: self._n_docs], index[self._n_docs :]


@dataclass(frozen=True)
class _ShardFolder:
    file_system: fs.FileSystem
    path: str

    def write(
        self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray
    ) -> Columns:
        name = f"{doc_ids[0]:020d}-{uuid.uuid4().hex[:12]}.dac"
        index = np.concatenate(
            [[len(doc_ids)], doc_ids, lengths_to_offsets(lengths)]
        ).astype("<i8")
        with self.file_system.open_output_stream(f"{self.path}/{name}") as file:
            n_bytes = file.write(MAGIC + index.tobytes()) + sum(
                map(file.write, dac.encode(ids))
            )
        return {
            "file": [name],
            "first_doc_id": doc_ids[:1],
            "n_docs": [len(doc_ids)],
            "n_tokens": [len(ids)],
            "n_bytes": [n_bytes],
        }

    @contextmanager
    def open(self, name: str) -> Iterator[Shard]:
        with self.file_system.open_input_file(f"{self.path}/{name}") as file:
            yield Shard(file)


def _write_shards(
    batches: Batches,
    shards: _ShardFolder,
    tokenizer: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Columns]:
    buffer, n_buffered_tokens = [], 0
    for batch in split_batches(batches, n_bytes=min(shard_tokens, 2**20)):
        ids = load_encoder(tokenizer).encode(batch["text"]).ending_in(end_id)
        buffer.append((batch["doc_id"].to_numpy().copy(), ids.lengths, ids.values))
        n_buffered_tokens += len(ids.values)
        if n_buffered_tokens >= shard_tokens:
            yield shards.write(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered_tokens = [], 0
    if buffer:
        yield shards.write(*map(np.concatenate, zip(*buffer)))


def _read_documents(batches: Batches, shards: _ShardFolder) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with shards.open(entry["file"]) as shard:
            doc_ids, offsets = shard.index()
            batch_starts = np.flatnonzero(
                run_start_mask(offsets[:-1] // _TOKENS_PER_BATCH)
            )
            for first, stop in pairwise([*batch_starts, len(doc_ids)]):
                bounds = offsets[first : stop + 1]
                ids = Ragged(
                    shard.ids.between(int(bounds[0]), int(bounds[-1])),
                    bounds - bounds[0],
                )
                yield {
                    "doc_id": doc_ids[first:stop],
                    "start": entry["start"] + bounds[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_binary(),
                }


def _read_tokens(batches: Batches, shards: _ShardFolder) -> Iterator[Columns]:
    for batch in batches:
        starts = batch["start"].to_numpy()
        positions = batch["position"].to_numpy()
        for first, stop in pairwise(
            [*np.flatnonzero(run_start_mask(starts)), len(batch)]
        ):
            with shards.open(batch["file"][first].as_py()) as shard:
                offsets = (positions[first:stop] - starts[first]).tolist()
                tokens = [shard.ids[offset] for offset in offsets]
            yield {"position": positions[first:stop], "token_id": tokens}
