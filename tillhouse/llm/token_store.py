"""Store a corpus as a single stream of token ids in binary files, with random access to any token.

Each task attempt writes ``addressable_codes`` files under unique names, and Spark then commits a manifest that
lists them. Readers use only the manifest, so they never see files from failed or duplicate attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillhouse.filesystem import FileSystem, literal_path
from tillhouse.llm.addressable_codes import (
    CHUNK_WIDTHS,
    TokenFileReader,
    validate_chunk_widths,
    encode_file,
)
from tillhouse.llm.arrays import iter_bounded_ranges, pack_token_ids, to_utf8_buffers
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals_by_slice
from tillhouse.runtime import scratch_space

TEXT_BYTES_PER_FILE = 12 << 20

_TOKENS_PER_READ = 1 << 19
_TOKENS_PER_PAGE = 1 << 22


@dataclass(frozen=True)
class TokenStore:
    """Token files under ``folder``, which executors must be able to access through PyArrow (file, HDFS, S3, GCS)."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        vocabulary: Vocabulary,
        chunk_widths: Sequence[int] = CHUNK_WIDTHS,
        text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    ) -> None:
        """Tokenize and write every ``(doc_id, text)`` row in ascending ``doc_id`` order. The folder must not exist.

        A null or empty text is encoded as just the end-of-document id, and an oversized text gets its own file.
        Null ids sort last. Rows with duplicate ids are all written, ordered by a hash of the text. Other columns
        are ignored, and empty input produces a store with no token files.
        """
        validate_chunk_widths(chunk_widths)
        filesystem = FileSystem(self.spark, self.folder)
        if filesystem.exists(self.folder):
            raise FileExistsError(f"{self.folder} already exists")
        filesystem.make_folder(f"{self.folder}/tokens")
        tokens_uri = self._location()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, folder = fs.FileSystem.from_uri(tokens_uri)
            for batch in batches:
                for start, end in iter_bounded_ranges(
                    to_utf8_buffers(batch["text"])[1], text_bytes_per_file
                ):
                    ids, offsets = vocabulary.encode(batch["text"][start:end])
                    file_name = f"{uuid.uuid4().hex}.dac"
                    with arrow_fs.open_output_stream(f"{folder}/{file_name}") as sink:
                        sink.writelines(
                            encode_file(
                                batch["doc_id"][start:end], ids, offsets, chunk_widths
                            )
                        )
                    yield pa.record_batch(
                        {
                            "file": [file_name],
                            "n_documents": [end - start],
                            "n_tokens": [len(ids)],
                        }
                    )

        sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
        rows = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        file_stats = sorted_rows.mapInArrow(
            write_files, "file string, n_documents long, n_tokens long"
        ).withColumns(
            {"task": spark_partition_id(), "turn": monotonically_increasing_id()}
        )
        with scratch_space(self.spark) as scratch:
            file_offsets = with_running_totals_by_slice(
                scratch.keep(file_stats), "task", ["turn"], ["n_tokens"]
            )
            manifest = file_offsets.selectExpr(
                "file", "n_tokens_before AS start", "n_tokens", "n_documents"
            )
            manifest.write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return ``(file, start, n_tokens, n_documents)``, where ``start`` is the file's token offset in the stream."""
        schema = "file string, start long, n_tokens long, n_documents long"
        return self.spark.read.schema(schema).parquet(
            literal_path(f"{self.folder}/manifest")
        )

    def documents(self) -> DataFrame:
        """Read ``(doc_id, start, n_tokens, ids)`` from the files; ``ids`` holds little-endian 32-bit integers."""
        tokens_uri = self._location()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrow_fs, folder = fs.FileSystem.from_uri(tokens_uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with arrow_fs.open_input_file(f"{folder}/{entry['file']}") as source:
                    yield from _iter_document_batches(
                        TokenFileReader(source), entry["start"]
                    )

        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = self.manifest().repartition(n_partitions)
        return repartitioned.mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``(position, token_id)`` for each row whose ``position`` is within the token stream."""
        tokens_uri = self._location()

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, folder = fs.FileSystem.from_uri(tokens_uri)
            for batch in batches:
                token_ids = []
                for file_name, file_rows in groupby(
                    batch.to_pylist(), lambda row: row["file"]
                ):
                    with arrow_fs.open_input_file(f"{folder}/{file_name}") as source:
                        reader = TokenFileReader(source)
                        token_ids += [
                            int(reader.tokens(row["position"] - row["start"])[0])
                            for row in file_rows
                        ]
                yield pa.record_batch(
                    {
                        "position": batch["position"],
                        "token_id": pa.array(token_ids, pa.int64()),
                    }
                )

        pages_expr = f"explode(sequence(start DIV {_TOKENS_PER_PAGE}, (start + n_tokens - 1) DIV {_TOKENS_PER_PAGE}))"
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position DIV {_TOKENS_PER_PAGE} AS page"
        )
        candidates = lookup_join(
            requested, self.manifest().withColumn("page", expr(pages_expr)), "page"
        )
        matched = candidates.filter(
            "position >= start AND position < start + n_tokens"
        ).sortWithinPartitions("position")
        return matched.mapInArrow(look_up_tokens, "position long, token_id long")

    def _location(self) -> str:
        """Ship the library to the executors and return the PyArrow URI that tasks use to access the token files."""
        ship_library(self.spark)
        return FileSystem(self.spark, self.folder).arrow_uri(f"{self.folder}/tokens")


def _iter_document_batches(
    reader: TokenFileReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    for start, end in iter_bounded_ranges(reader.offsets, _TOKENS_PER_READ):
        offsets = reader.offsets[start : end + 1]
        columns = {
            "doc_id": reader.doc_ids[start:end],
            "start": file_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack_token_ids(
                reader.tokens(offsets[0], offsets[-1] - offsets[0]),
                offsets - offsets[0],
            ),
        }
        yield pa.record_batch(columns)
