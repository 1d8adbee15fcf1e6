"""Raw byte I/O for large files using Spark's text reader and writer, so it works on any file system Spark supports."""

import io
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.llm.arrays import Lists
from stockloom.sources.filesystem import SharedPath

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

# Input bytes per decompression call. Deflate data can expand by a factor of about 1000.
SLICE_BYTES = 1 << 13
RENAME_THREADS = 16

# The no-op codec and the config keys for its file extension. Hadoop's shaded client uses a relocated key.
PASS_THROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
SUFFIX_SETTINGS = (
    "io.compress.passthrough.extension",
    "org.apache.hadoop.shaded.io.compress.passthrough.extension",
)


def gzip_members(blocks: Iterable[bytes]) -> bytes:
    """Compress each block as a separate gzip member, in the format ``write_members`` expects.

    The text writer always appends a separator to each row. A member ends with the high byte of its uncompressed size,
    which is zero under 16 MB, so the final byte is dropped and the NUL separator restores it. If the last block is
    larger, an empty member is appended first.
    """
    members = [zlib.compress(block, zlib.Z_BEST_SPEED, GZIP_WINDOW) for block in blocks]
    if members[-1][-1]:
        members.append(zlib.compress(b"", wbits=GZIP_WINDOW))
    return b"".join(members)[:-1]


def write_members(df: DataFrame, folder: str, suffix: str, rows_per_file: int) -> None:
    """Write the ``members`` column to a new folder, then rename the files to end in ``suffix`` after Spark commits."""
    raw_df = df.select(col("members").cast("string"))
    raw_df.write.option("maxRecordsPerFile", rows_per_file).text(
        folder, compression="none", lineSep="\0"
    )

    def rename_file(name: str) -> None:
        SharedPath(df.sparkSession, f"{folder}/{name}").move_to(
            f"{folder}/{name.removesuffix('.txt')}{suffix}"
        )

    part_files = [
        name
        for name in SharedPath(df.sparkSession, folder).children()
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(RENAME_THREADS) as pool:
        list(pool.map(rename_file, part_files))


def read_raw_lines(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Read files ending in ``suffix`` as LF-delimited bytes, for ``iter_file_streams`` to consume in the same stage.

    Hadoop's pass-through codec stops Spark from decompressing or splitting them, so each is read in order, unmodified.
    """
    options = {
        "io.compression.codecs": PASS_THROUGH_CODEC,
        **dict.fromkeys(SUFFIX_SETTINGS, suffix),
    }
    lines = spark.read.options(**options).text(
        path, lineSep="\n", pathGlobFilter=f"*{suffix}"
    )
    return lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("value").cast("binary").alias("line"),
    )


def iter_file_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, "PlainStream"]]:
    """Yield (path, stream) for each file in a ``read_raw_lines`` partition. A stream buffers one batch at a time."""
    for (path, size), chunks in groupby(_iter_chunks(batches), itemgetter(0)):
        yield path, PlainStream(_iter_slices(map(itemgetter(1), chunks), size))


class PlainStream(io.RawIOBase):
    """A readable stream over a file's contents that transparently decompresses gzip."""

    def __init__(self, slices: Iterator[bytes]):
        first = next(slices, b"")
        self._is_gzipped = first.startswith(GZIP_MAGIC)
        slices = chain([first], slices)
        self._pieces = filter(
            None, self._inflated(slices) if self._is_gzipped else slices
        )
        self._pending = memoryview(b"")
        self._position = 0
        self._members = deque()

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._pending or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(chunk))
        buffer[:n_bytes], self._pending = chunk[:n_bytes], chunk[n_bytes:]
        self._position += n_bytes
        return n_bytes

    def file_offset(self, position: int) -> int | None:
        """Map a stream ``position`` to a seekable file offset, or return None if it falls inside a gzip member.

        Positions must be non-decreasing across calls.
        """
        if not self._is_gzipped:
            return position
        start = offset = None
        while self._members and self._members[0][0] <= position:
            start, offset = self._members.popleft()
        return offset if start == position else None

    def _inflated(self, slices: Iterator[bytes]) -> Iterator[bytes]:
        decompressor, bytes_read = None, 0
        for data in slices:
            bytes_read += len(data)
            while data := (data if decompressor else data.lstrip(b"\0")):
                if decompressor is None:
                    decompressor = zlib.decompressobj(GZIP_WINDOW)
                    self._members.append((self._position, bytes_read - len(data)))
                yield decompressor.decompress(data)
                data = decompressor.unused_data
                decompressor = None if decompressor.eof else decompressor
        if decompressor:
            raise EOFError("its last gzip member is cut off")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        offsets, data = Lists.of_bytes(
            pc.binary_join_element_wise(batch["line"], b"", b"\n")
        )
        for path, (start, stop) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield (path, batch["file_size"][start].as_py()), data[
                offsets[start] : offsets[stop]
            ]


def _iter_slices(chunks: Iterator[np.ndarray], size: int) -> Iterator[bytes]:
    """Yield byte slices truncated to the file's ``size``, the only way to tell if it had a trailing line feed."""
    for chunk in chunks:
        chunk, size = chunk[:size], size - len(chunk)
        yield from (
            chunk[start : start + SLICE_BYTES].tobytes()
            for start in range(0, len(chunk), SLICE_BYTES)
        )
