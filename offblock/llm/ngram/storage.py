"""Serialize arrays to memory-mappable files and compact shuffle messages."""

import posixpath
import struct
from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

NamedArrays = Mapping[str, np.ndarray]

_SHAPE_HEADER = struct.Struct("<II")

# Each value is serialized in three bytes. Values that do not fit are replaced by the escape
# sentinel and appended at full width.
_WIDTH, _ESCAPE = 3, 2**24 - 1


def write_arrays(uri: str, arrays: NamedArrays) -> None:
    """Write 1-D arrays to an uncompressed Arrow file.

    The file is written to a temporary path and then renamed, so task retries are safe.
    """
    filesystem, path = _locate(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    filesystem.create_dir(posixpath.dirname(path))
    tmp_path = f"{path}.{uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(tmp_path, path)


def load_arrays(uri: str) -> NamedArrays:
    """Load arrays from a file, memory-mapping it if locally mounted, else reading it in full."""
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as source:
        batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def serialize_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers, splitting each row into byte planes."""
    clipped = np.minimum(matrix, _ESCAPE).astype(np.uint32)
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [_SHAPE_HEADER.pack(*matrix.shape)]
    for row in clipped:
        for byte_idx in range(_WIDTH):
            chunks.append(compressor.compress((row >> 8 * byte_idx).astype(np.uint8)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    chunks += [
        compressor.compress(matrix[clipped == _ESCAPE].astype("<i8")),
        compressor.flush(),
    ]
    return b"".join(chunks)


def deserialize_matrix(message: bytes) -> np.ndarray:
    """Decode a matrix encoded by `serialize_matrix`."""
    num_rows, num_cols = _SHAPE_HEADER.unpack_from(message)
    payload = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(message[_SHAPE_HEADER.size :])
    )
    planes = np.ndarray((num_rows, _WIDTH, num_cols), np.uint8, payload)
    clipped = sum(
        planes[:, byte_idx].astype(np.uint32) << 8 * byte_idx
        for byte_idx in range(_WIDTH)
    )
    matrix = clipped.astype(np.int64)
    matrix[clipped == _ESCAPE] = np.frombuffer(payload, "<i8", offset=planes.size)
    return matrix


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path
