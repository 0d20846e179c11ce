"""Pack integer arrays into binary values, for data too fine-grained to shuffle as rows."""

import numpy as np
import pyarrow as pa
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so that small values compress well."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    entropy_only = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=6
    )
    stream = zstandard.ZstdCompressor(compression_params=entropy_only).compressobj(
        planes.size
    )
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress a column of packed values into one concatenated integer array, skipping nulls."""
    blocks = [zstandard.decompress(packed.as_buffer()) for packed in column.drop_null()]
    values = [
        np.frombuffer(block, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
        for block in blocks
    ]
    return np.concatenate(values) if values else np.empty(0, np.int64)


def packed_row(**columns: np.ndarray) -> dict[str, list[bytes]]:
    """Build a single row with each column packed into one binary value."""
    return {name: [pack(values)] for name, values in columns.items()}
