"""Write-once array files on shared storage, with zero-copy reads from tasks."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from topicloom.sources.task_files import create, read_file_buffer


def write_arrays(path: str, arrays: Iterable[np.ndarray]) -> None:
    with create(path) as file:
        for array in arrays:
            pa.ipc.write_tensor(pa.Tensor.from_numpy(np.ascontiguousarray(array)), file)
            file.write(bytes(_alignment_padding(file)))


def read_arrays(path: str) -> list[np.ndarray]:
    """Read all arrays from a file in order. The returned arrays are read-only."""
    reader = pa.BufferReader(read_file_buffer(path))
    arrays = []
    while reader.tell() < reader.size():
        arrays.append(pa.ipc.read_tensor(reader).to_numpy())
        reader.read(_alignment_padding(reader))
    return arrays


def _alignment_padding(file: pa.NativeFile) -> int:
    """Return the padding needed to start the next tensor on Arrow's required 64-byte boundary."""
    return -file.tell() % 64
