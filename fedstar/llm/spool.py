"""Task-local array storage that spills to files when it exceeds a memory budget."""

import pickle
import uuid
from collections.abc import Iterable, Iterator
from weakref import WeakSet

import numpy as np
from pyarrow import fs

from fedstar.llm.texts import sizes_to_offsets


class Spool:
    """Buffers blocks of arrays, spilling them all to one new file under `spill_dir` whenever they exceed `memory_bytes`.

    Spill files are private to a single task attempt, so retries share no state. Each file is deleted as soon as
    its last block is garbage collected.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.folder = spill_dir
        self.memory_bytes = memory_bytes
        self.held_bytes = self.spilled_bytes = 0
        self._held: WeakSet[Block] = WeakSet()

    def keep(self, *arrays: np.ndarray) -> "Block":
        """Copy the arrays into a new block and return it, spilling if the memory budget is exceeded."""
        block = Block(self, arrays)
        self._held.add(block)
        if self.held_bytes > self.memory_bytes:
            self.spilled_bytes += self.held_bytes
            spill_file = _SpillFile(self.folder)
            with spill_file.system.open_output_stream(spill_file.path) as stream:
                while self._held:
                    self._held.pop().move_to(spill_file, stream)
        return block


class _SpillFile:
    def __init__(self, spill_dir: str):
        self.system, root = fs.FileSystem.from_uri(spill_dir)
        self.system.create_dir(root)
        self.path = f"{root}/{uuid.uuid4().hex}"

    def __del__(self):
        self.system.delete_file(self.path)


class Block:
    """A group of arrays in a `Spool`, stored either in memory or in a spill file."""

    def __init__(self, spool: Spool, arrays: Iterable[np.ndarray]):
        self._spool = spool
        self._arrays = [array.copy() for array in arrays]
        self._held_bytes = sum(array.nbytes for array in self._arrays)
        spool.held_bytes += self._held_bytes

    def __del__(self):
        self._spool.held_bytes -= self._held_bytes

    def move_to(self, spill_file: _SpillFile, stream) -> None:
        """Append the arrays to an open spill file and free their memory."""
        self._file, self._start = spill_file, stream.tell()
        self._size = stream.write(pickle.dumps(self._arrays, pickle.HIGHEST_PROTOCOL))
        self._spool.held_bytes -= self._held_bytes
        self._arrays, self._held_bytes = None, 0

    def load(self) -> list[np.ndarray]:
        """Return the arrays, reading them from the spill file if they are no longer in memory."""
        if self._arrays is not None:
            return self._arrays
        with self._file.system.open_input_file(self._file.path) as stream:
            return pickle.loads(stream.read_at(self._size, self._start))


class PagedArray:
    """A large array stored as pages in a spool. Read it sequentially or by batches of indices, with one load per page."""

    def __init__(self, parts: Iterable[np.ndarray], dtype: type, spool: Spool):
        self._pages = []
        self._dtype = dtype
        page_sizes = []
        for page_parts in batch_by_size(
            parts, spool.memory_bytes // (4 * np.dtype(dtype).itemsize)
        ):
            self._pages.append(
                spool.keep(np.concatenate(page_parts, dtype=dtype, casting="unsafe"))
            )
            page_sizes.append(sum(map(len, page_parts)))
        self._offsets = sizes_to_offsets(page_sizes).astype(np.int64)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`, clipping out-of-range indices to the array bounds."""
        if len(self._pages) == 1:
            return self._pages[0].load()[0].take(indices, mode="clip")
        values = np.empty(indices.shape, self._dtype)
        page_ids = np.searchsorted(self._offsets[1:-1], indices, "right")
        for page_id in np.unique(page_ids):
            is_on_page = page_ids == page_id
            values[is_on_page] = (
                self._pages[page_id]
                .load()[0]
                .take(indices[is_on_page] - self._offsets[page_id], mode="clip")
            )
        return values


def batch_by_size(items: Iterable, min_size: int, size=len) -> Iterator[list]:
    """Yield batches of consecutive items with a total size of at least `min_size`. The last batch may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
