"""Executor-side file listing and reading for cases that Spark's file sources cannot handle.

Spark's sources skip empty files and names that start with ``_`` or ``.``, silently strip a byte-order mark, and fail
the whole job on one bad entry. They also keep an entry for every file on the driver. Here tasks access files directly:
on a disk mounted on every executor, or through Arrow on HDFS, S3, Google Cloud Storage or Azure, using the credentials
in the executors' environment.
"""

from __future__ import annotations

import codecs
import errno
import io
import os
import stat
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from logkiln.functions.keys import LOG_SUFFIX
from logkiln.operators.records import UNREADABLE
from logkiln.operators.tallies import tallied
from logkiln.paths import Location
from logkiln.sources.uploads import WHITESPACE

# Approximate size of each batch of text that is split into lines and passed to Spark.
BATCH_BYTES = 1 << 20
# Pre-aggregation uses larger batches, since Arrow recompiles its regexes for each batch.
PREAGGREGATION_BYTES = 4 << 20

_EDGE_SCAN_BYTES = 4096
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)

# (file block, byte offset, text). The text is complete lines without the final line feed, or None if the read failed.
_TextChunk = tuple[dict, int, bytes | None]


@dataclass(frozen=True)
class FileReader:
    """Lists and reads files under ``root`` by relative ``name``. Methods consume and yield one partition's rows."""

    system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, root: Location) -> FileReader:
        uri = urlsplit(root.uri())
        if uri.scheme == "file":
            return cls(fs.LocalFileSystem(), root.absolute_path())
        scheme = "s3" if uri.scheme == "s3a" else uri.scheme
        filesystem, path = fs.FileSystem.from_uri(
            f"{scheme}://{uri.netloc}{quote(root.absolute_path())}"
        )
        return cls(filesystem, path.rstrip("/"))

    def below(self, folders: Iterable[dict], seconds: float) -> Iterator[dict]:
        """List files in ``folders``, recursing for up to ``seconds``. Yield unvisited directories without a size."""
        pending = deque(folder["name"] for folder in folders)
        inputs_remaining = len(pending)
        deadline = time.monotonic() + seconds
        while pending and (inputs_remaining > 0 or time.monotonic() < deadline):
            folder, inputs_remaining = pending.popleft(), inputs_remaining - 1
            try:
                for entry in self._entries(folder):
                    if "size_bytes" in entry:
                        yield entry
                    else:
                        pending.append(entry["name"])
            except (OSError, UnicodeError):
                yield _make_unreadable_entry(folder)
        yield from ({"name": name} for name in pending)

    def _entries(self, folder: str) -> Iterator[dict]:
        path = f"{self.root}/{folder}"
        if not isinstance(self.system, fs.LocalFileSystem):
            for info in self.system.get_file_info(
                fs.FileSelector(path, allow_not_found=True)
            ):
                name = folder + info.base_name
                yield (
                    _make_file_entry(name, info.size, info.mtime_ns, 0)
                    if info.is_file
                    else {"name": f"{name}/"}
                )
            return
        try:
            entries = os.scandir(path.encode())
        except (FileNotFoundError, NotADirectoryError):
            return
        with entries:
            yield from filter(
                None, (_stat_dir_entry(folder, entry) for entry in entries)
            )

    def looked_up(self, files: Iterable[dict]) -> Iterator[dict]:
        """Yield the same entries as ``below`` for the named files, without a directory listing. Skip missing files."""
        for file in files:
            try:
                entry = self._entry(file["name"])
            except OSError:
                entry = _make_unreadable_entry(file["name"])
            if entry:
                yield entry

    def _entry(self, name: str) -> dict | None:
        path = f"{self.root}/{name}"
        if not isinstance(self.system, fs.LocalFileSystem):
            info = self.system.get_file_info(path)
            return (
                _make_file_entry(name, info.size, info.mtime_ns, 0)
                if info.is_file
                else None
            )
        try:
            status = os.stat(path.encode())
        except OSError as error:
            if error.errno in _NOT_FOUND_ERRNOS and not os.path.islink(path.encode()):
                return None
            raise
        is_file = stat.S_ISREG(status.st_mode)
        return (
            _make_file_entry(
                name, status.st_size, status.st_mtime_ns, status.st_ctime_ns
            )
            if is_file
            else None
        )

    def probed(self, files: Iterable[dict], trim: bool) -> Iterator[dict]:
        """Add each file's text byte range (``first`` to ``last``) and a ``has_plain_ends`` flag.

        The flag is false if the file cannot be opened, starts with a byte-order mark, or has more whitespace to
        ``trim`` than a final line ending.
        """
        for row in files:
            first, last = 0, row["size_bytes"]
            try:
                with self._open(row) as file:
                    # The file may have been modified since it was listed.
                    last = file.size()
                    is_plain = file.read_at(3, 0) != codecs.BOM_UTF8
                    if trim:
                        first, last = _find_trimmed_range(file, last)
                        is_plain = (
                            is_plain
                            and not first
                            and file.read_at(3, last) in (b"", b"\n", b"\r\n")
                        )
            except OSError:
                is_plain = False
            yield row | {"first": first, "last": last, "has_plain_ends": is_plain}

    def lines(self, blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the lines that begin in each block's ``[start, end)`` range, with their byte offsets.

        Arrow splits the text of many files at once, which avoids per-line Python overhead.
        """
        for chunks in self._lots(blocks, BATCH_BYTES):
            yield from _with_source_file(_split_lines(chunks), chunks)

    def tallied_lines(
        self, blocks: Iterable[pa.RecordBatch], top_urls: int
    ) -> Iterator[pa.RecordBatch]:
        """Read and decode ``lines``, pre-aggregating regular ones (see ``tallies``). Blocks need a ``log_type``."""
        for chunks in self._lots(blocks, PREAGGREGATION_BYTES):
            lines = _split_lines(chunks)
            lines = lines.drop_columns("line").append_column(
                "line", _decode_lines(lines["line"].combine_chunks())
            )
            log_types = pa.array(
                [block["log_type"] for block, _, _ in chunks], pa.string()
            )
            chunk_metadata = pa.table(
                {"log_type": log_types, "is_whole": list(map(_is_whole_file, chunks))}
            )
            yield from _with_source_file(
                tallied(chunk_metadata, lines, top_urls), chunks
            )

    def _lots(
        self, blocks: Iterable[pa.RecordBatch], max_bytes: int
    ) -> Iterator[list[_TextChunk]]:
        chunks, size = [], 0
        for block, pos, text in self._passages(
            (block for batch in blocks for block in batch.to_pylist()), max_bytes
        ):
            chunks.append((block, pos, text))
            size += len(block["source_file"]) + len(text or b"")
            if size >= max_bytes:
                yield chunks
                chunks, size = [], 0
        if chunks:
            yield chunks

    def _passages(
        self, blocks: Iterable[dict], chunk_bytes: int
    ) -> Iterator[_TextChunk]:
        for block in blocks:
            pos = block["start"]
            try:
                with io.BufferedReader(self._open(block), 1 << 16) as file:
                    starts_mid_file = pos > block["first"]
                    file.seek(pos - starts_mid_file)
                    pos += len(file.readline()) - 1 if starts_mid_file else 0
                    while pos < block["end"] and (
                        text := file.read(min(chunk_bytes, block["end"] - pos))
                    ):
                        if not text.endswith(b"\n"):
                            text += file.readline(block["last"] - pos - len(text))
                        yield block, pos, text.removesuffix(b"\n")
                        pos += len(text)
            except OSError:
                yield block, -1 - block["start"], None

    def _open(self, file: dict) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.root}/{file['name']}")


def _is_whole_file(passage: _TextChunk) -> bool:
    block, pos, text = passage
    return (
        text is not None
        and pos == block["first"]
        and pos + len(text) + 1 >= block["last"]
    )


def _split_lines(chunks: list[_TextChunk]) -> pa.Table:
    """Return each ``line`` with its ``pos`` and chunk index (``passage``). An unreadable chunk gives one null line."""
    _, starts, texts = zip(*chunks)
    texts = pa.array(texts, pa.binary())
    line_lists = pc.split_pattern(texts.fill_null(b""), b"\n")
    lines = line_lists.flatten()
    chunk_indices = line_lists.value_parent_indices().to_numpy()
    sizes = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
    batch_offsets = np.cumsum(sizes) - sizes
    pos = (
        batch_offsets
        + (np.array(starts) - batch_offsets[line_lists.offsets.to_numpy()[:-1]])[
            chunk_indices
        ]
    )
    if texts.null_count:
        lines = pc.if_else(texts.is_valid().take(chunk_indices), lines, None)
    return pa.table(
        {"passage": chunk_indices.astype(np.int64), "pos": pos, "line": lines}
    )


def _decode_lines(lines: pa.Array) -> pa.Array:
    """Decode lines as UTF-8. Invalid lines are located by bisection and replaced with null."""
    try:
        return lines.cast(pa.string())
    except pa.ArrowInvalid:
        mid = len(lines) // 2
    return (
        pa.concat_arrays([_decode_lines(lines[:mid]), _decode_lines(lines[mid:])])
        if mid
        else pa.nulls(1, pa.string())
    )


def _with_source_file(
    table: pa.Table, chunks: list[_TextChunk]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's chunk index (``passage``) with that chunk's ``source_file``."""
    keys = pa.array([block["source_file"] for block, _, _ in chunks], pa.string())
    # Limit the batch size: each line gets a copy of its key, which may be far longer than the line itself.
    rows_per_batch = max(BATCH_BYTES // (pc.max(pc.binary_length(keys)).as_py() + 1), 1)
    for batch in filter(len, table.to_batches(rows_per_batch)):
        yield batch.drop_columns("passage").add_column(
            0, "source_file", keys.take(batch["passage"])
        )


def _make_file_entry(name: str, size: int, mtime_ns: int, ctime_ns: int) -> dict:
    return {
        "name": name,
        "size_bytes": size,
        "modified_at": mtime_ns // 1000,
        "change_tag": ctime_ns,
    }


def _make_unreadable_entry(name: str) -> dict:
    """Build an entry for an inaccessible path. A directory is reported as a single ``*.log`` placeholder file."""
    return _make_file_entry(
        f"{name}*{LOG_SUFFIX}" if name.endswith("/") else name, 0, 0, 0
    ) | {"problem": UNREADABLE}


def _stat_dir_entry(folder: str, entry: os.DirEntry) -> dict | None:
    """Return a listing entry, or None for a pipe, socket or device.

    A non-UTF-8 name is not a valid key, so it is reported as unreadable with its invalid bytes escaped.
    """
    name = folder + entry.name.decode(errors="backslashreplace")
    try:
        status = entry.stat()
        name += "/" * entry.is_dir()
        entry.name.decode()
    except (OSError, UnicodeError):
        return _make_unreadable_entry(name)
    if entry.is_dir():
        return (
            _make_unreadable_entry(name)
            if entry.is_symlink() and _is_symlink_cycle(entry.path)
            else {"name": name}
        )
    return (
        _make_file_entry(name, status.st_size, status.st_mtime_ns, status.st_ctime_ns)
        if entry.is_file()
        else None
    )


def _is_symlink_cycle(link: bytes) -> bool:
    """Check whether a symlink's target is or contains an ancestor of the link, which would cause infinite recursion."""
    path = Path(os.fsdecode(link))
    target = path.resolve()
    return any(ancestor.resolve().is_relative_to(target) for ancestor in path.parents)


def _find_trimmed_range(file: pa.NativeFile, size: int) -> tuple[int, int]:
    def count_whitespace_bytes(
        start: int, end: int, strip: Callable[[str, str], str]
    ) -> int:
        data = file.read_at(end - start, start)
        stripped = strip(data.decode(errors="surrogateescape"), WHITESPACE)
        return len(data) - len(stripped.encode(errors="surrogateescape"))

    first, last = 0, size
    while count := count_whitespace_bytes(
        first, min(first + _EDGE_SCAN_BYTES, last), str.lstrip
    ):
        first += count
    while count := count_whitespace_bytes(
        max(last - _EDGE_SCAN_BYTES, first), last, str.rstrip
    ):
        last -= count
    return first, last
