"""Python helpers that run inside Spark tasks.

This module is pickled by value with each task, so executors need PyArrow but not this package. It must
therefore not import anything else from the package.
"""

import json
import os
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEM_SEPARATOR = ",\n  "

_LINK_PATHS_TYPE = pa.list_(pa.struct([("path", pa.string()), ("link", pa.string())]))
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_BATCH_ROWS = 10_000
_COPY_BUFFER_BYTES = 1 << 20
_READ_BATCH_BYTES = 4 << 20
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")
_STRING_OR_BRACKET_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]')


def link_paths(records: pa.Array) -> pa.Array:
    """Extract a (path, link) pair for every string field named "reference" in each JSON record."""
    decoder = json.JSONDecoder(
        object_pairs_hook=_extract_object_links, parse_constant=_reject_constant
    )

    def extract_links(record: str | None) -> list[tuple[bytes, bytes]]:
        try:
            try:
                links = _get_nested_links(decoder.decode(record or ""))
            except RecursionError:
                links = _extract_links_iteratively(record)
        except ValueError:
            return []
        # JSON allows unpaired surrogates, which UTF-8 cannot encode; replace them with '?' as Spark does.
        return [
            (
                path.removeprefix(".").encode(errors="replace"),
                link.encode(errors="replace"),
            )
            for path, link in links
        ]

    return pa.array(
        map(extract_links, records.to_pylist()), _LINK_PATHS_TYPE, size=len(records)
    )


def _extract_object_links(
    members: list[tuple[str, object]],
) -> tuple[tuple[str, str], ...]:
    """Replace each JSON object with its links during decoding, innermost first, to avoid a second traversal."""
    if len(dict(members)) < len(members):
        raise ValueError("a key occurs twice in one object")
    links = []
    for key, value in members:
        if type(value) is str:
            if key == "reference":
                links.append((".reference", value))
        elif value:
            links += [
                (f".{key}{path}", link) for path, link in _get_nested_links(value)
            ]
    return tuple(links)


def _get_nested_links(value: object) -> Sequence[tuple[str, str]]:
    if type(value) is list:
        return [
            (f"[{i}]{path}", link)
            for i, item in enumerate(value)
            if item
            for path, link in _get_nested_links(item)
        ]
    return value if type(value) is tuple else ()


def _extract_links_iteratively(record: str) -> Sequence[tuple[str, str]]:
    """Extract links from a record nested beyond the recursion limit. Each object or array is decoded separately
    and replaced in its parent by a placeholder: a single-element list holding its closing bracket's offset.
    """
    decode = json.JSONDecoder(
        object_pairs_hook=list, parse_constant=_reject_constant
    ).decode
    links_by_offset, stack, offset = {}, [[]], 0

    def resolve_placeholder(value: object) -> object:
        return links_by_offset.pop(value[0]) if type(value) is list else value

    for token in _STRING_OR_BRACKET_PATTERN.finditer(record):
        if token[0] in "[{":
            stack[-1].append(record[offset : token.start()])
            stack.append([])
            offset = token.start()
        elif token[0] in "]}":
            node = decode("".join(stack.pop()) + record[offset : token.end()])
            if token[0] == "}":
                links_by_offset[token.start()] = _extract_object_links(
                    [(k, resolve_placeholder(v)) for k, v in node]
                )
            else:
                links_by_offset[token.start()] = tuple(
                    _get_nested_links(list(map(resolve_placeholder, node)))
                )
            stack[-1].append(f"[{token.start()}]")
            offset = token.end()
    return resolve_placeholder(decode("".join(stack[-1]) + record[offset:]))


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class ArrowFolder:
    """A flat directory on any file system supported by PyArrow, identified by a Spark-style path or URI."""

    def __init__(self, address: str):
        scheme, authority = urlsplit(address)[:2]
        self.path = address.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme in ("", "file"):
            self.system = fs.LocalFileSystem()
        else:
            self.system, root = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            )
            self.path = root.rstrip("/") + self.path

    def path_of(self, name: str) -> str:
        """Return the path of a file in this directory. Names come from input data, so path traversal is rejected."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not a plain file name")
        return posixpath.join(self.path, name)

    def names(self) -> Iterator[str]:
        """Yield entry names. Local directories are listed lazily; on other file systems PyArrow lists eagerly."""
        if isinstance(self.system, fs.LocalFileSystem):
            with os.scandir(self.path) as entries:
                yield from (entry.name for entry in entries)
        else:
            yield from (
                info.base_name
                for info in self.system.get_file_info(fs.FileSelector(self.path))
            )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for reading its raw bytes."""
        return self.system.open_input_stream(self.path_of(name), compression=None)

    @contextmanager
    def create(
        self, name: str, modified_micros: int | None = None
    ) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on completion, so task failures and retries are safe.

        The modification time can only be set on a local or mounted file system.
        """
        final_path = self.path_of(name)
        temp_path = self.path_of(f".{uuid.uuid4().hex}.partial")
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if modified_micros is not None and isinstance(self.system, fs.LocalFileSystem):
            os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
        self.system.move(temp_path, final_path)


def list_names(address: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches containing the `file_name` of every entry in a directory."""
    names = ArrowFolder(address).names()
    while page := list(islice(names, _LISTING_BATCH_ROWS)):
        yield pa.record_batch({"file_name": page})


def describe_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each file's size (`file_size`) and modification time (`micros`), or nulls if it does not exist."""
    folder = ArrowFolder(address)
    for batch in batches:
        file_infos = folder.system.get_file_info(
            [folder.path_of(name) for name in batch["file_name"].to_pylist()]
        )
        sizes = pa.array(
            [info.size if info.is_file else None for info in file_infos], pa.int64()
        )
        mtimes = pa.array(
            [info.mtime_ns // 1000 if info.is_file else None for info in file_infos],
            pa.int64(),
        )
        yield batch.append_column("file_size", sizes).append_column("micros", mtimes)


def read_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append each file's bytes as `content`, buffering a few megabytes or one large file at a time."""
    folder = ArrowFolder(address)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
            with folder.open(name) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _READ_BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def write_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each (file_name, content, modified_micros) row as a file, and yield the file count per batch."""
    folder = ArrowFolder(address)
    for batch in batches:
        for name, content, modified_micros in zip(*batch.columns):
            with folder.create(name.as_py(), modified_micros.as_py()) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def copy_files(
    origin: str, destination: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream each listed file from `origin` to `destination`, and yield the file count per batch."""
    source = ArrowFolder(origin)
    target = ArrowFolder(destination)
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            with source.open(name) as reader, target.create(name) as writer:
                shutil.copyfileobj(reader, writer, _COPY_BUFFER_BYTES)
        yield pa.record_batch({"files": [batch.num_rows]})


def join_document(
    address: str,
    name: str,
    members: Mapping[str, str],
    lists: Mapping[str, str | None],
    _: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one JSON object from `members` (serialized JSON values) and `lists` (a part-file directory per array)."""
    with ArrowFolder(address).create(name) as document:
        document.write(
            (
                "{"
                + "".join(
                    f"\n {json.dumps(key)}: {text}," for key, text in members.items()
                )
            ).encode()
        )
        for index, (key, parts_dir) in enumerate(lists.items()):
            document.write(f"{',' if index else ''}\n {json.dumps(key)}: [".encode())
            if parts_dir:
                document.write(b"\n  ")
                _append_parts(ArrowFolder(parts_dir), document)
            document.write(b"\n ]")
        document.write(b"\n}\n")
    yield pa.record_batch({"files": [1]})


def _append_parts(folder: ArrowFolder, document: pa.NativeFile) -> None:
    """Concatenate the part files into `document` in order, dropping the trailing separator."""
    parts = filter(None, map(_PART_FILE_PATTERN.fullmatch, folder.names()))
    buffer = b""
    for part in sorted(parts, key=lambda part: (int(part[1]), int(part[2]))):
        with folder.open(part[0]) as stream:
            while chunk := stream.read(_COPY_BUFFER_BYTES):
                buffer += chunk
                document.write(buffer[: -len(ITEM_SEPARATOR)])
                buffer = buffer[-len(ITEM_SEPARATOR) :]
