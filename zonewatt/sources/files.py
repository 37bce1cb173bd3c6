"""Directory and small-file I/O on any file system that Spark can access."""

import io
import json
import uuid
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

# Transfer files between Python and the JVM in chunks of this size, so large models don't need a large JVM heap.
_PART_BYTES = 4 << 20


class Folder:
    """A directory on a Hadoop-compatible file system. Its contents are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def _entries(self, name: str, folders: bool) -> list[str]:
        statuses = (
            self._system.listStatus(self._child(name)) if self.exists(name) else []
        )
        return sorted(
            status.getPath().getName()
            for status in statuses
            if status.isDirectory() == folders
        )

    def folders(self, name: str = "", prefix: str = "") -> list[str]:
        """Return the sorted names of the subdirectories of ``name`` that start with ``prefix``."""
        return [
            entry
            for entry in self._entries(name, folders=True)
            if entry.startswith(prefix)
        ]

    def files(self, suffix: str = "") -> list[str]:
        return [
            entry
            for entry in self._entries("", folders=False)
            if entry.endswith(suffix)
        ]

    def make(self, name: str) -> None:
        self._system.mkdirs(self._child(name))

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged file or directory to its final name with a single rename."""
        if self.exists(name) or not self._system.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(
                f"could not publish {self.path}/{name}; is another job writing there?"
            )

    def write(self, name: str, content: bytes | memoryview) -> None:
        """Write a new file atomically."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(staging_name), False)
        try:
            for offset in range(0, len(content), _PART_BYTES):
                stream.write(bytes(content[offset : offset + _PART_BYTES]))
        finally:
            stream.close()
        self.publish(staging_name, name)

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        chunks = []
        commons = self._jvm.org.apache.commons.io
        try:
            # Py4J converts byte arrays byte by byte but strings in bulk; Latin-1 maps bytes to characters one-to-one.
            while chunk := commons.IOUtils.toString(
                commons.input.BoundedInputStream(stream, _PART_BYTES), "ISO-8859-1"
            ):
                chunks.append(chunk.encode("latin-1"))
            return b"".join(chunks)
        finally:
            stream.close()


class Snapshots:
    """Versioned JSON metadata files, each with an optional NumPy sidecar file. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> int:
        """Return the latest version number, or 0 if there are no snapshots."""
        stems = (name.removesuffix(".json") for name in self._folder.files(".json"))
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def save(
        self,
        metadata: Mapping[str, Any],
        arrays: Mapping[str, np.ndarray] | None = None,
        number: int | None = None,
    ) -> None:
        """Save as version ``number`` (default: the next). The JSON file is written last and is the commit marker."""
        stem = f"{number or self.latest() + 1:06d}"
        if arrays:
            metadata = {**metadata, "arrays": f"{stem}-{uuid.uuid4().hex}.npz"}
            buffer = io.BytesIO()
            np.savez(buffer, **arrays)
            self._folder.write(metadata["arrays"], buffer.getbuffer())
        self._folder.write(f"{stem}.json", json.dumps(metadata, indent=1).encode())

    def info(self, number: int | None = None) -> dict[str, Any]:
        """Read the metadata of version ``number`` (default: the latest)."""
        number = number or self.latest()
        if not number:
            raise FileNotFoundError(f"nothing is saved in {self._folder.path}")
        return json.loads(self._folder.read(f"{number:06d}.json"))

    def load(
        self, number: int | None = None
    ) -> tuple[dict[str, Any], dict[str, np.ndarray]]:
        """Load a snapshot's metadata and arrays. The snapshot must have been saved with arrays."""
        metadata = self.info(number)
        return metadata, dict(
            np.load(io.BytesIO(self._folder.read(metadata.pop("arrays"))))
        )
