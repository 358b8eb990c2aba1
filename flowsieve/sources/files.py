"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import hashlib
import json
import math
import tempfile
from concurrent.futures import ThreadPoolExecutor
from os.path import realpath

from pyspark.sql import SparkSession

BYTES_PER_WRITE = 1 << 20
MAX_CONCURRENT_RENAMES = 16


class Location:
    """A file or directory on the file system identified by its URI (HDFS, an object store or a local disk)."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, including the scheme even for the default file system."""
        return self._system.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the location is only accessible through Hadoop."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> dict | list:
        return json.loads(self.read())

    def identity(self) -> str:
        """Return a hash of the path, size and modification time of the file, or of all files under the directory."""
        file_iterator = self._system.listFiles(self._path, True)
        file_metadata = []
        while file_iterator.hasNext():
            status = file_iterator.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def create(self, content: bytes = b"") -> None:
        """Write a new file. An existing file is never overwritten."""
        stream = self._system.create(self._path, False)
        try:
            if len(content) <= BYTES_PER_WRITE:
                stream.write(bytearray(content))
            else:
                # Py4J transfers bytes as text at only a few MB/s, so pass large payloads to the JVM via a temp file.
                with tempfile.NamedTemporaryFile(prefix="flowsieve-") as temp_file:
                    temp_file.write(content)
                    temp_file.flush()
                    java = self.spark._jvm.java
                    java.nio.file.Files.copy(
                        java.io.File(realpath(temp_file.name)).toPath(), stream
                    )
        finally:
            stream.close()

    def change_extensions(self, pattern: str, extension: str) -> None:
        """Change the extension of files matching a glob pattern. Spark's text writer only produces ``.txt``."""

        def rename(source_path) -> None:
            name = source_path.toString()
            if not self._system.rename(
                source_path, self._path_class(name.rpartition(".")[0] + extension)
            ):
                raise OSError(f"Could not rename {name}.")

        matches = self._system.globStatus(self._path_class(self._path, pattern))
        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    rename,
                    getattr(
                        self.spark._jvm, "org.apache.hadoop.fs.FileUtil"
                    ).stat2Paths(matches)
                    or (),
                )
            )

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def create_json(self, document: dict | list) -> None:
        self.create(
            json.dumps(_to_json_safe(document), indent=2, ensure_ascii=False).encode()
            + b"\n"
        )


def _to_json_safe(value):
    """Recursively replace NaN and infinite values with None, since JSON cannot represent them."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
