"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around a path's Hadoop file system, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark.sparkContext._jvm
        self._path = self._java.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local file system path, or ``None`` if the path is in remote storage."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [status.getPath().getName() for status in statuses]

    def first_line(self, file_path: str) -> bytes:
        """Return the bytes before the first line feed, decompressing if needed, without reading the whole file."""
        hadoop = self._java.org.apache.hadoop
        path = self._path(file_path)
        codec = hadoop.io.compress.CompressionCodecFactory(self._settings).getCodec(
            path
        )
        line = hadoop.io.Text()
        with closing(self._system.open(path)) as stream:
            decompressed = stream if codec is None else codec.createInputStream(stream)
            hadoop.util.LineReader(decompressed, 4_096, b"\n").readLine(line)
        return bytes(line.copyBytes())

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories. The file must not already exist."""
        self._system.create(self._path(path), False).close()

    def concatenate(
        self, header: bytes, part_paths: Iterable[str], output_path: str
    ) -> None:
        """Stream ``header`` and each part file through a small buffer to ``output_path``, which must not exist."""
        with closing(
            self._system.create(self._path(output_path), False)
        ) as output_stream:
            output_stream.write(header)
            for part_path in part_paths:
                with closing(self._system.open(self._path(part_path))) as input_stream:
                    self._java.org.apache.hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, 1024 * 1024
                    )

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, src: str, dst: str) -> None:
        if not self._system.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories that the running job named and created."""
        self._system.delete(self._path(directory), True)
