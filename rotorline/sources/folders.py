"""Directory operations on any file system Spark supports. None of them delete data."""

import posixpath
import re
import uuid
from bisect import bisect_left

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES_PER_CORE = 256 << 20


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per batch, sized so that the cluster can cache a batch."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None = None,
    packing: int = 1,
    **options: str,
) -> DataFrame:
    """Return a stream that reads the file at ``path``, or each file under it, once.

    Micro-batches are limited to ``files_per_batch`` files if given, otherwise to ``batch_bytes``.
    ``packing`` is the compression ratio, which lowers the byte limit for highly compressed files.
    """
    # By default, Spark would skip a file that arrives a week after it was last modified.
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark) // packing)
    if Folder(spark, path).is_file():
        # A streaming source path must be a directory or a glob, but a glob can match a single file.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return reader.load(path, file_format, schema)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use in Python workers."""
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


class Folder:
    """A directory accessed through Hadoop so that the session's schemes and credentials apply."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._at(".")).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._at("."))

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self.holds(".")

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._at("."))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._at(".")).getLength()

    def holds(self, name: str) -> bool:
        """Return whether an entry exists at the relative path ``name``."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = ".", prefix: str = "") -> list[str]:
        """List the names in ``subdir`` that start with ``prefix``; empty if it does not exist."""
        if not self.holds(subdir):
            return []
        entries = self._files.listStatus(self._at(subdir))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def remember(self, key: str, value: str) -> str:
        """Set ``key`` to ``value`` if it is unset, and return the stored value.

        The value is persisted as the name of a hidden directory.
        """
        if not self.names(f"_{key}"):
            self._files.mkdirs(self._at(f"_{key}/{value}"))
        return self.names(f"_{key}")[0]

    def identity(self) -> str:
        """Return the directory's persistent random ID, generating it on first use."""
        return self.remember("identity", uuid.uuid4().hex)

    def draw_number(self) -> int:
        """Allocate the next sequence number, starting at 0, without listing the directory."""

        def is_available(number: int) -> bool:
            return not self.holds(f"_numbers/{number}")

        upper_bound = 1
        while not is_available(upper_bound):
            upper_bound *= 2
        number = bisect_left(range(upper_bound), True, key=is_available)
        self.write_text(f"_numbers/{number}", "")
        return number

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The target must not already exist."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        renamed = not self.holds(new_name) and self._files.rename(
            self._at(name), target
        )
        # If the target was created concurrently, Hadoop moves the entry inside it instead.
        if not renamed or self.holds(f"{new_name}/{posixpath.basename(name)}"):
            raise FileExistsError(
                f"{self.path}/{new_name} is taken or cannot be written"
            )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
