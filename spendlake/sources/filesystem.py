"""Small-file operations on any storage URI that the Spark session can access."""

import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import Self
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, uri: str):
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._gateway = spark.sparkContext._gateway
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(uri)
        self._filesystem = path.getFileSystem(self._configuration)
        self.uri: str = self._filesystem.makeQualified(path).toString().rstrip("/")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry (by default, the folder itself) exists."""
        return self._filesystem.exists(self._path(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._filesystem.mkdirs(self._path(""))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths of the entries that match a glob pattern."""
        statuses = self._filesystem.globStatus(self._path(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file as a string."""
        with closing(self._filesystem.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new(self, name: str, content: bytes) -> None:
        """Atomically write a new file, failing if it already exists."""
        self.publish(self._write_draft(content), name)

    def replace(self, name: str, content: bytes) -> None:
        """Atomically overwrite a small file, so readers see either the old or the new content."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        overwrite = self._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._filesystem.getUri(), self._configuration
        )
        context.rename(
            self._path(self._write_draft(content)), self._path(name), overwrite
        )

    def _write_draft(self, content: bytes) -> str:
        temp_name = f"_draft-{uuid4().hex}"
        with closing(self._filesystem.create(self._path(temp_name), False)) as stream:
            stream.write(content)
        return temp_name

    def touch(self, name: str) -> None:
        """Set a file's modification time to now."""
        self._filesystem.setTimes(self._path(name), time.time_ns() // 1_000_000, -1)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, failing if that name exists."""
        if self.exists(name) or not self._filesystem.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")

    def for_tasks(self) -> "TaskFolder":
        """Return a handle to this folder for Python code on executors. The folder must exist."""
        uri = self._filesystem.resolvePath(self._path("")).toString()
        return TaskFolder.at(uri, self._configuration.get)


@dataclass(frozen=True)
class TaskFolder:
    """A serializable folder handle, used on executors for files Spark's writers cannot produce."""

    filesystem: arrow_fs.FileSystem
    path: str

    @classmethod
    def at(cls, uri: str, get_hadoop_option: Callable[[str], str | None]) -> Self:
        """Create a handle for a fully qualified URI, using Hadoop's S3 endpoint and credentials."""
        scheme = urlsplit(uri).scheme
        if scheme == "file":
            return cls(arrow_fs.LocalFileSystem(), uri.removeprefix("file:"))
        if scheme in ("s3", "s3a"):
            filesystem = arrow_fs.S3FileSystem(
                access_key=get_hadoop_option("fs.s3a.access.key"),
                secret_key=get_hadoop_option("fs.s3a.secret.key"),
                session_token=get_hadoop_option("fs.s3a.session.token"),
                region=get_hadoop_option("fs.s3a.endpoint.region"),
                endpoint_override=get_hadoop_option("fs.s3a.endpoint"),
            )
            return cls(filesystem, uri.removeprefix(f"{scheme}://"))
        return cls(*arrow_fs.FileSystem.from_uri(quote(uri, safe=":/@")))

    def entries(self, subfolder: str) -> Iterator[tuple[str, int | None, bool]]:
        """Yield ``(relative_path, size, is_folder)`` for each entry in a subfolder."""
        selector = arrow_fs.FileSelector(f"{self.path}/{subfolder}")
        for entry in self.filesystem.get_file_info(selector):
            is_folder = entry.type == arrow_fs.FileType.Directory
            yield str(PurePosixPath(subfolder, entry.base_name)), entry.size, is_folder

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access."""
        return self.filesystem.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file, then rename it, so a failed task exposes no partial file."""
        *subfolders, _ = parts = name.split("/")
        if ".." in parts:
            raise ValueError(f"{name} would lie outside the folder")
        if subfolders:
            self.filesystem.create_dir("/".join([self.path, *subfolders]))
        temp_path = f"{self.path}/_draft-{uuid4().hex}"
        with self.filesystem.open_output_stream(temp_path) as stream:
            yield stream
        self.filesystem.move(temp_path, f"{self.path}/{name}")
