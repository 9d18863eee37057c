"""File operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark supports.
"""

import json
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(self._settings)
        if is_instance_of(
            spark.sparkContext._gateway,
            self._files,
            "org.apache.hadoop.fs.ChecksumFileSystem",
        ):
            # On local disk, use the raw file system to avoid writing checksum files next to the output.
            self._files = self._files.getRawFileSystem()

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, normalized path."""
        return self._files.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._at(pattern))
        paths = (
            [statuses[i].getPath().toString() for i in range(len(statuses))]
            if statuses
            else []
        )
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def newest_version(self, subfolder: str) -> dict | None:
        """Return the latest JSON document published in ``subfolder``, or None if there is none."""
        version_files = self.find(f"{subfolder}/*.json")
        return json.loads(self.read_text(version_files[-1])) if version_files else None

    def publish_version(self, subfolder: str, document: dict) -> None:
        """Atomically publish a document under its ``version`` number, which must be new."""
        temp_path = f"{subfolder}/{uuid4().hex}.pending"
        self.create_text(temp_path, json.dumps(document))
        self.rename(temp_path, f"{subfolder}/{document['version']:010d}.json")

    def rename(self, name: str, new_name: str, *, replace: bool = False) -> None:
        """Move a completed file to its final path, so that readers never see a partial write."""
        source = self._at(name)
        target = self._at(new_name)
        if not replace and self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if self._files.rename(source, target):
            return
        if not replace:
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
        # HDFS and object stores cannot rename onto an existing file, so fall back to a copy.
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(self._files, source, self._files, target, False, True, self._settings)


class WorkFolder(Folder):
    """A uniquely named temporary folder for this run. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._at())

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._at())

    def __enter__(self) -> "WorkFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.delete(self._at(), True)
