"""Small text files on the storage that Spark reads and writes."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedFiles:
    """Lists, reads and creates small files through the file systems that Spark is configured with."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str):
        location = self._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(self._conf), location

    def exists(self, path: str) -> bool:
        fs, location = self._open(path)
        return fs.exists(location)

    def names(self, folder: str) -> list[str]:
        """Names of the files in ``folder``; none if there is no such folder."""
        fs, location = self._open(folder)
        return [f.getPath().getName() for f in fs.listStatus(location)] if fs.exists(location) else []

    def read(self, path: str) -> str:
        fs, location = self._open(path)
        stream = fs.open(location)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create ``path`` with all of ``text`` at once; FileExistsError if it is there already."""
        fs, draft = self._open(f"{path}.{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(text.encode())
        stream.close()
        fs_package = self._jvm.org.apache.hadoop.fs
        no_overwrite = self._jvm.java.lang.reflect.Array.newInstance(fs_package.Options.Rename.NONE.getClass(), 0)
        target = fs_package.Path(path)
        try:
            fs_package.FileContext.getFileContext(fs.getUri(), self._conf).rename(draft, target, no_overwrite)
        except Py4JJavaError as exc:
            if "FileAlreadyExists" not in str(exc):
                raise
            fs.delete(draft, False)
            raise FileExistsError(path) from exc
