"""Small file-system helpers over Hadoop's FileSystem API.

They work on any storage Spark is configured for (local disk, HDFS, object
stores), so table pointers and stream positions live beside the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        jpath = self._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._path(path)
        fs.mkdirs(p)

    def list_dirs(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path``; empty when it does not exist."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return sorted(
            st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
        )

    def write_text(self, path: str, text: str) -> None:
        """Write a small file so that readers see the old or the new content.

        The text goes to a hidden sibling first and is renamed into place.
        """
        fs, p = self._path(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(
            p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp"
        )
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self._replace(tmp, p)

    def _replace(self, src, dst) -> None:
        """Rename ``src`` over ``dst`` in one step (FileContext overwrite
        rename, atomic on HDFS and local disks)."""
        hadoop = self._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(dst.toUri(), self._conf)
        overwrite = self._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        context.rename(src, dst, overwrite)

    def read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
