"""Write files at exact paths: a Spark data source whose rows are pieces of named files.

Spark's own writers choose file names themselves. Here each row has ``path``,
below the output folder, and ``content``, the next bytes of that file.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import Row, StructType


@dataclass
class _Staged(WriterCommitMessage):
    """Files that one task attempt has written: staged path and final path."""
    files: list[tuple[str, str]]


class _Writer(DataSourceWriter):
    """Tasks write below a staging folder; the commit moves each file to its
    name. So readers never meet half a file, and what a failed attempt has
    left behind goes with the staging folder."""

    def __init__(self, out: str):
        self.out, self.staging = out.rstrip("/"), f"_staging-{uuid4()}"

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.out)

    def write(self, iterator: Iterator[Row]) -> _Staged:
        system, root = self._open()
        folder, files, path, stream = f"{root}/{self.staging}/{uuid4()}", [], None, None
        system.create_dir(folder)
        for row in iterator:
            if row["path"] != path:
                if stream:
                    stream.close()
                path = row["path"]
                files.append((f"{folder}/{len(files)}", f"{root}/{path}"))
                stream = system.open_output_stream(files[-1][0])
            stream.write(row["content"])
        if stream:
            stream.close()
        return _Staged(files)

    def commit(self, messages: list[_Staged | None]) -> None:
        system, root = self._open()
        files = [file for message in messages if message for file in message.files]
        for folder in {final.rpartition("/")[0] for _, final in files}:
            system.create_dir(folder)
        for staged, final in files:
            system.move(staged, final)
        self._clear(system, root)

    def abort(self, messages: list[_Staged | None]) -> None:
        self._clear(*self._open())

    def _clear(self, system: fs.FileSystem, root: str) -> None:
        """Remove the staging folder, which only this writer uses."""
        if system.get_file_info(f"{root}/{self.staging}").type == fs.FileType.Directory:
            system.delete_dir(f"{root}/{self.staging}")


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options["path"])


def write_named_files(pieces: DataFrame, out: str) -> None:
    """Write ``path, part, content`` (binary) to files below ``out``, each from its pieces in the order of ``part``.

    A file that exists is replaced. All pieces of a file pass through one task,
    one after the other, so no task holds a whole file. ``out`` is a local path
    or an address that pyarrow can open on the driver and on all executors.
    """
    pieces.sparkSession.dataSource.register(NamedFiles)
    (pieces.where(F.col("path").isNotNull() & F.col("content").isNotNull())
     .repartition("path").sortWithinPartitions("path", "part").select("path", "content")
     .write.format("named_files").mode("append").option("path", out).save())
