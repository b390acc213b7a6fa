"""Extract a DataFrame with one binary file per row into a folder of files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from spendlake.shipping import ship_package
from spendlake.sources.filesystem import Folder


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` unchanged to ``file_name``, relative to ``folder``."""
    ship_package(files.sparkSession)
    target = Folder(files.sparkSession, folder)
    target.create()
    storage = target.for_tasks()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                with storage.writing(name) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    written_files = files.select("file_name", "file_bytes").mapInArrow(
        write_partition, "file_name string"
    )
    written_files.write.format("noop").mode("append").save()
