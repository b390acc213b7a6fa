"""Makes this package importable on executors where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import SparkSession

from spendlake.sources.filesystem import Folder
from spendlake.sources.scratch import get_shared_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "spendlake-tasks.zip"
_shipped_contexts = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's code to the executors, once per Spark application.

    Every operator that runs Python inside tasks calls this first.
    """
    context = spark.sparkContext
    with _lock:
        # A package imported from an archive was already distributed through --py-files.
        if context in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                name = source.relative_to(_PACKAGE.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        # Executors added later also fetch the archive, so it must survive scratch cleanup.
        folder = Folder(
            spark, f"{get_shared_folder(spark)}/spendlake-code-{uuid4().hex}"
        )
        folder.write_new(_ARCHIVE, buffer.getvalue())
        context.addPyFile(f"{folder.uri}/{_ARCHIVE}")
        _shipped_contexts.add(context)
