"""Fitted models that outlive the job that fitted them.

A fit writes its model and what it reports to a folder of its own. Later jobs on
the same input and settings load them from there instead of fitting again; once
the input's files change, the next job fits anew.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.session import shared_dir

DONE = "_DONE"


def files_state(table: DataFrame) -> str:
    """Number and digest of the files that a table is read from, by path, size and time of change."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = table.select(file.alias("file")).distinct()
    return str(tuple(files.agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()))


def kept(name: str, source: DataFrame, settings: object, fit: Callable[[str], None], folder: str | None = None) -> str:
    """The folder with what ``fit`` wrote for this state of ``source`` and these settings.

    ``fit`` gets a new folder to write to, and is only called where no finished fit
    is found below ``folder`` (by default, the cluster's shared one). ``source`` must be
    a table as read from its files. Jobs that fit at the same time write to folders of
    their own, so neither reads a half-written model.
    """
    spark = source.sparkSession
    key = hashlib.sha256(repr((settings, files_state(source))).encode()).hexdigest()[:16]
    base = f"{folder or shared_dir(spark) + '/models'}/{name}-{key}"
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(root):
        for fitted in sorted(status.getPath().getName() for status in files.listStatus(root)):
            if files.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{fitted}/{DONE}")):
                return f"{base}/{fitted}"
    path = f"{base}/{uuid.uuid4().hex}"
    fit(path)
    files.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{DONE}")).close()
    return path
