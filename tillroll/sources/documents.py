"""Pages read from document files by a caller's decoder; files that can't be read are reported."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES = "doc_name string, page_number int, page_text string, readable boolean"


def read_documents(spark: SparkSession, path: str, decode: Callable[[bytes], Iterable[tuple[int, str]]],
                   name: Column | None = None) -> DataFrame:
    """One row per page of every file at ``path`` and the folders in it.

    ``decode`` turns a file's bytes into page numbers and texts, and raises an exception if it can't.
    Such a file gives a single row with ``readable`` false and no page. ``name`` makes ``doc_name``
    from the column ``path``; it is the path's last part by default. A file is decoded whole by one
    task, so keep the result if it is used twice.
    """
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_name, content in (row for batch in batches for row in zip(*batch.columns)):
            try:
                found = [(int(number), text, True) for number, text in decode(content.as_py())]
            except Exception:
                found = [(None, None, False)]
            numbers, texts, readable = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_name.as_py()] * len(found), pa.string()), pa.array(numbers, pa.int32()),
                 pa.array(texts, pa.string()), pa.array(readable, pa.bool_())],
                ["doc_name", "page_number", "page_text", "readable"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    name = F.element_at(F.split("path", "/"), -1) if name is None else name
    return files.select(name.alias("doc_name"), "content").mapInArrow(pages, PAGES)
