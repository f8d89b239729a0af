"""Lines of text files of any size, read from a folder in pieces.

Spark cuts large files into splits and reads them in parallel.  A split knows
where it starts but not how many bytes lie before its first whole line, so the
files are read twice: once to add up the bytes of each split's lines, a row for
each split, and once for the lines.  Inside a split only their lengths go
through a running sum; the texts stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geotally.session import scratch_dir
from geotally.sources.files import FILE_COLUMNS, distinct_files
from geotally.tasks import ship_by_value

ship_by_value(__name__)

#: Bytes that may follow one another without a line feed.  Files with longer
#: stretches are taken for files whose lines end in CR, and read by that.  Those
#: that have such stretches even so hold very long lines, which are read whole.
LONGEST_PIECE = 64 << 20


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Writes the ``content`` of each delivered file, unchanged and in UTF-8, to
    a file of its own in ``folder``: (file_name, name), ``name`` being the new one.

    ``folder`` is a path or a URI of a file system that pyarrow can open.  A file
    appears there only when it is complete, however often its task is run."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                unfinished = f"{root}/_{uuid4().hex}"  # readers pass over names that begin so
                with system.open_output_stream(unfinished) as file:
                    file.write((content.as_py() or "").encode("utf-8", "surrogatepass"))
                system.move(unfinished, f"{root}/{name.as_py()}")
            yield batch.select(["file_name", "name"])

    name = F.sha2(F.concat_ws("\u0000", *(F.coalesce(F.col(c).cast("string"), F.lit("\u0001")) for c in FILE_COLUMNS)), 256)
    named = distinct_files(files).select("file_name", name.alias("name"), "content")
    path = scratch_dir(files.sparkSession, "file-names")
    named.mapInArrow(write, "file_name string, name string").write.parquet(path)
    return files.sparkSession.read.parquet(path)


@F.pandas_udf(LongType())
def _bytes_before(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Bytes of the lines before each line of a split, given (split, bytes) in reading order."""
    current, total = None, 0
    for split, size in parts:
        split, size = split.to_numpy(np.int64), size.to_numpy(np.int64)
        before = np.cumsum(size) - size
        starts = np.flatnonzero(np.concatenate(([True], split[1:] != split[:-1])))
        # What the batch held before the split began, less what earlier batches held of it.
        shift = before[starts].copy()
        if split[0] == current:
            shift[0] -= total
        before = before - np.repeat(shift, np.diff(np.append(starts, len(split))))
        current, total = split[-1], int(before[-1] + size[-1])
        yield pd.Series(before)


def _pieces(spark: SparkSession, paths: list[str], separator: str, longest: int) -> DataFrame:
    """(path, size, start, value) of the stretches between separators, without those over ``longest``."""
    reader = spark.read.option("lineSep", separator) \
        .option("mapreduce.input.linerecordreader.line.maxlength", longest)
    return reader.text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("start"), "value")


def _splits(pieces: DataFrame) -> DataFrame:
    """(path, start, base, whole) for each split: the bytes before its first
    line, and whether all of the file was read."""
    splits = pieces.groupBy("path", "size", "start").agg(F.sum(F.octet_length("value") + 1).alias("bytes"))
    file = Window.partitionBy("path")
    # The last line may lack its separator; a byte-order mark of 3 bytes is not read as text.
    left = F.col("size") - F.sum("bytes").over(file)
    return splits.select("path", "start", left.isin(-1, 0, 2, 3).alias("whole"),
                         (F.sum("bytes").over(file.orderBy("start")) - F.col("bytes")
                          + F.when(left >= 2, 3).otherwise(0)).alias("base"))


def _lines(pieces: DataFrame, splits: DataFrame, separator: str) -> DataFrame:
    """(path, line_offset, line) for all lines of the files that ``splits`` holds."""
    value = F.col("value")
    if separator == "\n":
        returned = value.endswith("\r")  # CR LF, or a CR at the very end
        body, other = F.when(returned, F.left(value, F.length(value) - 1)).otherwise(value), "\r"
    else:
        returned, body, other = F.lit(False), value, "\n"
    parts = pieces.select("path", "size", "start", returned.alias("returned"), F.posexplode(F.split(body, other)).alias("part", "line"),
                          (F.size(F.split(body, other)) - 1).alias("last"))
    sized = parts.select("path", "size", "start", "part", "last", "line", (
        F.octet_length("line") + 1 + (F.col("returned") & (F.col("part") == F.col("last"))).cast("int")).alias("bytes"))
    # Not deterministic to Spark, as it depends on the rows before: no filter may be moved ahead of it.
    placed = sized.withColumn("before", _bytes_before.asNondeterministic()(F.xxhash64("path", "start"), F.col("bytes").cast("long")))
    found = placed.join(splits, ["path", "start"]).withColumn("line_offset", F.col("base") + F.col("before"))
    if separator == "\r":
        # A line feed right after a CR belongs to it, and nothing starts at the end of the file.
        after = (F.col("part") == 0) & (F.col("last") > 0) & (F.col("line") == "") & (F.col("line_offset") > 3)
        found = found.where(~after & (F.col("line_offset") < F.col("size")))
    return found.select("path", "line_offset", "line")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_offset, line) for every line of every file in ``folder``.

    Lines end at LF, CR LF or CR; ``line_offset`` is the position of a line's
    first byte in its file.  A leading byte-order mark counts 3 bytes and is in
    no line.  Files are never held as a whole, and neither their number of
    splits nor where those begin changes a row.  Empty files have no lines."""
    found, left = [], [folder]
    for separator, longest in (("\n", LONGEST_PIECE), ("\r", LONGEST_PIECE), ("\n", 2**31 - 1)):
        pieces = _pieces(spark, left, separator, longest)
        path = scratch_dir(spark, "text-splits")
        _splits(pieces).write.parquet(path)
        splits = spark.read.parquet(path)
        found.append(_lines(pieces, splits.where("whole").drop("whole"), separator))
        # Files of which nothing was read have no splits.  Only names come here, and only of files with long stretches.
        files = spark.read.format("binaryFile").load(left).where("length > 0").select("_metadata.file_path")
        whole = splits.where("whole").select("path").distinct()
        left = [unquote(r["file_path"]) for r in files.join(whole, F.col("file_path") == F.col("path"), "left_anti").collect()]
        if not left:
            break
    return reduce(DataFrame.union, found)
