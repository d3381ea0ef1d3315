"""Read and write WARC web archives (ISO 28500) using Spark's built-in text data source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    endswith,
    format_string,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    startswith,
    substr,
    substring,
    substring_index,
    url_decode,
)

from landfall.sources.folders import Folder
from landfall.sources.workspace import materialize

_RECORD_END = "\r\n\r\n"
_VERSION_START = "WARC/1."
_BOUNDARY = _RECORD_END + _VERSION_START


def write_warc(pages: DataFrame, output_dir: str, compress: bool = True) -> None:
    """Write ``(page_id, url, html)`` rows as resource records to a new directory, one file per task.

    Output is deterministic for the same rows and partitioning. Null fields are written as empty,
    and line breaks in URLs are percent-encoded. Duplicate rows produce duplicate records, and other
    columns are ignored. Pages have no timestamp, so every record is dated at the Unix epoch.
    """
    html, url = (coalesce(name, lit("")) for name in ("html", "url"))
    header = format_string(
        "WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:%s>\r\n"
        "WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        coalesce(col("page_id").cast("string"), lit("")),
        replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")),
        octet_length(html),
    )
    writer = pages.select(concat(header, html)).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(
        output_dir, compression="gzip" if compress else "none", lineSep=_RECORD_END
    )

    folder = Folder(pages.sparkSession, output_dir)
    part_files = [name for name in folder.names() if name.startswith("part-")]
    for index, name in enumerate(part_files):
        (folder / name).move_to(folder / f"pages-{index:06d}.warc{'.gz' * compress}")


def compute_record_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hash every record in the ``.warc`` and ``.warc.gz`` files under ``input_dir``, recursively.

    Returns ``file`` (relative to ``input_dir``), ``offset`` and ``length`` in uncompressed bytes,
    ``record_id``, ``url`` and ``digest``, the SHA-256 of the record without its trailing blank lines.

    Files are split wherever a blank line is followed by a version line, ignoring Content-Length.
    This allows uncompressed files to be read in parallel, and a corrupt header affects no other
    record. A payload that contains this delimiter counts as two records. Unparseable headers are
    null, and a compressed file is read up to the point where decompression fails.
    """
    segments = materialize(_read_segments(spark, input_dir))
    stride = col("size") + len(_BOUNDARY)
    file_window = Window.partitionBy("file")
    splits = segments.groupBy("file", "split").agg(F.sum(stride).alias("bytes"))
    splits = splits.select(
        "file",
        "split",
        (F.sum("bytes").over(file_window.orderBy("split")) - col("bytes")).alias(
            "before"
        ),
        (F.sum("bytes").over(file_window) - len(_BOUNDARY)).alias("file_size"),
    )
    cumulative_bytes = F.sum(stride).over(
        Window.partitionBy("file", "split").orderBy("place")
    )
    end = col("before") + cumulative_bytes - len(_VERSION_START)
    start = greatest(end - stride, lit(0))
    records = segments.join(splits, ["file", "split"])
    records = records.withColumns(
        {"offset": start, "length": least(end, "file_size") - start}
    )
    return records.select("file", "offset", "length", "record_id", "url", "digest")


def _read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read metadata per delimited segment. A file's first and last include a partial delimiter."""
    lines = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
        ignoreCorruptFiles=True,
    ).text(input_dir, lineSep=_BOUNDARY)
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    data = col("value").cast("binary")
    prefix_len = startswith(data, lit(_VERSION_START.encode())).cast("int") * len(
        _VERSION_START
    )
    suffix_len = endswith(data, lit(_RECORD_END.encode())).cast("int") * len(
        _RECORD_END
    )
    body = substring(data, prefix_len + 1, length(data) - prefix_len - suffix_len)
    return lines.select(
        substr(path, lit(len(Folder(spark, input_dir).uri()) + 2)).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        length(data).cast("bigint").alias("size"),
        _extract_header("WARC-Record-ID").alias("record_id"),
        _extract_header("WARC-Target-URI").alias("url"),
        sha2(body, 256).alias("digest"),
    )


def _extract_header(name: str) -> Column:
    headers = substring_index("value", _RECORD_END, 1)
    return nullif(
        regexp_extract(headers, f"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )
