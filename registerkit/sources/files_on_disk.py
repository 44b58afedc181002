"""Register exports read straight from files: CSV (UTF-8 or UTF-16) and ZIP archives.

These readers serve exports that sit in a folder rather than in a table of
delivered bytes. CSV text is read by Spark's CSV and text sources, which split
files by line across tasks when the line ending is known: for UTF-16LE text the
reader needs ``encoding`` and the exact ``lineSep``, because a wrong separator
silently leaves a ``\\r`` in the last column or finds no rows. ZIP archives are
read whole with the ``binaryFile`` source and handed to the delivered-file
decoders (``sources.delivered``), one archive per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from registerkit.schema import RAW_COLUMNS
from registerkit.sources import delivered


def delivered_files(
    spark: SparkSession,
    path: str,
    member_name: str | None = None,
    encoding: str = "UTF-16LE",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Files under ``path`` in the delivered-files shape (name, time, bytes and metadata).

    ``member_name`` names the CSV inside each archive (NULL for plain CSV files).
    A ``manifest`` with ``file_name`` and any of ``published_md5`` and
    ``expected_rows`` supplies what the sender declared.
    """
    raw = spark.read.format("binaryFile").load(path)
    files = raw.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("delivered_at"),
        F.lit(member_name).cast("string").alias("member_name"),
        F.lit(encoding).alias("encoding"),
        "content",
    )
    declared = ["published_md5", "expected_rows"]
    if manifest is not None:
        kept = [c for c in declared if c in manifest.columns]
        files = files.join(manifest.select("file_name", *kept), "file_name", "left")
    for c, t in (("published_md5", "string"), ("expected_rows", "long")):
        if c not in files.columns:
            files = files.withColumn(c, F.lit(None).cast(t))
    return files.select(
        "file_name", "delivered_at", "member_name", "encoding", "published_md5", "expected_rows", "content"
    )


def _text_lines(spark: SparkSession, path: str, encoding: str, line_sep: str) -> DataFrame:
    """Physical lines with their file and position: ``file_name, block, seq, line``."""
    raw = (
        spark.read.option("encoding", encoding)
        .option("lineSep", line_sep)
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            "value",
        )
    )
    # The text source keeps the raw bytes; decode them with the file's encoding.
    line = F.decode(F.col("value").cast("binary"), encoding)
    return raw.select("file_name", "block", "seq", F.regexp_replace(line, r"^\uFEFF", "").alias("line"))


def detect_line_sep(spark: SparkSession, path: str, encoding: str = "UTF-16LE") -> str:
    """``\\r\\n`` when every line of the files under ``path`` ends in CR before LF, else ``\\n``.

    The last line of a file may lack an ending.
    """
    cr = F.col("line").endswith("\r")
    files = _text_lines(spark, path, encoding, "\n").groupBy("file_name").agg(
        F.count_if(cr).alias("cr"),
        F.count_if(~cr).alias("bare"),
        F.max_by((~cr).cast("int"), F.struct("block", "seq")).alias("last_bare"),
    )
    row = files.agg(F.sum("cr").alias("cr"), F.sum(F.col("bare") - F.col("last_bare")).alias("bare")).first()
    return "\r\n" if row["cr"] and not row["bare"] else "\n"


def read_csv_strict(
    spark: SparkSession,
    path: str,
    columns: list[str] = RAW_COLUMNS,
    encoding: str = "UTF-8",
    line_sep: str | None = None,
) -> DataFrame:
    """Register CSV as all-text columns plus ``file_name``; a malformed record fails the read.

    Header line, comma separators, doubled quotes inside quotes. ``FAILFAST``
    only checks the columns an action parses, so checks that must see every
    record (``check_row_count``) parse them all.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *columns)


def records_digest(columns: list[str] = RAW_COLUMNS) -> Column:
    """Order-independent digest of all fields of the records (XOR of row hashes).

    Computing it needs every field, so a strict reader parses whole records;
    a plain count would let Spark skip parsing (and skip FAILFAST's checks).
    """
    return F.bit_xor(F.xxhash64(*[F.col(c) for c in columns]))


def check_row_count(df: DataFrame, expected: int | None = None) -> DataFrame:
    """Records per file with every field parsed, and their digest; ``ok`` compares with ``expected``."""
    counted = df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"), records_digest().alias("records_digest")
    )
    if expected is None:
        return counted
    return counted.withColumn("ok", F.col("data_rows") == F.lit(expected))


def profile_lines(spark: SparkSession, path: str, encoding: str = "UTF-8", line_sep: str = "\n") -> DataFrame:
    """Physical and blank (empty or Unicode whitespace) lines per file."""
    lines = _text_lines(spark, path, encoding, line_sep)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("physical_lines"),
        F.count_if(delivered.is_blank_line(F.col("line"))).alias("blank_lines"),
    )


def check_header(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    line_sep: str = "\n",
    columns: list[str] = RAW_COLUMNS,
) -> DataFrame:
    """Each file's header line and whether it names ``columns`` exactly (order and case).

    The header is the first line of the split that starts the file; within a
    split, lines keep their order.
    """
    lines = _text_lines(spark, path, encoding, line_sep).where(F.col("block") == 0)
    first = lines.groupBy("file_name").agg(F.min_by("line", "seq").alias("header"))
    return first.select("file_name", "header", delivered.header_matches(F.col("header"), columns).alias("header_ok"))


def transcode_csv(
    spark: SparkSession,
    src: str,
    dst: str,
    columns: list[str] = RAW_COLUMNS,
    encoding: str = "UTF-16LE",
    line_sep: str | None = None,
) -> DataFrame:
    """Rewrite CSV exports under ``src`` as UTF-8 copies under ``dst`` (one folder per file).

    Records are unchanged: padded spaces are kept (the writer trims them by
    default) and quotes are doubled where needed. Returns the copies read back.
    """
    sep = line_sep or detect_line_sep(spark, src, encoding)
    rows = read_csv_strict(spark, src, columns, encoding, sep)
    (
        rows.write.partitionBy("file_name")
        .mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("lineSep", "\n")
        .csv(dst)
    )
    copies = (
        spark.read.schema(StructType([StructField(c, StringType(), True) for c in columns]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(dst)
    )
    return copies.select("file_name", *columns)


def verify_checksums(files: DataFrame) -> DataFrame:
    """MD5 of each delivered file against the published one; raises if any differs.

    Returns ``file_name, md5, matches`` (``matches`` is NULL where nothing was
    published). The digests are computed by Spark over the file bytes.
    """
    from registerkit.operators.quality import CheckFailed

    checked = delivered.md5_matches(files)
    bad = checked.where(F.col("matches") == F.lit(False)).select("file_name").limit(5).collect()
    if bad:
        raise CheckFailed(f"checksum mismatch: {[r['file_name'] for r in bad]}")
    return checked


def read_zip_member(spark: SparkSession, path: str, member: str, encoding: str = "UTF-16LE") -> DataFrame:
    """Lines of the CSV ``member`` inside each ZIP archive under ``path``.

    Archives are opened in memory, one per task; an archive without the member,
    or whose member path would leave the archive root, yields no lines.
    """
    files = delivered_files(spark, path, member_name=member, encoding=encoding)
    return delivered.text_lines(delivered.open_files(files))
