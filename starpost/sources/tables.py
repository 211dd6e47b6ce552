"""Read the input tables with their declared schemas, in batch or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starpost.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: the folder ``<base_dir>/<name>.parquet``
    when it is one (every file inside becomes input as it appears), else the
    single file of that name."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, table_path(base_dir, name)):
        return reader.option("recursiveFileLookup", "true").parquet(table_path(base_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_folder_stream(spark: SparkSession, folder: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder (and its subfolders) whose parquet files all
    hold rows of table ``name``; files added later are picked up in order of
    arrival."""
    reader = spark.readStream.schema(TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files (one record per line) as ``line_id, file_name, line``.

    ``line_id`` is unique and rises with the position inside each file;
    ``file_name`` is the full path of the file the line came from.  Use this to
    run the review and catalog jobs directly on delivered files."""
    from pyspark.sql import functions as F
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file_name"),
        F.col("value").alias("line"))


def parse_post_documents(raw: DataFrame, text_col: str = "value", ts_col: str = "timestamp") -> DataFrame:
    """Raw post documents (JSON text, e.g. a Kafka value or a text file line) as
    rows of the declared post schema; ``ts`` is taken from ``ts_col`` (arrival
    time).  Works on batch and streaming input."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    from starpost.schemas import POSTS
    doc_schema = T.StructType([f for f in POSTS.fields if f.name != "ts"])
    doc = F.from_json(F.col(text_col).cast("string"), doc_schema)
    return raw.select(doc.alias("_d"), F.col(ts_col).alias("ts")).select(
        *[F.col(f"_d.{f.name}").alias(f.name) if f.name != "ts" else F.col("ts") for f in POSTS.fields])
