"""Lightweight metadata operations on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _get_jvm_class(spark, "hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if len(paths) == 0:
        return []
    # Fetch all paths as a single "{path,path}" string to avoid several Py4J calls per entry.
    listing = _get_jvm_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return sorted(entry[:-1] for entry in listing.split(f"{paths[0].getParent()}/")[1:])


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, path: str) -> str:
    """Return a signature of a file's size and modification time, for change detection."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder, excluding markers such as ``_SUCCESS``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    marker_count = sum(
        name.startswith(("_", ".")) for name in list_names(spark, folder)
    )
    return fs.getContentSummary(hadoop_path).getFileCount() - marker_count


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small UTF-8 file. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def make_scratch_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder under ``parent`` that is deleted when the JVM exits."""
    folder = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
