"""File utilities that work on any Hadoop-compatible file system."""

from collections.abc import Callable

from pyspark.sql import SparkSession

# Small row groups let Spark split a table evenly across read tasks, regardless of file size.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or `[]` if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder that is deleted when the Spark application exits; return a callback to delete it early."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def delete_folder() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return delete_folder


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, which must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
