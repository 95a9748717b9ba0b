"""Path utilities for any file system Spark can access: local, HDFS or an object store."""

from contextlib import closing
from posixpath import basename

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(root_uri: str, *segments: str) -> str:
    """Join path segments to a root such as ``/data``, ``file:///data`` or ``s3a://bucket/in``."""
    root = str(root_uri)
    if not root:
        raise ValueError("The root of a path must not be empty.")
    return "/".join(
        [root.removesuffix("/"), *(segment.strip("/") for segment in segments)]
    )


def get_file_system(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri`` in absolute form, including its file system scheme."""
    fs, path = get_file_system(spark, uri)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = get_file_system(spark, uri)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, resolve(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = get_file_system(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_files_recursive(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Recursively list the relative path and size of each file in ``folder``, sorted by path."""
    fs, path = get_file_system(spark, folder)
    files = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory():
            nested_files = list_files_recursive(spark, resolve(folder, name))
            files += [(f"{name}/{file}", size) for file, size in nested_files]
        else:
            files.append((name, status.getLen()))
    return sorted(files)


def list_data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """List files like :func:`list_files_recursive`, excluding metadata and hidden files."""
    files = list_files_recursive(spark, folder)
    return [
        (file, size)
        for file, size in files
        if not basename(file).startswith(("_", "."))
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = get_file_system(
        spark, source
    ), get_file_system(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already.")
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"{source} could not be moved to {target}.")


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small file into a string."""
    fs, path = get_file_system(spark, uri)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, uri: str, content: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, temp_path = get_file_system(spark, f"{uri}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content.encode())
    move(spark, f"{uri}.draft", uri)
