"""Stored tables whose content changes in one step.

A table folder holds `data`, with one folder per write, and `commits`, with one
small numbered file per version that names the data folders of that version.
Data is written first and the commit file is moved into place last, so readers,
and whoever comes after a stop, find either the old table or the new one. A
number can be taken once only: writers in several processes cannot undo each
other's changes.

A write removes older data folders made by the same process, except those of the
version before; what earlier runs wrote stays."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Data folders that this process wrote and committed, per table.
_WRITTEN: dict[str, set[str]] = {}


def _files(spark: SparkSession, path: str):
    """(file system, Hadoop path) of a path on any storage that Spark can use."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, hidden ones left out, in order."""
    fs, place = _files(spark, path)
    if not fs.exists(place):
        return []
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(place)) if n[0] not in "._")


def write_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a whole small file at once; False, and no change, if it exists already."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder, name = path.rsplit("/", 1)
    fs, hidden = _files(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(hidden)
    out.write(text.encode())
    out.close()
    context = hadoop.FileContext.getFileContext(hidden.toUri() if hidden.toUri().getScheme() else fs.getUri(),
                                                spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(hidden, hadoop.Path(path), no_options)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in str(error.java_exception):
            raise
        fs.delete(hidden, False)
        return False


def read_file(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, place = _files(spark, path)
    source = fs.open(place)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def current(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """(number, data folders) of the latest version; (0, []) if there is none."""
    numbers = _names(spark, f"{path}/commits")
    if not numbers:
        return 0, []
    return int(numbers[-1]), read_file(spark, f"{path}/commits/{numbers[-1]}").splitlines()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the table has a version."""
    return bool(_names(spark, f"{path}/commits"))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The latest version of a table. Columns that `schema` adds read NULL in older files."""
    number, folders = current(spark, path)
    if not number:
        raise FileNotFoundError(f"no table at {path}")
    if not folders:
        return spark.createDataFrame([], schema or StructType())
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[f"{path}/data/{folder}" for folder in folders])


def relation(path: str) -> str:
    """The latest version of a table written by `replace_table`, as SQL text that looks it up on every read."""
    data, commits = (f"{path}/{part}".replace("`", "``") for part in ("data", "commits"))
    return (f"(SELECT * EXCEPT (version) FROM parquet.`{data}` WHERE version = "
            f"(SELECT substring(max_by(value, _metadata.file_name), 9) FROM text.`{commits}`))")


def _commit(spark: SparkSession, path: str, name: str, change: Callable[[list[str]], list[str]], base: int | None = None) -> None:
    """Switch to the version that `change` makes of the latest one's folders and the new folder `name`.

    With `base`, the change was computed from that version: a later one is an error."""
    while True:
        number, folders = current(spark, path)
        if base is not None and number != base:
            raise RuntimeError(f"{path} was changed by another writer")
        kept = change(folders)
        if write_file(spark, f"{path}/commits/{number + 1:012d}", "\n".join(kept)):
            break
        if base is not None:
            raise RuntimeError(f"{path} was changed by another writer")
    live = {folder.split("/")[0] for folder in [*folders, *kept]}
    written = _WRITTEN.setdefault(path, set())
    written.add(name)
    for old in [old for old in written if old not in live]:
        _remove(spark, f"{path}/data/{old}")
        written.discard(old)


def _remove(spark: SparkSession, path: str) -> None:
    fs, place = _files(spark, path)
    fs.delete(place, True)


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    name = f"version=v{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    try:
        writer.parquet(f"{path}/data/{name}")
    except Exception:
        _remove(df.sparkSession, f"{path}/data/{name}")
        raise
    return name


def create_table(spark: SparkSession, path: str) -> None:
    """Give the table a first version without rows, unless another writer has given it one."""
    write_file(spark, f"{path}/commits/{1:012d}", "")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table with the query result and return it read back.

    The result may be computed from the table's present rows."""
    name = _write(df, path)
    _commit(df.sparkSession, path, name, lambda _: [name])
    return read_table(df.sparkSession, path)


def replace_parts(df: DataFrame, path: str, part: str, base: int | None = None) -> None:
    """Replace the parts of the table whose value of column `part` occurs in `df`, and leave the others.

    Each part is a folder of its own. `base` is the version that the rows were
    computed from, if they depend on it."""
    spark = df.sparkSession
    name = _write(df, path, part)
    new = [n for n in _names(spark, f"{path}/data/{name}") if "=" in n]
    _commit(spark, path, name, lambda folders: sorted(
        [f for f in folders if f.split("/")[-1] not in new] + [f"{name}/{n}" for n in new],
        key=lambda f: f.split("/")[-1]), base)


def read_parts(spark: SparkSession, path: str, part: str, values: list, schema: StructType) -> DataFrame:
    """Rows of the parts that hold one of these values of the part column, which is left out."""
    wanted = {f"{part}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for v in values}
    folders = [f"{path}/data/{f}" for f in current(spark, path)[1] if f.split("/")[-1] in wanted]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
