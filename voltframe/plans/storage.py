"""Writing job outputs below the shared folder and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.session import new_run_dir, shared_dir
from voltframe.sources.files import Files, landed_files


def store(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
          mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading the written files back cuts the lineage: later steps and retried
    tasks start from the stored table instead of recomputing it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_for_job(spark: SparkSession, job: str, outputs: dict[str, DataFrame],
                  partition_by: dict[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """Write several outputs of one job run into a fresh run folder."""
    root = new_run_dir(spark, job)
    partition_by = partition_by or {}
    return {name: store(df, f"{root}/{name}", partition_by.get(name)) for name, df in outputs.items()}


def _input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Number and digest of the input tables' files, which change with every file that lands."""
    files = landed_files(spark, sorted(paths)).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    count, digest = files.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{count}-{(digest or 0) % 2 ** 64:016x}"


def _code_fingerprint() -> str:
    """Hash of this package's source, so a code change never reuses an old stage."""
    import hashlib
    from pathlib import Path

    global _CODE_KEY
    if _CODE_KEY is None:
        root = Path(__file__).resolve().parents[1]
        h = hashlib.sha1()
        for f in sorted(root.rglob("*.py")) + sorted(root.rglob("*.sql")):
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
        _CODE_KEY = h.hexdigest()[:12]
    return _CODE_KEY


_CODE_KEY: str | None = None


def stage_table(spark: SparkSession, name: str, base_dir: str, inputs: Sequence[str],
                build, partition_by: Sequence[str] | None = None) -> DataFrame:
    """A stored intermediate table, written once per version of its inputs.

    The table lives below the shared folder under a key made of the stage name,
    the library version and a fingerprint of the input tables; later
    jobs over unchanged inputs read the stored copy instead of recomputing it,
    as the stages of a daily pipeline hand tables to each other.  Set
    ``spark.voltframe.reuseStages=false`` to rebuild every time.
    """
    from voltframe import __version__

    if spark.conf.get("spark.voltframe.reuseStages", "true").lower() == "false":
        return store(build(), f"{new_run_dir(spark, name)}/table", partition_by)
    files = Files(spark)
    key = _input_fingerprint(spark, [f"{base_dir.rstrip('/')}/{t}.parquet" for t in inputs])
    final = f"{shared_dir(spark)}/voltframe/stages/{name}/{__version__}-{_code_fingerprint()}-{key}"
    if not files.exists(f"{final}/_SUCCESS"):
        tmp = f"{new_run_dir(spark, name)}/table"
        store(build(), tmp, partition_by)
        files.rename(tmp, final)
    return spark.read.parquet(final)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a stage or result table; CSV exports carry a header row."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    else:
        writer.format(fmt).save(path)


def export_csv(spark: SparkSession, job: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Export tables as headed CSV files and read them back; CSV tells no empty text from a null.

    Each table has one current export, ``exports/<job>/<name>`` below the shared
    folder.  A new export takes its place; the earlier one moves aside.
    """
    root = f"{shared_dir(spark)}/voltframe/exports/{job}"
    for name, df in tables.items():
        Files(spark).replace(lambda path, df=df: write_table(df, path, "csv"), root, name)
    return {name: spark.read.schema(df.schema).csv(f"{root}/{name}", header=True, escape='"', multiLine=True)
            for name, df in tables.items()}
