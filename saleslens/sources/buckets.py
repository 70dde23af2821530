"""A Parquet table in hash buckets, of which an update rewrites only those that it touches.

Every version has a manifest: which bucket lies in which version's folder. A version counts once its
manifest is in place, so a job that fails halfway leaves the version before it as it was, and
readers of that version are never disturbed.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, which may be remote."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class BucketedTable:
    """A table at ``path`` whose rows are dealt to ``buckets`` folders by a hash of ``keys``.

    All rows with equal keys share a bucket. Rows whose keys are all null are dealt by their whole
    content, so that they don't pile up; no update can ask for them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType, keys: tuple[str, ...], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path, schema, keys, buckets
        self._made: set[tuple[int, int]] = set()

    def bucket(self, columns: list[str] | None = None) -> Column:
        """The bucket of a row, given all ``columns`` of it if its keys may be null."""
        number = F.xxhash64(*self.keys)
        if columns:
            number = F.when(F.coalesce(*[F.col(k).cast("string") for k in self.keys]).isNull(), F.xxhash64(*columns)).otherwise(number)
        return F.pmod(number, F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``: at most as many numbers as there are buckets."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def _manifest_path(self, version: int) -> str:
        return os.path.join(self.path, "manifests", f"{version}.json")

    def _bucket_path(self, version: int, bucket: int) -> str:
        return os.path.join(self.path, "rows", f"version={version}", f"{BUCKET}={bucket}")

    def has_version(self, version: int) -> bool:
        path, fs = hadoop_path(self.spark, self._manifest_path(version))
        return fs.exists(path)

    def latest_version(self) -> int:
        """The newest version; fails if there is none."""
        path, fs = hadoop_path(self.spark, os.path.join(self.path, "manifests"))
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        versions = [int(name.removesuffix(".json")) for name in names if name[:1].isdigit()]
        if not versions:
            raise ValueError(f"{self.path} is missing or holds no version")
        return max(versions)

    def manifest(self, version: int) -> dict[int, int]:
        """For each bucket with rows, the version that wrote it."""
        path, fs = hadoop_path(self.spark, self._manifest_path(version))
        if not fs.exists(path):
            raise ValueError(f"version {version} of {self.path} is missing")
        stream = fs.open(path)
        try:
            content = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        if content["buckets"] != self.buckets:
            raise ValueError(f"{self.path} has {content['buckets']} buckets, not {self.buckets}")
        return {int(bucket): v for bucket, v in content["written_by"].items()}

    def _store_manifest(self, version: int, manifest: dict[int, int]) -> None:
        """Write the manifest under another name first, so that it is never seen half written."""
        path, fs = hadoop_path(self.spark, self._manifest_path(version))
        draft, _ = hadoop_path(self.spark, os.path.join(self.path, "manifests", f"_draft-{version}.json"))
        stream = fs.create(draft, True)
        try:
            stream.write(json.dumps({"buckets": self.buckets, "written_by": manifest}).encode())
        finally:
            stream.close()
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        overwrite = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        files = hadoop.FileContext.getFileContext(fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(draft, path, overwrite)

    def read(self, version: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The rows of a version, the latest by default, or only those in some buckets."""
        manifest = self.manifest(self.latest_version() if version is None else version)
        paths = [self._bucket_path(v, b) for b, v in sorted(manifest.items()) if only is None or b in only]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, version: int, replaces: list[int] | None = None) -> None:
        """Store a version. ``rows`` are the whole new content of the buckets in ``replaces``; all others
        stay as they are in the version before. Without ``replaces`` the rows are the whole table.

        Writing a version again gives the same result, so a job may be repeated.
        """
        manifest = {} if replaces is None else self.manifest(version - 1)
        names = rows.columns
        folder = os.path.join(self.path, "rows", f"version={version}")
        dealt = rows.withColumn(BUCKET, self.bucket(names)).repartition(BUCKET)
        dealt.write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
        path, fs = hadoop_path(self.spark, folder)
        written = {int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path) if s.isDirectory()}
        manifest = {b: v for b, v in manifest.items() if replaces is not None and b not in replaces}
        manifest |= dict.fromkeys(written, version)
        self._made |= {(version, b) for b in written}
        self._store_manifest(version, manifest)

    def drop_replaced(self, version: int) -> int:
        """Delete buckets that ``version`` and the one before it no longer use, if this object wrote them.

        Returns how many. Versions before these two can't be read any more. What earlier runs wrote
        stays.
        """
        used = {(v, b) for n in (version - 1, version) if self.has_version(n) for b, v in self.manifest(n).items()}
        unused = {made for made in self._made if made not in used and made[0] < version}
        for made in unused:
            path, fs = hadoop_path(self.spark, self._bucket_path(*made))
            fs.delete(path, True)
        self._made -= unused
        return len(unused)
