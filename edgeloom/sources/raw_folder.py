"""The raw zone: a folder tree of text files, on any file system that the session is configured for.

Data is loaded by Spark's built-in readers. This module only selects their input files, including those that Spark
would normally skip because of their names.
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.encoding import percent_decode
from edgeloom.operators.keyed import union_all
from edgeloom.session import overridden
from edgeloom.sources.filesystem import Folder

WHOLE_FILE_BYTES = 16 << 20

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("ms", "UTC"),
    }
)
# Paths that Spark skips as hidden or in progress, or that contain a colon, which breaks Hadoop's local checksums.
_SPECIAL_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_|:"
_ALIAS_ROOT = "viewfs://edgeloom-"
# By default, Spark launches one listing task per explicit file path just to get its size.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILES_PER_LISTING_TASK = 1_000
# Files that are read whole at any size: the line reader would try to decompress them, or their name has a colon.
_UNSPLITTABLE_PATTERN = r"(?:\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)|:[^/]*)\z"


def file_name(file_path: Column) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(file_path, "/", -1)


def table_name(file_path: Column) -> Column:
    """Return a file's table name, which is its file name up to the first dot."""
    return F.substring_index(file_name(file_path), ".", 1)


def matches_wildcard(file_path: Column, wildcard: str) -> Column:
    """Check whether the full file name matches. ``*`` matches any sequence of characters and ``?`` exactly one."""
    pattern = "".join(
        {"*": ".*", "?": "."}.get(char) or re.escape(char) for char in wildcard
    )
    return file_name(file_path).rlike(rf"(?s)\A{pattern}\z")


@dataclasses.dataclass(frozen=True)
class RawFolder:
    """A set of files under ``root``. ``files`` lists their relative ``file_path``, ``size_bytes`` and ``modified_at``.

    Files of up to ``whole_bytes`` are read whole, and larger ones are split across tasks. If ``selection`` is set,
    the set contains every file under the root whose ``file_path`` satisfies that predicate, so Spark can scan the
    root instead of an explicit list of paths.
    """

    root: str
    files: DataFrame
    whole_bytes: int = WHOLE_FILE_BYTES
    selection: Column | None = None

    @classmethod
    def discover(cls, spark: SparkSession, root: str, wildcard: str = "*") -> RawFolder:
        """Find matching files recursively, including empty files and those that Spark treats as hidden."""
        root_folder = Folder(spark, root)
        if not root_folder.exists():
            raise FileNotFoundError(f"there is no raw folder {root}")
        listing = pa.Table.from_batches(
            (pa.record_batch(batch, _LISTING_SCHEMA) for batch in root_folder.walk()),
            _LISTING_SCHEMA,
        )
        files_df = spark.createDataFrame(listing.combine_chunks())
        return cls(root, files_df, selection=F.lit(True)).where(
            matches_wildcard(F.col("file_path"), wildcard)
        )

    @property
    def storage(self) -> Folder:
        """The root as a :class:`Folder`, for direct access to individual files."""
        return Folder(self.files.sparkSession, self.root)

    def where(self, condition: Column) -> RawFolder:
        """Filter the files by a condition on ``file_path``. Excluded files are never opened."""
        selection = None if self.selection is None else self.selection & condition
        return dataclasses.replace(
            self, files=self.files.where(condition), selection=selection
        )

    def of_tables(self, *table_names: str) -> RawFolder:
        """Select the files that belong to the given tables."""
        return self.where(table_name(F.col("file_path")).isin(*table_names))

    def dated(self, manifest_df: DataFrame) -> RawFolder:
        """Override ``modified_at`` with the manifest's value for each ``file_path``, if any. Used for copied files."""
        mtimes_df = manifest_df.select(
            "file_path", F.col("modified_at").alias("stated")
        )
        df = self.files.join(mtimes_df, "file_path", "left").withColumn(
            "modified_at", F.nvl("stated", "modified_at")
        )
        return dataclasses.replace(self, files=df.drop("stated"))

    def large_files(self) -> dict[str, int]:
        """Return a path-to-size mapping of the splittable files larger than ``whole_bytes``."""
        return dict(
            self.files.where(self._is_large())
            .select("file_path", "size_bytes")
            .collect()
        )

    def texts(self, also: Sequence[str] = ()) -> DataFrame:
        """Read ``file_path`` and full ``text`` for non-empty small or unsplittable files, plus those in ``also``."""
        is_whole = (F.col("size_bytes") > 0) & ~self._is_large()
        in_root_scan = ~F.col("file_path").rlike(_SPECIAL_PATH_PATTERN) & F.lit(
            self.selection is not None
        )
        explicit_paths = [
            *also,
            *(
                row.file_path
                for row in self.files.where(is_whole & ~in_root_scan)
                .select("file_path")
                .collect()
            ),
        ]
        scans = (
            [self._scan_files("binaryFile", explicit_paths)]
            if explicit_paths or self.selection is None
            else []
        )
        if self.selection is not None:
            root_scan_df = self._scan(
                "binaryFile", [self.storage.uri()], {"recursiveFileLookup": "true"}
            )
            scans.append(root_scan_df.where(is_whole & in_root_scan & self.selection))
        return union_all(
            df.select("file_path", F.col("content").cast("string").alias("text"))
            for df in scans
        )

    def lines(self, paths: Sequence[str]) -> DataFrame:
        """Read each line's ``file_path``, ``text``, ``split`` offset, and a ``row`` ID sequential within the split."""
        split = F.col("_metadata.file_block_start").alias("split")
        row_id = F.monotonically_increasing_id().alias("row")
        scan_df = self._scan_files("text", paths, lineSep="\n")
        return scan_df.select("file_path", F.col("value").alias("text"), split, row_id)

    def _is_large(self) -> Column:
        return (F.col("size_bytes") > self.whole_bytes) & ~F.col("file_path").rlike(
            _UNSPLITTABLE_PATTERN
        )

    def _scan_files(
        self, format: str, paths: Sequence[str], **options: str
    ) -> DataFrame:
        """Scan explicit paths. Spark still rejects special file names, so those are mounted under a ViewFs alias."""
        root, (scheme, authority, base_path) = (
            self.storage.uri(),
            self.storage.location(),
        )
        mount_uri = f"{_ALIAS_ROOT}{uuid.uuid4().hex}"
        locations = []
        for path in paths:
            if (
                not re.search(_SPECIAL_PATH_PATTERN, path.rpartition("/")[2])
                and ":" not in path
            ):
                locations.append(f"{root}/{path}")
                continue
            alias = f"/{path.encode().hex()}"
            locations.append(mount_uri + alias)
            link_key = (
                f"fs.viewfs.mounttable.{mount_uri.partition('//')[2]}.link.{alias}"
            )
            options[link_key] = (
                f"{scheme}://{authority}{quote(base_path.rstrip('/'))}/{quote(path)}"
            )
            options |= {
                "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
                "fs.file.impl.disable.cache": "true",
            }
        return self._scan(format, locations, options)

    def _scan(
        self, format: str, locations: Sequence[str], options: dict[str, str]
    ) -> DataFrame:
        """Load ``locations`` with Spark's reader, adding each file's ``size_bytes`` and root-relative ``file_path``."""
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations
        ]
        spark = self.files.sparkSession
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            len(locations) // _FILES_PER_LISTING_TASK,
        )
        with overridden(spark, _LISTING_TASKS_SETTING, str(num_tasks)):
            scan_df = spark.read.format(format).options(**options).load(escaped_paths)
        uri = F.col("_metadata.file_path")
        abs_path = percent_decode(F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", ""))
        rel_path = F.substr(
            abs_path, F.lit(len(self.storage.location()[2].rstrip("/")) + 2)
        )
        path = F.when(
            uri.startswith(_ALIAS_ROOT), F.unhex("_metadata.file_name").cast("string")
        ).otherwise(rel_path)
        return scan_df.select(
            "*",
            "_metadata",
            path.alias("file_path"),
            F.col("_metadata.file_size").alias("size_bytes"),
        )
