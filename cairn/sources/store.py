"""Plain-Parquet tables with whole-table replacement and idempotent appends.

Layout of a table folder::

    <root>/<table>/_SCHEMA             declared schema (JSON)
    <root>/<table>/_CURRENT            name and tag of the live generation
    <root>/<table>/g000003/p-<label>~<attempt>/part-*.parquet, _SUCCESS
    <root>/<table>/g000001/_EXTERNAL    Parquet paths adopted in place (optional)

* A replacement writes a new generation and then moves ``_CURRENT`` to it, so
  readers see the old table until the new one is complete, and a job may read
  the table it is about to replace.
* An append adds a labelled part to the live generation.  A label that is
  already committed is not written again, which makes appends safe to repeat
  after a failure.
* An existing Parquet table can be adopted as a first generation without
  copying it; later appends add parts beside it.
* Each write goes to its own attempt folder; a part counts only once Spark has
  committed it (``_SUCCESS``).  Nothing is ever deleted.
* A table may be *bucketed* by a key (``create_bucketed``): every write lays
  rows out in ``_bucket=N`` folders by a hash of the key, and
  ``replace_buckets`` rewrites only some buckets, carrying the other bucket
  folders into the new generation by reference (listed in ``_EXTERNAL``).
  An upsert then costs the buckets its keys touch, not the whole table.
  ``rebucket`` lays a grown table out in more buckets; every generation names
  its own number, so readers never mix two layouts.
* ``replace_files`` does the same for single data files of a plain table.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cairn.schemas import MAX_LENGTHS
from cairn.sources.fs import FileSystem


BUCKET = "_bucket"


def bucket_of(key: str, buckets: int, columns: Sequence[str]) -> Column:
    """The bucket of a row, by its key; rows without one are spread by all their ``columns``."""
    value = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*columns))
    return F.pmod(value, F.lit(buckets)).cast("int")


def within_length(value: Column, name: str) -> Column:
    """``value``, or an error if it is longer than column ``name`` is declared."""
    most = MAX_LENGTHS.get(name)
    if most is None:
        return value
    return F.when(F.length(value) > most, F.raise_error(F.lit(f"{name} is longer than {most} characters"))).otherwise(value)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df``'s columns by position to ``schema``: rename and cast.

    A text longer than its column is declared fails the write.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}"
        )
    return df.select(
        [
            within_length(F.col(f"`{src}`").cast(field.dataType), field.name).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    def publish(self, name: str, view: str) -> None:
        """Keep a session view named ``view`` showing the table's current
        contents: it is registered again after every write to the table, so
        views defined over it by name see later writes.  The name is kept beside
        the table, so writes by other stores of the session count too."""
        views = self._views(name)
        if view not in views:
            self.fs.write_text(f"{self.path(name)}/_VIEWS", "\n".join([*views, view]))
        self.read(name).createOrReplaceTempView(view)

    def _views(self, name: str) -> list[str]:
        return (self.fs.read_text(f"{self.path(name)}/_VIEWS") or "").splitlines()

    def _refresh_views(self, name: str) -> None:
        for view in self._views(name):
            if self.spark.catalog.tableExists(view):  # else another session's
                self.read(name).createOrReplaceTempView(view)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- metadata ---------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.fs.exists(f"{self.path(name)}/_CURRENT")

    def schema(self, name: str) -> StructType:
        text = self.fs.read_text(f"{self.path(name)}/_SCHEMA")
        if text is None:
            raise KeyError(f"no table {name} under {self.root}")
        return StructType.fromJson(json.loads(text))

    def current(self, name: str) -> tuple[str, str]:
        text = self.fs.read_text(f"{self.path(name)}/_CURRENT")
        if text is None:
            raise KeyError(f"no table {name} under {self.root}")
        gen, _, tag = text.partition(" ")
        return gen, tag

    def _committed_parts(self, name: str, gen: str) -> dict[str, str]:
        """label -> committed attempt folder, for one generation."""
        base = f"{self.path(name)}/{gen}"
        parts: dict[str, str] = {}
        for d in self.fs.list_dirs(base):
            if not d.startswith("p-") or "~" not in d:
                continue
            label = d[2:].split("~", 1)[0]
            if label in parts:
                continue
            if self.fs.exists(f"{base}/{d}/_SUCCESS"):
                parts[label] = f"{base}/{d}"
        return parts

    def version(self, name: str) -> str:
        """Changes whenever the table's contents may have changed."""
        gen, tag = self.current(name)
        labels = sorted(self._committed_parts(name, gen))
        return f"{gen}:{tag}:{','.join(labels)}"

    def _external(self, name: str, gen: str) -> list[str]:
        text = self.fs.read_text(f"{self.path(name)}/{gen}/_EXTERNAL")
        return [p for p in (text or "").splitlines() if p]

    def bucketing(self, name: str) -> tuple[str, int] | None:
        """(key, number of buckets) of a bucketed table, else None."""
        text = self.fs.read_text(f"{self.path(name)}/_BUCKETS")
        if self.exists(name):
            text = self.fs.read_text(f"{self.path(name)}/{self.current(name)[0]}/_BUCKETS") or text
        if not text:
            return None
        key, n = text.split()
        return key, int(n)

    def _bucket_paths(self, name: str, gen: str) -> dict[int, list[str]]:
        """bucket -> folders holding its rows, in one generation of a bucketed table."""
        out: dict[int, list[str]] = {}
        for p in self._external(name, gen):
            out.setdefault(int(p.rsplit("=", 1)[1]), []).append(p)
        for part in sorted(self._committed_parts(name, gen).values()):
            for d in self.fs.list_dirs(part):
                if d.startswith(f"{BUCKET}="):
                    out.setdefault(int(d.split("=", 1)[1]), []).append(f"{part}/{d}")
        return out

    def _read_paths(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.schema(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- reads ------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        gen, _ = self.current(name)
        if self.bucketing(name) is not None:
            paths = [p for ps in self._bucket_paths(name, gen).values() for p in ps]
        else:
            paths = self._external(name, gen) + sorted(self._committed_parts(name, gen).values())
        return self._read_paths(name, paths)

    def filled_buckets(self, name: str) -> set[int]:
        """The buckets that hold rows."""
        return set(self._bucket_paths(name, self.current(name)[0]))

    def read_buckets(self, name: str, buckets: list[int]) -> DataFrame:
        """Only the rows of the given buckets of a bucketed table."""
        gen, _ = self.current(name)
        found = self._bucket_paths(name, gen)
        return self._read_paths(name, [p for b in buckets for p in found.get(b, [])])

    def read_part(self, name: str, label: str) -> DataFrame:
        """The rows appended under a label since the table was last replaced."""
        gen, _ = self.current(name)
        return self._read_paths(name, [self._committed_parts(name, gen)[label]])

    def folders(self, name: str) -> list[str]:
        """The folders that the current generation lists by reference."""
        return self._external(name, self.current(name)[0])

    # -- writes -----------------------------------------------------------
    def _write_part(
        self, df: DataFrame, name: str, gen: str, label: str, layout: tuple[str, int] | None = None
    ) -> str:
        target = f"{self.path(name)}/{gen}/p-{label}~{uuid.uuid4().hex[:8]}"
        layout = layout or self.bucketing(name)
        if layout is not None:
            self.fs.write_text(f"{self.path(name)}/{gen}/_BUCKETS", f"{layout[0]} {layout[1]}")
        if layout is None:
            df.write.mode("errorifexists").parquet(target)
        else:
            # One task per bucket writes it: one file per bucket and write.
            key, n = layout
            (df.withColumn(BUCKET, bucket_of(key, n, df.columns)).repartition(BUCKET)
             .write.mode("errorifexists").partitionBy(BUCKET).parquet(target))
        return target

    def _next_gen(self, name: str) -> str:
        gens = [d for d in self.fs.list_dirs(self.path(name)) if d.startswith("g")]
        n = max((int(g[1:]) for g in gens), default=0) + 1
        return f"g{n:06d}"

    def replace(
        self, name: str, df: DataFrame, schema: StructType | None = None, tag: str = ""
    ) -> str:
        """Replace the table's contents with ``df`` (bound by position).

        The new generation becomes visible only after it is fully written.
        """
        if schema is None:
            schema = self.schema(name) if self.exists(name) else df.schema
        data = conform(df, schema)
        if not self.fs.exists(f"{self.path(name)}/_SCHEMA"):
            self.fs.mkdirs(self.path(name))
            self.fs.write_text(f"{self.path(name)}/_SCHEMA", schema.json())
        gen = self._next_gen(name)
        self._write_part(data, name, gen, "base")
        self.fs.write_text(f"{self.path(name)}/_CURRENT", f"{gen} {tag}".rstrip())
        self._refresh_views(name)
        return gen

    def adopt(self, name: str, paths: list[str], schema: StructType, tag: str = "adopted") -> str:
        """Make existing Parquet data (bound by column name) the table's new
        generation, in place and without copying."""
        if not self.fs.exists(f"{self.path(name)}/_SCHEMA"):
            self.fs.mkdirs(self.path(name))
            self.fs.write_text(f"{self.path(name)}/_SCHEMA", schema.json())
        gen = self._next_gen(name)
        self.fs.mkdirs(f"{self.path(name)}/{gen}")
        self.fs.write_text(f"{self.path(name)}/{gen}/_EXTERNAL", "\n".join(paths))
        self.fs.write_text(f"{self.path(name)}/_CURRENT", f"{gen} {tag}")
        self._refresh_views(name)
        return gen

    def create_bucketed(self, name: str, schema: StructType, key: str, buckets: int) -> str:
        """Create (or empty) a table whose rows are laid out by a hash of ``key``."""
        self.fs.mkdirs(self.path(name))
        self.fs.write_text(f"{self.path(name)}/_SCHEMA", schema.json())
        self.fs.write_text(f"{self.path(name)}/_BUCKETS", f"{key} {buckets}")
        return self.create(name, schema)

    def replace_buckets(self, name: str, df: DataFrame, buckets: list[int], tag: str = "") -> str:
        """New generation in which the given buckets hold ``df``'s rows (only
        rows of those buckets are kept) and every other bucket is unchanged."""
        key, n = self.bucketing(name)
        old, _ = self.current(name)
        keep = [p for b, ps in sorted(self._bucket_paths(name, old).items()) if b not in buckets for p in ps]
        data = conform(df, self.schema(name))
        data = data.filter(bucket_of(key, n, data.columns).isin(list(buckets)))
        gen = self._next_gen(name)
        self._write_part(data, name, gen, "base")
        self.fs.write_text(f"{self.path(name)}/{gen}/_EXTERNAL", "\n".join(keep))
        self.fs.write_text(f"{self.path(name)}/_CURRENT", f"{gen} {tag}".rstrip())
        self._refresh_views(name)
        return gen

    def replace_files(self, name: str, df: DataFrame, files: Sequence[str], tag: str = "") -> str:
        """New generation of a plain table in which ``df``'s rows stand in for the
        given data files (named as ``input_file_name()`` does); all others stay as they are.

        Folders without such a file are carried over whole, so the list of a table
        stays short however many files it has.
        """
        if self.bucketing(name) is not None:
            raise ValueError(f"{name} is laid out in buckets: use replace_buckets")
        old, _ = self.current(name)
        gone, keep = set(files), []
        for path in self._external(name, old) + sorted(self._committed_parts(name, old).values()):
            held = self._read_paths(name, [path]).inputFiles() if gone else []
            if gone.isdisjoint(held):
                keep.append(path)
            else:
                keep += [unquote(f) for f in sorted(held) if f not in gone]
        gen = self._next_gen(name)
        self._write_part(conform(df, self.schema(name)), name, gen, "base")
        self.fs.write_text(f"{self.path(name)}/{gen}/_EXTERNAL", "\n".join(keep))
        self.fs.write_text(f"{self.path(name)}/_CURRENT", f"{gen} {tag}".rstrip())
        self._refresh_views(name)
        return gen

    def rebucket(self, name: str, key: str, buckets: int) -> None:
        """Lay the table's rows out anew in so many buckets; its contents and tag stay."""
        _, tag = self.current(name)
        gen = self._next_gen(name)
        self._write_part(self.read(name), name, gen, "base", (key, buckets))
        self.fs.write_text(f"{self.path(name)}/_CURRENT", f"{gen} {tag}".rstrip())
        self._refresh_views(name)

    def replace_split(
        self, name: str, df: DataFrame, split_col: str, schema: StructType | None = None, tag: str = "",
        keep: Sequence[str] = (),
    ) -> dict[int, str]:
        """Replace the table with ``df`` written as one folder per value of the
        integer column ``split_col`` (the column itself is not stored).

        Returns value -> folder.  The new generation lists the folders, so the
        table reads as usual and a reader may also open single folders.  Folders
        of earlier generations given as ``keep`` stay part of the table.
        """
        schema = schema or self.schema(name)
        with_split = StructType(schema.fields + [StructField(split_col, IntegerType(), True)])
        data = conform(df, with_split)
        if not self.fs.exists(f"{self.path(name)}/_SCHEMA"):
            self.fs.mkdirs(self.path(name))
            self.fs.write_text(f"{self.path(name)}/_SCHEMA", schema.json())
        gen = self._next_gen(name)
        target = f"{self.path(name)}/{gen}/r-{uuid.uuid4().hex[:8]}"
        data.write.mode("errorifexists").partitionBy(split_col).parquet(target)
        folders = {
            int(d.split("=", 1)[1]): f"{target}/{d}"
            for d in self.fs.list_dirs(target) if d.startswith(f"{split_col}=")
        }
        self.fs.write_text(f"{self.path(name)}/{gen}/_EXTERNAL", "\n".join([*keep, *(folders[k] for k in sorted(folders))]))
        self.fs.write_text(f"{self.path(name)}/_CURRENT", f"{gen} {tag}".rstrip())
        self._refresh_views(name)
        return folders

    def stream_paths(self, name: str) -> list[str]:
        """Glob paths covering the live generation's data files, for a file
        stream source: adopted files first, then every part, present or future."""
        gen, _ = self.current(name)
        globs = []
        for p in self._external(name, gen):
            parent, _, leaf = p.rstrip("/").rpartition("/")
            # A stream source needs a folder or a glob; a one-name glob picks
            # out a single adopted file (or folder) by itself.
            globs.append(f"{parent}/{{{leaf}}}")
        globs.append(f"{self.path(name)}/{gen}/p-*/*.parquet")
        return globs

    def create(self, name: str, schema: StructType) -> str:
        """Create (or empty) the table with a declared schema."""
        empty = self.spark.createDataFrame([], schema)
        return self.replace(name, empty, schema=schema)

    def truncate(self, name: str) -> str:
        """Remove all rows, keeping the declared schema."""
        return self.create(name, self.schema(name))

    def append(self, name: str, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` (bound by position) as part ``label``.

        Returns False, writing nothing, when that label is already committed.
        """
        label = label or uuid.uuid4().hex
        gen, _ = self.current(name)
        if label in self._committed_parts(name, gen):
            return False
        self._write_part(conform(df, self.schema(name)), name, gen, label)
        self._refresh_views(name)
        return True

    def labels(self, name: str) -> list[str]:
        """Labels of the parts committed since the table was last replaced."""
        gen, _ = self.current(name)
        return list(self._committed_parts(name, gen))

    def has_part(self, name: str, label: str) -> bool:
        return label in self.labels(name)
