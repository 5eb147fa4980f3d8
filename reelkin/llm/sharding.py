"""Shards of bounded size by extendible hashing (Fagin et al. 1979), in built-in functions only.

A shard is named by a prefix of its documents' hashes. Starting from the empty prefix, a bucket is split on its next
bit only if it is over the limit. So when a corpus grows, a document stays in its shard or moves to one whose name
extends it, and shards that still fit keep their names.

The directory is indexed by hash prefixes and comes in levels. One pass over the sizes settles many bits at once, and
only the buckets that are still too large get a deeper level, so a few deep buckets never double the whole directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkin.functions.sets import div
from reelkin.llm.corpus import wrap_rows, row_hash, select_texts
from reelkin.operators.ranking import add_distributed_row_numbers
from reelkin.operators.skew import lookup_join
from reelkin.sources import files
from reelkin.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

MAX_SHARD_BYTES = 16 * 2**20
_HASH_BITS = 62
_BITS_PER_LEVEL = 8
# The first level looks this much deeper than evenly filled shards would need.
_EXTRA_BITS = 3


def _bit_prefix(value: Column, bits: Column | int, of_bits: int = _HASH_BITS) -> Column:
    return F.call_function("shiftright", value, (of_bits - F.lit(bits)).cast("int"))


def _add_shard_hash(docs: DataFrame) -> DataFrame:
    key = F.shiftrightunsigned(row_hash(), 64 - _HASH_BITS)
    return wrap_rows(
        docs,
        hash=key,
        n_bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
    )


@dataclass(frozen=True)
class DirectoryLevel:
    """The directory entries for prefixes of one depth: each occupied ``slot``, and its ``bucket`` once settled."""

    depth: int
    entries: MaterializedTable

    def attach(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the bucket of each row's ``hash`` under a name."""
        slotted = rows.withColumn("slot", _bit_prefix(F.col("hash"), self.depth))
        entries = self.entries.renamed(
            lambda entries: entries.withColumnRenamed("bucket", name)
        )
        return lookup_join(slotted, entries, ["slot"], "left").drop("slot")


@dataclass(frozen=True)
class ShardDirectory:
    """The shards of one corpus."""

    levels: list[DirectoryLevel]
    max_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> ShardDirectory:
        """Split buckets until the UTF-8 bytes of each one's texts fit ``max_bytes``, or it has a single hash."""
        if max_bytes < 1:
            raise ValueError(f"max_bytes must be positive, not {max_bytes}")
        sizes = materialize_with_stats(
            _add_shard_hash(select_texts(docs)).drop("row", "salt"),
            total=F.sum("n_bytes"),
        )
        n_even_shards = min((sizes.totals["total"] or 0) // max_bytes, sizes.n_rows)
        unsettled, levels = sizes.rows, []
        shallowest = 0
        depth = n_even_shards.bit_length() + _EXTRA_BITS
        while True:
            levels.append(
                DirectoryLevel(
                    depth, _build_level_entries(unsettled, shallowest, depth, max_bytes)
                )
            )
            if not levels[-1].entries.totals["n_unsettled"]:
                return cls(levels, max_bytes)
            unsettled = (
                levels[-1]
                .attach(unsettled, "bucket")
                .filter("bucket IS NULL")
                .drop("bucket")
            )
            shallowest = depth + 1
            depth = min(depth + _BITS_PER_LEVEL, _HASH_BITS)

    def _total(self, name: str) -> int:
        return sum(level.entries.totals[name] or 0 for level in self.levels)

    @property
    def global_depth(self) -> int:
        """The number of bits of the longest prefix."""
        return self.levels[-1].entries.totals["depth"] or 0

    def place(self, docs: DataFrame) -> DataFrame:
        """The corpus as ``row, n_bytes, shard, local_depth``, and the ``position`` of its shard from 0 to 1."""
        rows = _add_shard_hash(docs)
        names = [f"bucket{i}" for i in range(len(self.levels))]
        for level, name in zip(self.levels, names):
            rows = level.attach(rows, name)
        rows = rows.select(
            "row",
            "hash",
            "n_bytes",
            F.coalesce(*names).alias("bucket"),
            F.lit(0).alias("page"),
        )
        if self._total("n_overflowing"):
            overflows = _needs_split(self.max_bytes)
            # Stored first, so that a retried task sees the same order.
            repeats = materialize(
                rows.filter(overflows).withColumn(
                    "turn", F.monotonically_increasing_id()
                )
            )
            numbered = add_distributed_row_numbers(repeats, ["hash"], ["turn"])
            per_page = F.greatest(
                div(F.lit(self.max_bytes), F.col("n_bytes")), F.lit(1)
            )
            paged = numbered.withColumn(
                "page", div(F.col("row_num") - 1, per_page)
            ).select(*rows.columns)
            rows = rows.filter(~overflows).unionByName(paged)

        depth = F.col("bucket.depth")
        prefix = F.col("bucket.prefix")
        page = F.col("page")
        shard = F.concat(F.lit("s"), F.lpad(F.bin(prefix), depth, F.lit("0")))
        start = prefix / F.pow(F.lit(2), depth)
        return rows.select(
            "row",
            "n_bytes",
            F.concat_ws("-", shard, F.when(page > 0, page)).alias("shard"),
            depth.alias("local_depth"),
            ((start + page / max(self.n_shards, 1)) % 1).alias("position"),
        )

    @property
    def n_shards(self) -> int:
        """The number of shards; overflow pages are estimated."""
        return self._total("n_shards")


def _needs_split(max_bytes: int) -> Column:
    return (F.col("bucket.n_bytes") > max_bytes) & (F.col("bucket.n_rows") > 1)


def _build_level_entries(
    sizes: DataFrame, shallowest: int, depth: int, max_bytes: int
) -> MaterializedTable:
    """One level: each slot points to its shortest prefix, of at least ``shallowest`` bits, that needs no split."""
    slots = sizes.groupBy(_bit_prefix(F.col("hash"), depth).alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        F.min("hash").alias("first"),
        F.max("hash").alias("last"),
    )
    ancestors = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(shallowest), F.lit(depth)))
    ).withColumn("prefix", _bit_prefix(F.col("slot"), F.col("depth"), depth))
    buckets = ancestors.groupBy("depth", "prefix").agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    final = buckets.filter(
        (F.col("n_bytes") <= max_bytes) | (F.col("first") == F.col("last"))
    ).select(
        "depth",
        "prefix",
        F.struct("depth", "prefix", "n_bytes", "n_rows", "first").alias("bucket"),
    )
    candidates = ancestors.select("slot", "depth", "prefix").join(
        final, ["depth", "prefix"], "left"
    )
    shortest = F.row_number().over(
        Window.partitionBy("slot").orderBy(F.col("bucket").isNull(), "depth")
    )
    entries = (
        candidates.withColumn("place", shortest)
        .filter("place = 1")
        .select("slot", "bucket")
    )

    is_first_slot = F.col("slot") == _bit_prefix(F.col("bucket.first"), depth)
    n_pages = F.least(
        F.col("bucket.n_rows"),
        F.greatest(F.ceil(F.col("bucket.n_bytes") / max_bytes), F.lit(1)),
    )
    return materialize_with_stats(
        entries,
        n_unsettled=F.count_if(F.col("bucket").isNull()),
        n_overflowing=F.count_if(_needs_split(max_bytes)),
        n_shards=F.sum(F.when(is_first_slot, n_pages)),
        depth=F.max("bucket.depth"),
    )


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Every row's ``doc_id, n_bytes, shard, local_depth, global_depth``.

    A shard is called ``s`` and its prefix in binary. The hash is of id and text, so neither a large source nor
    copies of a text crowd a shard, and a null id is hashed like any other. A null or empty text weighs nothing.
    A text over the limit gets a shard to itself, which is the only kind that exceeds the limit. Repeated rows
    cannot be told apart by any bit; beyond the limit they fill overflow shards with the endings ``-1``, ``-2`` and
    so on. No rows give no rows, and other columns are ignored.
    """
    directory = ShardDirectory.of(docs, max_bytes)
    return _select_assignments(directory.place(select_texts(docs)), directory)


def _select_assignments(placed: DataFrame, directory: ShardDirectory) -> DataFrame:
    return placed.select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "n_bytes",
        "shard",
        "local_depth",
        F.lit(directory.global_depth).alias("global_depth"),
    )


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard into a new folder, and return what was written as ``assign_shards`` does.

    The files, under ``shards/shard=NAME``, hold each document whole in the column ``row``. ``manifest`` lists the
    shards with their ``local_depth``, ``n_docs`` and ``n_bytes``, and is written last.
    """
    directory = ShardDirectory.of(docs, max_bytes)
    path = files.join(folder, "shards")
    n_tasks = max(directory.n_shards, 1)
    dealt = (
        directory.place(docs)
        .repartitionById(n_tasks, (F.col("position") * n_tasks).cast("int"))
        .drop("position")
    )
    dealt.write.option("compression", "zstd").partitionBy("shard").parquet(path)

    written = _select_assignments(
        docs.sparkSession.read.schema(dealt.schema).parquet(path), directory
    )
    shards = written.groupBy("shard", "local_depth")
    totals = shards.agg(F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes"))
    totals.write.parquet(files.join(folder, "manifest"))
    return written
