"""Shards of nearly equal size that keep equal texts together.

The corpus is laid out in the order of a hash of the text. Runs of that order, the
cells, are the atoms of the layout: equal texts share a cell. The largest shard is made
as small as contiguous cuts between cells allow: a binary search finds the smallest
capacity for which closing each shard just before it overflows needs no more than the
given number of shards, and the cuts are placed under that capacity.

The search sees one size per cell, at most ``CELLS`` numbers however large the corpus is;
everything that touches rows stays in Spark's own column functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import body, packed

CELLS = 65_536
OVERHEAD_BYTES = 8


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which contiguous runs of ``sizes`` fill at most ``shards``."""
    ends = list(accumulate(sizes))
    if not ends:
        return 0

    def fits(capacity: int) -> bool:
        filled = 0
        for _ in range(shards):
            k = bisect_right(ends, filled + capacity)
            if k == len(ends):
                return True
            filled = ends[k - 1] if k else 0
        return False

    largest = max(sizes)
    low = max(largest, -(-ends[-1] // shards))
    high = low + largest
    while low < high:
        middle = (low + high) // 2
        if fits(middle):
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """First positions of shards 1, 2, ... under the smallest capacity.

    A cut may lie anywhere between the last place where the shards behind it still hold
    the rest and the last place where the shard before it is not overfull; within that
    range it goes where the sizes left are spread most evenly.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = [0, *accumulate(sizes)]
    total, n = ends[-1], len(sizes)
    earliest = [n]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        latest = bisect_right(ends, ends[start] + capacity) - 1
        even = ends[start] + (total - ends[start]) / (left + 1)
        k = bisect_left(ends, even)
        if k > start and even - ends[k - 1] < ends[min(k, n)] - even:
            k -= 1
        start = min(max(k, start, earliest[left]), latest)
        cuts.append(start)
    return cuts


def shard(docs: DataFrame, shards: int = 24, cells: int = CELLS, slot_chunks: int = 1024,
          columns: list[str] | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """The ``columns`` of ``docs`` (all by default) with ``size`` (UTF-8 bytes of the text and a fixed overhead), ``shard`` and
    ``slot``, the row's place in its shard without gaps from 0.

    Missing texts count as empty. Rows that repeat an id or a text each get their own slot.
    Columns of ``docs`` called size, shard or slot are replaced. An empty table stays empty;
    with fewer distinct texts than shards some shards stay empty.
    """
    text = body(text_col)
    columns = columns or docs.columns
    rows = packed(docs, columns, size=F.octet_length(text).cast("long") + OVERHEAD_BYTES,
                  cell=F.pmod(F.xxhash64(text), F.lit(cells)),
                  chunk=F.pmod(F.xxhash64(F.col(id_col), text, F.lit("slot")), F.lit(slot_chunks)),
                  id=F.col(id_col))
    sizes = rows.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").collect()
    firsts = [sizes[k]["cell"] if k < len(sizes) else cells
              for k in cut_points([r["size"] for r in sizes], shards)]
    number = reduce(lambda a, b: a + b, [(F.col("cell") >= c).cast("int") for c in firsts], F.lit(0))
    rows = rows.withColumn("shard", number)

    # A shard's slots are numbered chunk by chunk, so no task ever sorts a whole shard.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
               .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id", "cell"))
    kept = [F.col(f"row.`{c}`") for c in columns if c.lower() not in ("size", "shard", "slot")]
    return (rows.withColumn("place", place).join(offsets, ["shard", "chunk"])
            .select(*kept, "size", F.col("shard").cast("int").alias("shard"),
                    (F.col("offset") + F.col("place") - 1).alias("slot")))
