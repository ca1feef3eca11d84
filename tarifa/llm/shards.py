"""Shards of near-equal bytes by k-d tree partitioning over document metadata.

A node of the tree is split along its widest metadata dimension at the weighted median, until
every leaf holds the target size. The median is found by distributed counting: all nodes of a
level are counted in one job per digit of the sort key, so no task sees a whole node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifa.session import materialize

#: Values of one digit of a sort key.
DIGIT = 1 << 14
#: Share of a shard's bytes above which copies of one text are dealt over several places.
HEAVY = 0.02


def text_position(c: Column) -> Column:
    """A string's place in alphabetical order, by its first six bytes."""
    return F.coalesce(F.conv(F.rpad(F.substring(F.hex(c), 1, 12), 12, "0"), 16, 10).cast("double"), F.lit(0.0))


def kd_shards(rows: DataFrame, dimensions: list[str], weight: str, together: str, id: str, shards: int, tolerance: float = 2e-4) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1, with near-equal sums of ``weight``.

    ``dimensions`` are numeric columns without nulls. Rows of one place are split by
    ``together``, and rows that are equal in that too by ``id``. ``rows`` must be a stored table. The driver holds a few numbers per
    shard. An empty table stays empty.
    """
    spark = rows.sparkSession
    box = rows.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(dimensions) for n, f in (("low", F.min), ("high", F.max))], F.sum(weight).alias("w")).first()
    if box["w"] is None:
        return rows.withColumn("shard", F.lit(0))
    spread = [(box[f"high{i}"] - box[f"low{i}"]) or 1.0 for i in range(len(dimensions))]
    placed, leaves = rows.withColumn("_node", F.lit(0)), {0: shards}  # node = number of its first shard
    while any(n > 1 for n in leaves.values()):
        found = placed.groupBy("_node").agg(F.sum(weight).alias("w"), *[f(c).alias(f"{n}{i}") for i, c in enumerate(dimensions) for n, f in (("low", F.min), ("high", F.max))]).collect()
        state = {}
        for r in found:
            if (n := leaves[r["_node"]]) > 1:
                d = max(range(len(dimensions)), key=lambda i: (r[f"high{i}"] - r[f"low{i}"]) / spread[i])
                state[r["_node"]] = {"dim": d, "low": r[f"low{d}"], "width": (r[f"high{d}"] - r[f"low{d}"]) or 1.0, "left": r["w"] * (n // 2) / n, "all": r["w"], "cut": [], "done": False}
        kinds = "_n int, _dim int, _low double, _width double"
        nodes = spark.createDataFrame([(k, s["dim"], float(s["low"]), float(s["width"])) for k, s in state.items()], kinds)
        value = F.element_at(F.array(*[F.col(c).cast("double") for c in dimensions]), F.col("_dim") + 1)
        place = F.floor((value - F.col("_low")) / F.col("_width") * (DIGIT * DIGIT - 1)).cast("bigint")
        digits = [F.floor(place / DIGIT), place % DIGIT]
        for h in (F.xxhash64(together), F.xxhash64(id)):
            digits += [F.pmod(F.shiftright(h, 14 * k), F.lit(DIGIT)) for k in range(2)]
        keyed = placed.join(F.broadcast(nodes), F.col("_node") == F.col("_n"), "left").withColumn("_key", F.array(*[d.cast("int") for d in digits]))
        for k in range(len(digits)):
            todo = {n: s for n, s in state.items() if not s["done"]}
            if not todo:
                break
            prefix = spark.createDataFrame([(n, s["cut"], float(s["left"])) for n, s in todo.items()], "_m int, _prefix array<int>, _left double")
            inside = keyed.join(F.broadcast(prefix), (F.col("_node") == F.col("_m")) & (F.slice("_key", 1, k) == F.col("_prefix")) if k else F.col("_node") == F.col("_m"))
            sums = inside.groupBy("_node", "_left", F.col("_key")[k].alias("digit")).agg(F.sum(weight).alias("w"))
            upto = F.sum("w").over(Window.partitionBy("_node").orderBy("digit"))
            over = sums.withColumn("upto", upto).filter(F.col("upto") >= F.col("_left")).groupBy("_node").agg(F.min_by(F.struct("digit", "w", "upto"), "digit").alias("c"))
            for r in over.collect():
                s, c = state[r["_node"]], r["c"]
                s["cut"] = [*s["cut"], c["digit"]]
                before = c["upto"] - c["w"]
                if c["w"] <= tolerance * s["all"] or k == len(digits) - 1:
                    s["done"] = True
                    s["with"] = c["upto"] - s["left"] < s["left"] - before  # which side the last digit's rows go to
                s["left"] -= before
        cuts = spark.createDataFrame([(n, s["cut"], bool(s.get("with", True)), n + leaves[n] // 2) for n, s in state.items()], "_m int, _cut array<int>, _with boolean, _right int")
        own = F.slice(F.col("_key"), F.lit(1), F.size("_cut"))
        right = (own > F.col("_cut")) | ((own == F.col("_cut")) & ~F.col("_with"))
        split = keyed.join(F.broadcast(cuts), F.col("_node") == F.col("_m"), "left")
        placed = materialize(split.select(*rows.columns, F.when(F.col("_m").isNotNull() & right, F.col("_right")).otherwise(F.col("_node")).alias("_node")))
        leaves = {m: c for n, k in leaves.items() for m, c in (((n, k // 2), (n + k // 2, k - k // 2)) if k > 1 else ((n, k),))}
    return placed.withColumnRenamed("_node", "shard")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, id: str = "doc_id", text: str = "text", dimensions: dict[str, Column] | None = None) -> DataFrame:
    """(id, size, text_crc32, shard) for every row of ``docs``.

    Size is a text's UTF-8 bytes plus 1 (null: 1). Give the number of shards or their target
    size. ``dimensions`` are numeric metadata; by default the source, the language and the
    logarithm of the size. Null metadata sorts first.

    Equal texts are one point of the tree, at the least of their metadata, and share a shard.
    Only where their bytes exceed ``HEAVY`` of a shard are they dealt over several points.
    """
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")
    dimensions = dimensions or {"source": text_position(F.col("source")), "lang": text_position(F.col("lang")), "size": F.log2(size)}
    names = [f"_dim_{n}" for n in dimensions]
    whole = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = materialize(docs.select(F.col(id).alias("id"), size.alias("size"), F.crc32(whole).alias("text_crc32"), F.xxhash64(whole).alias("_text"), *[c.alias(n) for n, c in zip(names, dimensions.values())]))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    texts = rows.groupBy("_text").agg(F.sum("size").alias("size"), *[F.min(n).alias(n) for n in names])
    pieces = F.ceil(F.col("size") / F.lit(max(1.0, HEAVY * total / shards))).cast("int")
    points = materialize(texts.withColumn("_pieces", pieces).withColumn("_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).withColumn("size", F.col("size") / F.col("_pieces")))
    placed = kd_shards(points, names, "size", "_text", "_piece", shards)
    where = placed.groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("_piece", "shard"))).alias("_where"))
    own = F.pmod(F.xxhash64("id"), F.size("_where")).cast("int")
    return rows.join(where, "_text").select(F.col("id").alias(id), "size", "text_crc32", F.col("_where")[own]["shard"].alias("shard"))
