"""Deal documents to shards with a hierarchical weighted hash tree.

Shards hang below racks, racks below regions. A key descends level by level: at
each, every child draws an exponential number from a hash of the key and of
itself, scaled by the weight below it, and the least draw wins. So each subtree
gets its share by weight, and where weights change within a subtree but not in
sum, no key enters or leaves it. A new shard comes as a region of its own: it only
takes keys, none move between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbering within a shard is split by this many hash ranges of the key.
RANGES = 1024


#: Regions, each a list of racks, each a map of shard to positive weight.
Tree = list[list[dict[int, float]]]


def _least(key: Column, weights: dict[str, float]) -> Column:
    """The name among ``weights`` with the least draw for a key."""
    def draw(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name"))

    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    return F.array_min(F.array(*[draw(n, w) for n, w in weights.items()]))["name"]


def _below(choice: Column, children: dict[str, Column]) -> Column:
    """What is chosen below the child that ``choice`` names."""
    *others, last = children.values()
    out = last
    for name, child in zip(children, others):
        out = F.when(choice == name, child).otherwise(out)
    return out


def choose_shard(key: Column, tree: Tree) -> Column:
    """The shard of a key."""
    regions, sums = {}, {}
    for r, region in enumerate(tree):
        racks = {f"rack {r}.{k}": _least(key, {f"shard {s}": w for s, w in rack.items()}) for k, rack in enumerate(region)}
        rack = _least(key, {f"rack {r}.{k}": sum(rack.values()) for k, rack in enumerate(region)})
        regions[f"region {r}"], sums[f"region {r}"] = _below(rack, racks), sum(sum(rack.values()) for rack in region)
    return F.substring(_below(_least(key, sums), regions), 7, 20).cast("int")


def grown(tree: Tree) -> Tree:
    """The tree with one more shard of weight 1, in a region of its own."""
    return [*tree, [{1 + max(s for region in tree for rack in region for s in rack): 1.0}]]


def even_tree(n_shards: int, per_rack: int = 5, racks: int = 4) -> Tree:
    """Shards of equal weight, ``per_rack`` to a rack and ``racks`` racks to a region."""
    shards = [dict.fromkeys(range(i, min(i + per_rack, n_shards)), 1.0) for i in range(0, n_shards, per_rack)]
    return [shards[i:i + racks] for i in range(0, len(shards), racks)]


def shard_documents(docs: DataFrame, n_shards: int = 40, tree: Tree | None = None) -> DataFrame:
    """Give every document its shard and its place there, by ``doc_id`` and the tree alone (default: ``n_shards`` of equal weight).

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text and 16 more), ``text_crc32``, ``shard``, ``slot`` (gapless
    from 0 within the shard) and ``grown_shard`` (the shard if there were one
    more: the same or the new one). A null text counts as empty; documents
    without an id share a shard; repeated rows get a slot each.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    within = F.expr(f"cast(pmod(xxhash64(doc_id, 'range'), {RANGES}) as int)")
    tree = tree or even_tree(n_shards)
    shard = choose_shard(F.col("doc_id"), tree)
    placed = docs.select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), shard.alias("shard"),
        choose_shard(F.col("doc_id"), grown(tree)).alias("grown_shard"), within.alias("within"),
    )
    counts = docs.select(shard.alias("shard"), within.alias("within")).groupBy("shard", "within").count()
    in_order = Window.partitionBy("shard").orderBy("within")
    before = counts.select("shard", "within", (F.sum("count").over(in_order) - F.col("count")).alias("before"))
    by_id = Window.partitionBy("shard", "within").orderBy("doc_id", "text_crc32")
    return placed.withColumn("place", F.row_number().over(by_id)).join(before, ["shard", "within"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"), "grown_shard",
    )
