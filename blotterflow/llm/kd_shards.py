"""Assign documents to equal-size shards that cluster similar metadata, using k-d tree leaves.

Each document is a point with one integer key per dimension. The high bits of a key encode the
value: numbers are min-max scaled over the corpus, and other types are hashed. The low bits hold a
document hash as a tiebreaker, so that a heavily skewed value can be split like any range.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from blotterflow.errors import BadSetting
from blotterflow.functions.codes import constant
from blotterflow.llm.corpus import DOC_KEY, Corpus
from blotterflow.llm.offsets import with_offsets
from blotterflow.llm.workspace import scratch

ROW_OVERHEAD_BYTES = 8
MAX_SHARDS = 2**17

_VALUE_BITS, _TIE_BITS = 22, 40
_HISTOGRAM_BINS = 4096
_NODE_DDL = "array<struct<dimension: int, cut: long, left: int, right: int>>"
_SEARCH_DDL = "array<struct<dimension: int, low: long, high: long, wanted: long>>"


@dataclass
class KdNode:
    """A node covering ``n_shards`` shards. Keys <= ``cut`` go left; a leaf points to itself."""

    first_shard: int
    n_shards: int
    bytes_before: int
    left: int
    right: int
    dimension: int = 0
    cut: int = 0


@dataclass(frozen=True)
class KdTree:
    """A fitted tree: its nodes, root first, and each dimension's range (None if not numeric)."""

    ranges: dict[str, tuple[float, float] | None]
    nodes: list[KdNode]
    n_docs: int


def fit_kd_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int = 2**30,
) -> KdTree:
    """Fit a k-d tree with ``n_shards`` equal-size leaves, or else leaves of about ``target_bytes``.

    Each node is split along its widest dimension, relative to the whole corpus, at the exact
    byte-weighted median (or the matching quantile for an odd number of shards). Every leaf is then
    within one document of the target size. A document's size is the UTF-8 byte length of its text
    plus 8. Nulls and non-finite numbers sort lowest, and duplicate rows stay together. Only a few
    statistics per node are collected to the driver.
    """
    corpus = Corpus(docs)
    ranges = _compute_dimension_ranges(corpus, dimensions)
    with scratch(corpus.spark) as workspace:
        points = workspace.table(
            _with_keys_and_size(corpus, ranges).select("keys", "size")
        )
        n_docs, total_bytes = points.agg(
            F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        ).first()
        if n_shards is None:
            n_shards = max(-(-total_bytes // target_bytes), 1)
        if not 1 <= n_shards <= MAX_SHARDS:
            raise BadSetting(f"there must be 1 to {MAX_SHARDS} shards, not {n_shards}")
        nodes, root_widths = [KdNode(0, n_shards, 0, 0, 0)], None
        for depth in range((n_shards - 1).bit_length()):
            assigned_points = _assign_nodes(points, nodes, depth)
            boxes = _compute_bounding_boxes(assigned_points, len(ranges))
            root_widths = root_widths or [
                max(width, 1) for width in _box_widths(boxes.get(0, []))
            ]
            _split_leaves(
                assigned_points, nodes, boxes, root_widths, total_bytes / n_shards
            )
    return KdTree(ranges, nodes, n_docs)


def assign_shards(docs: DataFrame, tree: KdTree) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by document hash, so each shard is read in a shuffled but deterministic order.
    Write the result with ``partitionBy("shard")`` to get one directory per shard.
    """
    corpus = Corpus(docs)
    depth = (tree.nodes[0].n_shards - 1).bit_length()
    assigned_points = _assign_nodes(
        _with_keys_and_size(corpus, tree.ranges), tree.nodes, depth
    )
    shard_by_node = constant([node.first_shard for node in tree.nodes], "array<int>")
    sharded = assigned_points.withColumn("shard", F.get(shard_by_node, "node"))
    indexed = with_offsets(sharded, "shard", F.lit(1), tree.n_docs)
    return corpus.restore(
        indexed, size=F.col("size"), shard=F.col("shard"), slot=F.col("offset")
    )


def _finite_or_null(column: Column) -> Column:
    number = column.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _compute_dimension_ranges(
    corpus: Corpus, dimensions: Sequence[str]
) -> dict[str, tuple[float, float] | None]:
    if not dimensions:
        raise BadSetting("a k-d tree needs a dimension")
    ranges = dict.fromkeys(dimensions)
    fields = zip(
        ranges, corpus.rows.select(*map(corpus.column, ranges)).schema, strict=True
    )
    numeric_dims = [
        name for name, field in fields if isinstance(field.dataType, NumericType)
    ]
    if numeric_dims:
        values = [_finite_or_null(corpus.column(name)) for name in numeric_dims]
        bounds = corpus.rows.agg(
            *(F.struct(F.min(value), F.max(value)) for value in values)
        ).first()
        ranges |= {
            name: (low or 0.0, high or 0.0)
            for name, (low, high) in zip(numeric_dims, bounds)
        }
    return ranges


def _with_keys_and_size(
    corpus: Corpus, ranges: dict[str, tuple[float, float] | None]
) -> DataFrame:
    def build_key(name: str) -> Column:
        column = corpus.column(name)
        max_value = 2**_VALUE_BITS - 1
        if ranges[name] is None:
            value = F.when(
                column.isNotNull(), F.pmod(F.xxhash64(column), max_value) + 1
            )
        else:
            low, high = ranges[name]
            value = (
                (_finite_or_null(column) / 2 - low / 2)
                / ((high / 2 - low / 2) or 1.0)
                * max_value
            )
        value = F.least(F.greatest(value, F.lit(0)), F.lit(max_value)).cast("long")
        tiebreaker = F.shiftrightunsigned(
            F.xxhash64(F.lit(name), *DOC_KEY), 64 - _TIE_BITS
        )
        return F.shiftleft(value, _TIE_BITS) + tiebreaker

    size = F.octet_length(corpus.text).cast("long") + ROW_OVERHEAD_BYTES
    return corpus.rows.withColumns(
        {"keys": F.array(*map(build_key, ranges)), "size": size}
    )


def _assign_nodes(points: DataFrame, nodes: list[KdNode], depth: int) -> DataFrame:
    """Add ``node``, the id of the node each point reaches after descending ``depth`` levels."""
    tree = constant(list(map(asdict, nodes)), _NODE_DDL)

    def descend(node_id: Column, _: Column) -> Column:
        node = F.get(tree, node_id)
        goes_left = F.get("keys", node["dimension"]) <= node["cut"]
        return F.when(goes_left, node["left"]).otherwise(node["right"])

    final_node_id = F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), descend)
    return points.select("*", F.explode(F.array(final_node_id)).alias("node"))


def _compute_bounding_boxes(
    assigned_points: DataFrame, n_dimensions: int
) -> dict[int, list[tuple[int, int]]]:
    """Return the min and max key in each dimension for every non-empty leaf."""
    keys = [F.col("keys")[dimension] for dimension in range(n_dimensions)]
    extents = F.array(*(F.array(F.min(key), F.max(key)) for key in keys))
    return dict(assigned_points.groupBy("node").agg(extents).collect())


def _box_widths(box: list[tuple[int, int]]) -> list[int]:
    return [(high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in box]


def _split_leaves(
    assigned_points: DataFrame,
    nodes: list[KdNode],
    boxes: dict[int, list[tuple[int, int]]],
    root_widths: list[int],
    shard_bytes: float,
) -> None:
    """Split every leaf that covers more than one shard, updating ``nodes`` in place.

    Each split targets a multiple of the shard size measured from the start of the corpus, so that
    errors do not accumulate across splits.
    """
    ids_to_split = [
        node_id
        for node_id, node in enumerate(nodes)
        if node.left == node_id and node.n_shards > 1
    ]
    searches = {}
    for node_id in set(ids_to_split) & set(boxes):
        node = nodes[node_id]
        relative_widths = [
            width / root_width
            for width, root_width in zip(_box_widths(boxes[node_id]), root_widths)
        ]
        node.dimension = relative_widths.index(max(relative_widths))
        low, high = boxes[node_id][node.dimension]
        target_left_bytes = (
            round((node.first_shard + node.n_shards // 2) * shard_bytes)
            - node.bytes_before
        )
        searches[node_id] = {
            "dimension": node.dimension,
            "low": low,
            "high": high,
            "wanted": target_left_bytes,
        }
    cuts = _weighted_quantiles(assigned_points, searches)
    for node_id in ids_to_split:
        node, n_left_shards = nodes[node_id], nodes[node_id].n_shards // 2
        node.cut, left_bytes = cuts.get(node_id, (0, 0))
        node.left, node.right = len(nodes), len(nodes) + 1
        nodes.append(
            KdNode(
                node.first_shard, n_left_shards, node.bytes_before, node.left, node.left
            )
        )
        right_first_shard = node.first_shard + n_left_shards
        right_offset = node.bytes_before + left_bytes
        nodes.append(
            KdNode(
                right_first_shard,
                node.n_shards - n_left_shards,
                right_offset,
                node.right,
                node.right,
            )
        )


def _weighted_quantiles(
    assigned_points: DataFrame, searches: dict[int, dict]
) -> dict[int, tuple[int, int]]:
    """Return each node's split key and left-side byte count, as close to ``wanted`` as possible.

    Each pass builds a byte-weighted histogram of the remaining candidate keys and narrows the
    search to the bin where the running total reaches the target, until that bin holds a single key.
    """
    cuts = {}
    skipped_bytes = dict.fromkeys(searches, 0)
    bin_window = Window.partitionBy("node").orderBy("bin")
    while searches:
        searches_by_node = [
            searches.get(node_id) for node_id in range(max(searches) + 1)
        ]
        search = F.get(constant(searches_by_node, _SEARCH_DDL), "node").alias("search")
        candidates = (
            assigned_points.select("*", search)
            .select(
                "node",
                "size",
                "search.*",
                F.get("keys", "search.dimension").alias("key"),
            )
            .where("key BETWEEN low AND high")
        )
        bin_index = F.expr(
            f"(key - low) DIV ((high - low) DIV {_HISTOGRAM_BINS} + 1)"
        ).alias("bin")
        bins = (
            candidates.groupBy("node", "wanted", bin_index)
            .agg(
                F.sum("size").alias("size"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .withColumn("before", F.sum("size").over(bin_window) - F.col("size"))
        )
        target_bins = (
            bins.where("before = 0 OR before < wanted")
            .groupBy("node")
            .agg(F.max(F.struct("before", "size", "low", "high")))
        )
        for node_id, (bytes_before, size, low, high) in target_bins.collect():
            skipped_bytes[node_id] += bytes_before
            remaining_bytes = searches[node_id]["wanted"] - bytes_before
            searches[node_id] |= {"low": low, "high": high, "wanted": remaining_bytes}
            if low == high:
                cuts[node_id] = (
                    (low, skipped_bytes[node_id] + size)
                    if 2 * remaining_bytes >= size
                    else (low - 1, skipped_bytes[node_id])
                )
                del searches[node_id]
    return cuts
