"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of word shingles.

Documents with identical shingles collapse into one *set*. The chosen-path search connects candidate
sets into *groups*, and exact verification on the shingles then finds every link within a group.

Verification never materialises a list of pairs. Each set is first compared with its group's pivot.
Those similar enough form the *core*, whose members are all linked to each other by the triangle
inequality, so a large cluster of near-duplicates costs one comparison per member. Only pairs with
a set outside the core are compared, in tiles of bounded size that return counts and spanning links.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from demandlab.llm import arrays, frames
from demandlab.llm.chosen_path import SearchConfig, find_candidate_links
from demandlab.llm.components import connected_components, spanning_links
from demandlab.llm.frames import ROW_KEY, Columns, Store
from demandlab.llm.shingles import (
    shingle_sets,
    jaccard_similarities,
    minhash_signatures,
)
from demandlab.llm.tiles import TILE_KEY, assign_tiles

SETS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 500_000

_SIGNATURE_SCHEMA = "doc_id long, id_key long, text_key long, digest binary, tokens array<int>, sketch array<long>"


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _compute_batch_signatures(batch: pa.RecordBatch, n: int) -> Columns:
    shingles, offsets = shingle_sets(batch["text"], n)
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]
    keys = [batch[name] for name in ("doc_id", *ROW_KEY)]
    return (
        *keys,
        digests,
        *map(_matrix_to_list_array, minhash_signatures(shingles, offsets)),
    )


def _shingle_batch(batch: pa.RecordBatch, n: int) -> Columns:
    shingles, offsets = shingle_sets(batch["text"], n)
    shingle_lists = arrays.to_list_array(shingles.view(np.int64), offsets)
    return batch["node"], batch["group"], batch["weight"], shingle_lists


def _compare_tile(tile: pa.RecordBatch, threshold: float) -> Columns:
    """Count each set's linked documents within a tile, and find spanning links between leaders."""
    tile = tile.sort_by("block")
    block, weight, leader = (
        tile[name].to_numpy() for name in ("block", "weight", "leader")
    )
    row_block = tile["first"][0].as_py()
    col_block = tile["second"][0].as_py()
    rows, columns = (
        slice(*np.searchsorted(block, [i, i + 1])) for i in (row_block, col_block)
    )
    linked = (
        jaccard_similarities(*arrays.flatten_lists(tile["shingles"]), rows, columns)
        >= threshold
    )
    if row_block == col_block:
        linked = np.triu(linked, 1)
    n_links = np.zeros(len(block), np.int64)
    n_links[rows] += linked @ weight[columns]
    n_links[columns] += weight[rows] @ linked
    left, right = np.nonzero(linked)
    links = dict(
        zip(*spanning_links(leader[rows][left], leader[columns][right]), strict=True)
    )
    return tile["node"], n_links, leader, [links.pop(node, None) for node in leader]


def _get_candidate_sets(
    docs: DataFrame, sets: DataFrame, search: SearchConfig, store: Store
) -> DataFrame:
    """Return ``node``, ``group``, ``weight`` and ``shingles`` for sets with candidate links."""
    groups = connected_components(find_candidate_links(sets, search, store), store)
    candidates = sets.join(groups.withColumnRenamed("label", "group"), "node")
    candidates = store(
        candidates.select("node", "group", "weight", "first.id_key", "first.text_key")
    )
    rows = frames.filter_by_keys(
        frames.texts(docs, *frames.row_key()), candidates.select(*ROW_KEY)
    )
    rows = rows.drop("doc_id").dropDuplicates(ROW_KEY).join(candidates, ROW_KEY)
    schema = "node long, group long, weight long, shingles array<long>"
    return store(frames.map_texts(rows, _shingle_batch, schema, n=search.shingle_words))


def _assign_leaders(
    members: DataFrame, core_threshold: float, store: Store
) -> DataFrame:
    """Assign each member a ``leader``: the pivot for core members, otherwise the set itself."""
    sizes = members.groupBy("group").agg(count("*").alias("size"))
    pivots = members.filter(col("node") == col("group"))
    pivots = store(
        pivots.select("group", col("shingles").alias("pivot")).join(sizes, "group")
    )
    joined = frames.lookup(members, pivots, ["group"], "size", by="node")
    joined = joined.withColumn("shared", size(array_intersect("shingles", "pivot")))
    similarity = col("shared") / (size("shingles") + size("pivot") - col("shared"))
    leader = when(similarity >= core_threshold, col("group")).otherwise(col("node"))
    return store(
        joined.select(
            *members.columns, leader.alias("leader"), size("shingles").alias("length")
        )
    )


def _verify_candidates(
    members: DataFrame, threshold: float, sets_per_block: int, store: Store
) -> DataFrame:
    """Return each member's class ``label`` and its ``n_links`` to documents in other sets."""
    load = greatest(lit(1 / sets_per_block), col("length") / SHINGLES_PER_BLOCK)
    tiled = assign_tiles(
        members.withColumn("in_core", col("leader") == col("group")), load, store
    )
    schema = "node long, n_links long, left long, right long"
    tile_results = store(
        frames.map_groups(tiled, TILE_KEY, _compare_tile, schema, threshold=threshold)
    )
    classes = connected_components(tile_results.filter(col("right").isNotNull()), store)
    leaders = members.groupBy("leader").agg(
        count("*").alias("size"), F.sum("weight").alias("following")
    )
    leaders = store(
        leaders.join(classes.withColumnRenamed("node", "leader"), "leader", "left")
    )
    nodes = members.select("node", "weight", "leader")
    nodes = frames.lookup(nodes, leaders, ["leader"], "size", by="node")
    tile_link_counts = tile_results.groupBy("node").agg(
        F.sum("n_links").alias("n_links")
    )
    n_links = col("following") - col("weight") + coalesce("n_links", lit(0))
    return nodes.join(tile_link_counts, "node", "left").select(
        "node", coalesce("label", "leader").alias("label"), n_links.alias("n_links")
    )


def _assign_classes(
    docs: DataFrame, search: SearchConfig, core_threshold: float, sets_per_block: int
) -> DataFrame:
    """Return each row's id, key and ``n_links``, and its class's ``first`` row and ``class_size``."""
    with frames.workspace(docs.sparkSession, "near-dedup") as store:
        keyed = frames.texts(docs, *frames.row_key())
        rows = store(
            frames.map_texts(
                keyed,
                _compute_batch_signatures,
                _SIGNATURE_SCHEMA,
                n=search.shingle_words,
            )
        )
        sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", *ROW_KEY)
        sets = rows.groupBy("digest").agg(
            count("*").alias("weight"),
            F.min(sort_key).alias("first"),
            *(first(name).alias(name) for name in ("tokens", "sketch")),
        )
        # xxhash64 is one-to-one on longs, so node ids are unique and in no particular order.
        sets = store(sets.withColumn("node", xxhash64(monotonically_increasing_id())))

        members = _assign_leaders(
            _get_candidate_sets(docs, sets, search, store), core_threshold, store
        )
        verified = _verify_candidates(members, search.threshold, sets_per_block, store)
        labelled = sets.join(verified, "node", "left").select(
            *("digest", "weight", "first"),
            coalesce("label", "node").alias("label"),
            (col("weight") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        )
        labelled = store(labelled)
        classes = labelled.groupBy("label").agg(
            F.min("first").alias("first"), F.sum("weight").alias("class_size")
        )
        result = rows.select("doc_id", *ROW_KEY, "digest")
        result = frames.lookup(
            result, labelled.drop("first"), ["digest"], "weight", by="id_key"
        )
        result = frames.lookup(
            result, store(classes), ["label"], "class_size", by="id_key"
        )
        return frames.stored(
            result.select("doc_id", *ROW_KEY, "first", "class_size", "n_links")
        )


def find_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id``, ``class_size`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their shingles reaches the threshold, which is
    always verified exactly. A class is a connected component, identified by its smallest id (null
    if it has none). ``n_links`` counts the other rows linked to this one, including duplicate texts
    and repeated rows. A text shorter than a shingle is linked only to texts with the same words, so
    null, empty and blank texts form one class. Extra columns are ignored, and empty input gives
    empty output.
    """
    classes = _assign_classes(docs, search, (1 + search.threshold) / 2, sets_per_block)
    class_id = col("first.doc_id").alias("class_id")
    return classes.select("doc_id", class_id, "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    search: SearchConfig = SearchConfig(),
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate class, with all columns unchanged."""
    # Link counts are not needed here, so the core can include every set linked to the pivot.
    classes = _assign_classes(docs, search, search.threshold, sets_per_block)
    same_id, same_text = (col(name) == col("first")[name] for name in ROW_KEY)
    duplicates = classes.filter(col("class_size") > 1).withColumn(
        "stays", same_id & same_text
    )
    return frames.drop_duplicate_rows(docs, duplicates)
