"""Group near copies: DartMinHash signatures, a banded join and an exact check of every link.

A text is the bag of its word shingles, each weighted by how often it occurs. Texts that share a
band of their signatures fall into one bucket. No step lists the pairs of a bucket:

1. Texts with equal bags are sketched alike and go on as one node.
2. Each member of a bucket is compared with the bucket's leader. This joins a group of near copies
   of any size in linear time, and settles most buckets.
3. In a bucket that still holds several components, only members that share enough shingles with
   other components can have a further link. That rules out texts that merely quote one passage.
4. Those that remain are compared in tiles of bounded size, which return only the links that join
   two components.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from farehouse.llm.components import connected_components
from farehouse.llm.dart_minhash import compute_band_keys, compute_signatures
from farehouse.llm.steps import (
    NULL_ID,
    arrow_schema,
    select_with_row_key,
    map_chunks,
    aggregate_by_key,
    to_record_batch,
    row_key,
    materialize,
    unique_column_name,
    align_batches_by_key,
    temp_workspace,
)
from farehouse.llm.texts import split_words, word_hashes
from farehouse.schema import to_ddl
from farehouse.sources.location import Location

_ROW_KEY_COLUMNS = {"doc": "bigint", "text_hash": "int"}
_EDGE_COLUMNS = {"node": "bigint", "component": "bigint"}
_SKETCH_BYTES = 256 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """What counts as a near copy, and how hard to look for one.

    With the default bands, a pair right at the threshold is missed three times in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 250_000

    def reached(self, overlap, both_sizes):
        """Whether bags with this overlap and summed size are alike; for columns or arrays."""
        return overlap / (both_sizes - overlap) >= self.threshold


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """`doc_id`, `class_id` and `class_size` for each row.

    Two texts are linked if the weighted Jaccard similarity of their lower-cased word shingles
    reaches the threshold. A class is what links connect, and is named after its least id.

    A text with fewer words than a shingle is one shingle, so all null and blank texts form one
    class. Long texts are read whole. Repeated rows are copies of each other. Ids may tie or be
    null; a class is null only if all its ids are. No rows give no rows, and other columns are
    ignored.
    """
    with temp_workspace(docs) as work:
        sketches = materialize(_compute_sketches(docs, likeness), work)
        nodes = _cluster_nodes(docs, sketches, likeness, work)
        classes = aggregate_by_key(
            nodes,
            "component",
            F.nullif(F.min("first.doc"), F.lit(NULL_ID)).alias("class_id"),
            F.sum("copies").alias("class_size"),
        )
        by_digest = nodes.select("digest", "component").join(classes, "component")
        return materialize(
            sketches.join(by_digest, "digest").select(
                "doc_id", "class_id", "class_size"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row, with all its columns, of each of the `near_duplicate_classes`: that of least id.

    Of rows with the same id and text, any one stays.
    """
    with temp_workspace(docs) as work:
        nodes = _cluster_nodes(
            docs, materialize(_compute_sketches(docs, likeness), work), likeness, work
        )
        firsts = nodes.groupBy("component").agg(F.min("first").alias("first"))
        keepers = materialize(firsts.select("first.*"))
    key = {unique_column_name(docs, name): value for name, value in row_key().items()}
    copy = unique_column_name(docs, "copy")
    return (
        docs.withColumns(key)
        .join(keepers.toDF(*key), list(key), "left_semi")
        .withColumn(copy, F.row_number().over(Window.partitionBy(*key).orderBy(*key)))
        .filter(F.col(copy) == 1)
        .drop(copy, *key)
    )


def _cluster_nodes(
    docs: DataFrame, sketches: DataFrame, likeness: SimilarityConfig, work: Location
) -> DataFrame:
    """Per distinct bag, its `digest`, `copies`, `component` and the key of its `first` row."""
    distinct_bags = sketches.groupBy("digest").agg(
        F.min(F.struct(*_ROW_KEY_COLUMNS)).alias("first"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("size", "buckets")),
    )
    nodes = materialize(
        distinct_bags.withColumn("node", F.monotonically_increasing_id()), work
    )
    followers = materialize(_pair_with_bucket_leaders(nodes), work)
    bags = materialize(_build_candidate_bags(docs, nodes, followers, likeness), work)
    components = connected_components(
        _find_leader_edges(followers, bags, likeness), work
    )
    undecided = materialize(
        _filter_mixed_buckets(_with_component(followers, components)), work
    )
    hopeful = materialize(_prune_candidates(undecided, bags, likeness), work)
    if not hopeful.isEmpty():
        further = _find_edges_within_tiles(
            _tile_buckets(hopeful, likeness).join(bags, "node"), likeness
        )
        components = connected_components(components.unionByName(further), work)
    return _with_component(nodes, components)


def _compute_sorted_shingles(
    texts: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's shingles, ascending and with repeats, and their offsets."""
    words = split_words(pc.utf8_lower(texts))
    hashes = word_hashes(words.vocabulary)
    spaced = np.zeros(len(words.ids) + n_words * len(texts), np.uint64)
    origins = words.offsets[:-1] + n_words * np.arange(len(texts))
    spaced[concat_ranges(origins, words.counts)] = hashes[words.ids]
    sizes = np.maximum(words.counts - n_words + 1, 1)
    starts = concat_ranges(origins, sizes)
    offsets = lengths_to_offsets(sizes)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(n_words):
        shingles = shingles * GOLDEN_GAMMA + spaced[step:].take(starts)
    for bag in np.split(shingles, offsets[1:-1]):
        bag.sort()
    return shingles, offsets


def _compute_sketches(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Each row's bag as a `digest`, a `size` and the `buckets` of its signature's bands."""

    def sketch(chunk: pa.RecordBatch) -> dict:
        shingles, offsets = _compute_sorted_shingles(
            chunk["text"], likeness.shingle_words
        )
        owners = lengths_to_parent_indices(np.diff(offsets))
        runs = run_offsets(shingles, owners)
        size = likeness.bands * likeness.band_rows
        darts = compute_signatures(
            owners[runs[:-1]], shingles[runs[:-1]], np.diff(runs), len(chunk), size
        )
        keys = compute_band_keys(darts, likeness.bands)
        return {
            **{name: chunk[name] for name in (*_ROW_KEY_COLUMNS, "doc_id")},
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "size": np.diff(offsets),
            "buckets": to_list_array(
                keys.ravel(), np.arange(len(offsets)) * likeness.bands
            ),
        }

    bag = {"digest": "binary", "size": "bigint", "buckets": "array<bigint>"}
    texts = select_with_row_key(docs, "doc_id", "text")
    return map_chunks(
        texts,
        sketch,
        {**_ROW_KEY_COLUMNS, "doc_id": "bigint", **bag},
        limit=_SKETCH_BYTES,
    )


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """The banded join: every member of a bucket but its `leader`, the least node."""
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    leaders = aggregate_by_key(
        members, "bucket", F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return members.join(leaders.filter("n > 1").drop("n"), "bucket").filter(
        "node != leader"
    )


def _build_candidate_bags(
    docs: DataFrame, nodes: DataFrame, followers: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """The `bag` of each node that shares a bucket.

    Each repeat of a shingle gets a value of its own, so that bags intersect like sets.
    """

    def list_bags(chunk: pa.RecordBatch) -> dict:
        shingles, offsets = _compute_sorted_shingles(
            chunk["text"], likeness.shingle_words
        )
        repeat = concat_ranges(
            0,
            np.diff(run_offsets(shingles, lengths_to_parent_indices(np.diff(offsets)))),
        )
        return {
            "node": chunk["node"],
            "bag": to_list_array(shingles.view(np.int64) + repeat, offsets),
        }

    candidates = followers.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    wanted = nodes.join(candidates, "node", "left_semi").select("node", "first.*")
    texts = (
        select_with_row_key(docs, "text")
        .join(wanted, list(_ROW_KEY_COLUMNS))
        .dropDuplicates(list(_ROW_KEY_COLUMNS))
    )
    columns = {"node": "bigint", "bag": "array<bigint>"}
    return map_chunks(texts.select("node", "text"), list_bags, columns)


def _find_leader_edges(
    followers: DataFrame, bags: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pairs = followers.select("node", "leader").distinct()
    compared = pairs.join(bags, "node").join(
        bags.toDF("leader", "leader_bag"), "leader"
    )
    overlap = F.size(F.array_intersect("bag", "leader_bag"))
    alike = likeness.reached(overlap, F.size("bag") + F.size("leader_bag"))
    return compared.filter(alike).select("node", "leader")


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets with several components, and the `least_size` in their bucket."""
    buckets = aggregate_by_key(
        members, "bucket", _has_multiple_components(), F.min("size").alias("least_size")
    )
    return members.join(buckets.filter("mixed"), "bucket").drop("mixed", "leader")


def _prune_candidates(
    members: DataFrame, bags: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """The members that would be linked if all they share with other components were in one text."""
    texts = members.select("node", "component").distinct().join(bags, "node")
    shingles = texts.select("node", "component", F.explode("bag").alias("shingle"))
    common = aggregate_by_key(shingles, "shingle", _has_multiple_components()).filter(
        "mixed"
    )
    shared = shingles.join(common, "shingle", "left_semi").groupBy("node").count()
    at_best = likeness.reached(
        F.col("count"), F.col("size") + F.greatest("count", "least_size")
    )
    return members.join(shared, "node").filter(at_best).drop("count", "least_size")


def _tile_buckets(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Lay each bucket out as a grid whose tiles hold a bounded share of its members.

    All members are dealt over the columns. Those outside the bucket's largest component are also
    dealt over the rows, as probes. Of buckets with the same members, one is enough.
    """
    parts = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("roster")
    )
    grids = (
        parts.groupBy("bucket")
        .agg(
            F.bit_xor("roster").alias("roster"),
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.ceil((F.sum("size") - F.max("size")) / likeness.tile_shingles).alias(
                "n_rows"
            ),
            F.ceil(F.sum("size") / likeness.tile_shingles).alias("n_columns"),
        )
        .filter("n_rows > 0")
        .groupBy("roster", "largest", "n_rows", "n_columns")
        .agg(F.min("bucket").alias("bucket"))
    )
    placed = members.join(grids, "bucket")

    def one_of(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count))

    def each_of(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def deal(rows: DataFrame, row: Column, column: Column, is_probe: bool) -> DataFrame:
        spread = rows.select("*", row.alias("row"), column.alias("column"))
        tile = F.xxhash64("bucket", "row", "column").alias("tile")
        return spread.select(
            tile, "node", "component", F.lit(is_probe).alias("is_probe")
        )

    outsiders = placed.filter("component != largest")
    probes = deal(outsiders, one_of("n_rows"), each_of("n_columns"), True)
    return probes.unionByName(
        deal(placed, each_of("n_rows"), one_of("n_columns"), False)
    )


def _find_edges_within_tiles(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    schema = arrow_schema(_EDGE_COLUMNS)

    def compare(batches):
        for batch in align_batches_by_key(batches, "tile"):
            edges = run_offsets(batch["tile"].to_numpy())
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                yield to_record_batch(
                    _find_component_edges(batch[start:end], likeness), schema
                )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare, to_ddl(_EDGE_COLUMNS))
    )


def _find_component_edges(tile: pa.RecordBatch, likeness: SimilarityConfig) -> dict:
    """Look each probe's shingles up among the tile's members; return the components it joins."""
    names, component = np.unique(tile["component"].to_numpy(), return_inverse=True)
    is_probe = tile["is_probe"].to_numpy(zero_copy_only=False)
    shingles, offsets = from_list_array(tile["bag"])
    sizes = np.diff(offsets)
    holders = lengths_to_parent_indices(sizes)
    listed = np.flatnonzero(~is_probe[holders])
    listed = listed[np.argsort(shingles[listed])]
    postings = shingles[listed]
    holders = holders[listed]

    root = np.arange(len(names))
    for probe in np.flatnonzero(is_probe):
        bag = shingles[offsets[probe] : offsets[probe + 1]]
        first = np.searchsorted(postings, bag)
        end = np.searchsorted(postings, bag, "right")
        overlap = np.bincount(
            holders[concat_ranges(first, end - first)], minlength=len(tile)
        )
        alike = likeness.reached(overlap, sizes + len(bag))
        alike[probe] = True
        joined = np.unique(root[component[alike]])
        root[np.isin(root, joined)] = joined[0]
    moved = root != np.arange(len(names))
    return {"node": names[moved], "component": names[root[moved]]}
