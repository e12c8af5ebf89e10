"""Near-duplicate clustering with MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Exact duplicates are collapsed first. Candidate pairs are never materialised as rows. Texts are compared
within tiles of bounded size, first by sketch and then, if they have a likely match, by shingle set.
A tile emits only links that merge two groups, so it emits fewer links than it has members.

The first pass co-locates each text with the lowest-numbered text it shares a bucket with, which connects
even a very large group at linear cost. The second compares texts that share a bucket but are still in
different groups, so no bucket is capped and no candidate is dropped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.hashing import assign_block
from platewise.llm.batches import (
    TextBuffer,
    to_binary_array,
    sizes_to_offsets,
    slice_batches,
)
from platewise.llm.minhash import (
    NearDuplicateRule,
    pairwise_hamming_distances,
    shingle_sets,
)
from platewise.llm.rows import (
    left_join_on_keys,
    store,
    store_and_clean_up,
    unique_column_name,
    text_or_empty,
)
from platewise.operators.components import connected_components
from platewise.operators.joins import join_dimension
from platewise.session import shuffle_partitions

BLOCK_SHINGLES = 1_000_000
LINKS_PER_TASK = 1_000_000

# Fixed overhead added to each text's shingle count, so the number of texts per block is bounded too.
_TEXT_WEIGHT = 1_000

# Buckets that each contain at least this fraction of a group are searched together.
_MERGED_SHARE = 1 / 16


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _distinct_texts(
    docs: DataFrame, rule: NearDuplicateRule, salt: Column
) -> DataFrame:
    """Return each distinct text's ``node`` id, minimum ``doc_id``, LSH ``buckets`` and the ``salts`` of its copies."""

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], rule.words)
            sizes = np.array([len(shingles) for shingles in sets])
            keys = rule.band_keys([shingles for shingles in sets if len(shingles)])
            buckets = pa.ListArray.from_arrays(
                sizes_to_offsets((sizes > 0) * rule.bands).astype(np.int32),
                keys.ravel(),
            )
            yield batch.drop_columns("text").append_column(
                "n_shingles", sizes
            ).append_column("buckets", buckets)

    keyed = docs.select(
        _digest().alias("digest"),
        F.col("doc_id").cast("bigint"),
        salt.alias("salt"),
        "text",
    )
    bucketed = keyed.mapInArrow(
        compute_buckets,
        "digest binary, doc_id long, salt long, n_shingles long, buckets array<long>",
    )
    texts = bucketed.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.collect_set("salt").alias("salts"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("buckets").alias("buckets"),
    )
    return store(texts.withColumn("node", F.monotonically_increasing_id()))


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return ``bucket, node, weight`` for buckets with multiple texts, plus the bucket's minimum node as ``lowest``."""
    members = texts.selectExpr(
        "explode(buckets) AS bucket", "node", f"n_shingles + {_TEXT_WEIGHT} AS weight"
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("node").alias("lowest"))
        .filter("n > 1")
    )
    return store(
        join_dimension(members, store(shared_buckets), "bucket", rows="n").drop("n")
    )


def _candidates(
    docs: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Compute the odd ``sketch`` and the ``shingles`` for each row of ``texts``."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], rule.words)
            sketches = to_binary_array(
                rule.odd_sketches(sets).ravel(),
                np.arange(len(sets) + 1) * rule.sketch_words,
            )
            shingles = to_binary_array(
                np.concatenate(sets),
                sizes_to_offsets(np.array([len(hashes) for hashes in sets])),
            )
            yield pa.record_batch(
                {"node": batch["node"], "sketch": sketches, "shingles": shingles}
            )

    join_keys = ["digest", "doc_id"]
    keyed = docs.select(
        _digest().alias("digest"), F.col("doc_id").cast("bigint"), "text"
    ).fillna({"doc_id": 0})
    matched = keyed.join(
        texts.select(*join_keys, "node").fillna({"doc_id": 0}), join_keys
    ).dropDuplicates(join_keys)
    return store(
        matched.select("node", "text").mapInArrow(
            compute_sketches, "node bigint, sketch binary, shingles binary"
        )
    )


def _assign_initial_tiles(anchors: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each text to a tile containing its anchor node (``home``).

    A skewed anchor is split across several tiles. Each text is hashed to two of them to keep them connected.
    """
    members = anchors.filter("node != home")
    blocks = members.groupBy("home").agg(
        F.count("*").alias("n"), F.sum("weight").alias("load")
    )
    n_tiles = F.when(F.col("load") <= block_shingles, 1).otherwise(
        F.ceil(2 * F.col("load") / block_shingles)
    )
    blocks = store(blocks.select("home", "n", n_tiles.alias("tiles")))
    block_ids = F.array_distinct(
        F.array(
            *(
                F.pmod(F.xxhash64("node", F.lit(seed)), F.col("tiles"))
                for seed in (1, 2)
            )
        )
    )
    assigned = join_dimension(members, blocks, "home", rows="n").select(
        "home", "node", F.explode(block_ids).alias("block")
    )
    anchor_rows = blocks.selectExpr(
        "home", "home AS node", "explode(sequence(0, tiles - 1)) AS block"
    )
    return assigned.unionByName(anchor_rows).selectExpr(
        "xxhash64(home, block) AS tile", "node", "node AS label", "0 AS side"
    )


def _assign_remaining_tiles(
    members: DataFrame, groups: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign tiles that cover every pair of texts in the same bucket but different groups.

    Members of a bucket's largest group (``host``) need not be compared with each other, and their blocks
    get negative ids. Blocks of the other members are paired with every block. Each bucket is its own
    comparison partition (``arena``), except that buckets containing a large fraction of the same host
    group are merged, since they hold mostly the same texts.
    """
    labelled = members.join(groups, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    labelled = store(labelled.fillna({"group_size": 1}).drop("lowest"))
    group_counts = labelled.groupBy("bucket", "label", "group_size").agg(
        F.count("*").alias("n")
    )
    largest_group = F.max(
        F.struct("n", (-F.col("label")).alias("seniority"), "label", "group_size")
    )
    should_merge = F.col("host.n") >= _MERGED_SHARE * F.col("host.group_size")
    partition_key = F.xxhash64("host.label", F.when(~should_merge, F.col("bucket")))
    mixed_buckets = (
        group_counts.groupBy("bucket")
        .agg(largest_group.alias("host"), F.sum("n").alias("n"))
        .filter("n > host.n")
    )
    partitions = store(
        mixed_buckets.select(
            "bucket",
            "n",
            partition_key.alias("arena"),
            F.col("host.label").alias("host"),
        )
    )
    candidates = join_dimension(labelled, partitions, "bucket", rows="n")
    candidates = store(
        candidates.selectExpr(
            "arena", "node", "label", "weight", "label = host AS hosting"
        ).distinct()
    )
    block_counts = candidates.groupBy("arena").agg(
        F.count("*").alias("n"),
        F.expr(f"ceil(sum(if(hosting, weight, 0)) / {block_shingles}) AS host_blocks"),
        F.expr(f"ceil(sum(if(hosting, 0, weight)) / {block_shingles}) AS guest_blocks"),
    )
    block = F.when(F.col("hosting"), -1 - assign_block("node", F.col("host_blocks")))
    return (
        join_dimension(candidates, store(block_counts), "arena", rows="n")
        .withColumn(
            "block", block.otherwise(assign_block("node", F.col("guest_blocks")))
        )
        .withColumn(
            "facing",
            F.expr("explode(sequence(if(hosting, 0, -host_blocks), guest_blocks - 1))"),
        )
        .selectExpr(
            "xxhash64(arena, least(block, facing), greatest(block, facing)) AS tile",
            "node",
            "label",
            "int(sign(block - facing)) AS side",
        )
    )


def _find_candidate_pairs(
    tile: pa.Table, rule: NearDuplicateRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of cross-group pairs that pass the sketch filter.

    Rows with side 0 appear on both sides.
    """
    sides = tile["side"].to_numpy()
    labels = tile["label"].to_numpy()
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    left = np.flatnonzero(sides >= 0)
    right = np.flatnonzero(sides <= 0)
    is_similar = (
        pairwise_hamming_distances(sketches[left], sketches[right])
        <= rule.most_odd_bits()
    )
    return left, right, is_similar & (labels[left, None] != labels[right])


def _verify_candidate_pairs(
    tile: pa.Table, rule: NearDuplicateRule
) -> list[tuple[int, int]]:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected by earlier links."""
    left, right, pair_mask = _find_candidate_pairs(tile, rule)
    data, offsets = TextBuffer.of(tile["shingles"].combine_chunks())
    vocabulary, shingle_ids = np.unique(data.view(np.uint64), return_inverse=True)
    sets = np.split(shingle_ids, offsets[1:-1] // 8)
    sizes = np.diff(offsets) // 8
    labels = tile["label"].to_numpy().copy()
    is_present = np.zeros(len(vocabulary), bool)
    links = []
    for row, is_candidate in zip(left, pair_mask):
        others = right[is_candidate & (labels[right] != labels[row])]
        if not len(others):
            continue
        is_present[sets[row]] = True
        hits = is_present[np.concatenate([sets[other] for other in others])]
        is_present[sets[row]] = False
        overlap = np.add.reduceat(
            hits, sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[
                others[
                    100 * overlap
                    >= rule.percent * (sizes[row] + sizes[others] - overlap)
                ]
            ]
        )
        links += [(labels[row], other) for other in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return links


def _link_table(links: np.ndarray | list) -> pa.Table:
    left, right = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"left_id": left, "right_id": right})


def _find_links(
    assignments: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Find links between group labels in each tile. Shingle sets are joined only to texts with a sketch match."""

    def filter_by_sketch(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = _find_candidate_pairs(tile, rule)
        return tile.drop_columns("sketch").take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    def verify_pairs(tile: pa.Table) -> pa.Table:
        return _link_table(_verify_candidate_pairs(tile, rule))

    with_sketches = assignments.join(candidates.select("node", "sketch"), "node")
    filtered = with_sketches.groupBy("tile").applyInArrow(
        filter_by_sketch, "node bigint, tile bigint, label bigint, side int"
    )
    return (
        filtered.join(candidates, "node")
        .groupBy("tile")
        .applyInArrow(verify_pairs, "left_id bigint, right_id bigint")
    )


def _contract_links(links: pa.Table) -> pa.Table:
    """Contract links into star graphs with the same connected components."""
    nodes, endpoints = np.unique(
        [links["left_id"].to_numpy(), links["right_id"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return _link_table(np.column_stack([nodes, nodes[root]]))


def _label_components(links: DataFrame, links_per_task: int) -> DataFrame:
    """Return each linked ``node`` with its component ``label``. Contracting links per task first saves iterations."""
    links = store(links)
    partition = assign_block(
        F.least("left_id", "right_id"),
        max(1, math.ceil(links.count() / links_per_task)),
    )
    contracted = store(
        links.withColumn("part", partition)
        .groupBy("part")
        .applyInArrow(_contract_links, links.schema)
    )
    return connected_components(
        contracted.selectExpr("left_id AS id").distinct(), contracted
    ).toDF("node", "label")


def _cluster_texts(
    docs: DataFrame,
    rule: NearDuplicateRule,
    salt: Column,
    block_size: int,
    links_per_task: int,
) -> DataFrame:
    """Return the distinct texts with their ``component_id`` and a ``first`` flag marking each group's representative."""
    texts = _distinct_texts(docs, rule, salt)
    members = _bucket_members(texts)
    anchors = store(
        members.groupBy("node", "weight").agg(F.min("lowest").alias("home"))
    )
    candidates = _candidates(docs, texts.join(anchors, "node", "left_semi"), rule)
    initial = store(
        _label_components(
            _find_links(_assign_initial_tiles(anchors, block_size), candidates, rule),
            links_per_task,
        )
    )
    with_sizes = join_dimension(
        initial,
        initial.groupBy("label").agg(F.count("*").alias("group_size")),
        "label",
        rows="group_size",
    )
    remaining_links = _find_links(
        _assign_remaining_tiles(members, with_sizes, block_size), candidates, rule
    )
    groups = _label_components(remaining_links.union(initial), links_per_task)
    linked = store(groups.join(texts.select("node", "doc_id", "digest"), "node"))
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "digest")
    )
    representatives = linked.groupBy("label").agg(
        representative.alias("leader"), F.count("*").alias("n")
    )
    node_representatives = join_dimension(
        linked, representatives, "label", rows="n"
    ).select("node", "leader")
    return texts.join(node_representatives, "node", "left").selectExpr(
        "digest",
        "doc_id",
        "salts",
        "n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "leader IS NULL OR leader.digest = digest AS first",
    )


def near_duplicate_groups(
    docs: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    block_shingles: int = BLOCK_SHINGLES,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept`` (the row has that id).

    A null or blank text has no shingles and is never linked. Each row is matched on its own text, even
    when ids are duplicated. A null ``doc_id`` sorts last, so it is kept only if its group has no other
    id. ``block_shingles`` and ``links_per_task`` bound per-task memory and do not affect the result.
    """
    salt = assign_block("doc_id", shuffle_partitions(docs.sparkSession))
    texts = store_and_clean_up(
        docs.sparkSession,
        lambda: _cluster_texts(docs, rule, salt, block_shingles, links_per_task),
    )
    results = texts.selectExpr(
        "digest", "explode(salts) AS salt", "n_shingles", "component_id"
    )
    return (
        left_join_on_keys(docs, results, digest=_digest(), salt=salt)
        .withColumn(
            "component_id", F.expr("if(n_shingles = 0, bigint(doc_id), component_id)")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep exactly one row, with the minimum ``doc_id``, from each group found by ``near_duplicate_groups``."""
    salt = F.lit(0).cast("bigint")
    texts = store_and_clean_up(
        docs.sparkSession,
        lambda: _cluster_texts(docs, rule, salt, BLOCK_SHINGLES, LINKS_PER_TASK),
    )
    digest_col, id_col, first_col = (
        unique_column_name(docs, name) for name in ("_digest", "_id", "_first")
    )
    representatives = (
        texts.filter("first")
        .select("digest", "doc_id", F.col("first").alias(first_col))
        .fillna({"doc_id": 0})
    )
    keyed = docs.withColumns(
        {
            digest_col: _digest(),
            id_col: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)),
        }
    )
    flagged = left_join_on_keys(
        keyed, representatives, digest=F.col(digest_col), doc_id=F.col(id_col)
    )
    retained = flagged.filter(F.col(first_col) | ~text_or_empty().rlike(r"[^ \t-\r]"))
    return retained.dropDuplicates([digest_col, id_col]).drop(
        digest_col, id_col, first_col
    )
