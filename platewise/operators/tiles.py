"""Tiled sparse matrix multiplication with bounded tile sizes.

Nearly every pair of profiles shares a common word, so a join on the term would produce dozens of
rows per pair and shuffle at least one. Instead, each side is partitioned into blocks, a task
multiplies one left block by one right block, and only the selected scores are emitted as rows.
Terms are never used as shuffle keys, so common words cause no skew, and nothing is broadcast.

Inputs that fit in one block are replicated to a few tiles. Larger inputs are compressed per block
and materialized once. Each task reads a bundle of blocks from each side directly from storage, so
no replicas are shuffled and disk usage scales with the size of the vectors, not the number of tiles.
"""

import math
import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, chain, groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise import settings
from platewise.functions.hashing import assign_block
from platewise.operators.blocks import PIECES_SCHEMA, Block, runs
from platewise.operators.joins import semi_join, join_dimension
from platewise.operators.tile_math import LEFT, LISTED, RIGHT, Tile
from platewise.session import run_concurrently, task_slots, choose_task_count
from platewise.sources.scratch import current_scope, materialize

# Splitting a block below this size costs more in replication than it gains in parallelism.
_SMALLEST_BLOCK_ENTRIES = 50_000

# Bundle sizes can differ by one block, so a few tasks per slot are needed to balance the load.
_TASKS_PER_SLOT = 3

# Each task adds its own scans to the query plan, so larger task counts are split across several jobs.
_TASKS_PER_JOB = 512

# Cells are split into parts, sized at this many per block, so that hashing fills blocks evenly.
_CELL_PARTS_PER_BLOCK = 16

# Approximate memory cost of one listed pair, in vector entries.
_ENTRIES_PER_PAIR = 4

# Target size of the score batches that a task emits.
_SCORE_BYTES = 2**22

# Bytes of segments to compress together before the shuffle, and entries per slice when buffering them.
_PART_BYTES = 2**25
_SLICE_ENTRIES = 2**16

# Rows of ``id`` and ``cell`` for the left and right sides. A right vector belongs to at most one cell.
CellAssignments = tuple[DataFrame, DataFrame]


def _group_into_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("id", use_threads=False)
            .aggregate([("term", "list"), ("weight", "list")])
        )
        yield from grouped.rename_columns(["id", "terms", "weights"]).to_batches()


def _group_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer consecutive non-empty batches, flushing whenever the buffer reaches ``n_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= n_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _slice_batches_by_entries(
    batches: Iterable[pa.RecordBatch], n_entries: int
) -> Iterator[pa.RecordBatch]:
    """Split segment batches into slices of about ``n_entries``. Spark sizes batches by row count, not row length."""
    for batch in filter(len, batches):
        for start, end in runs(
            pc.list_value_length(batch["terms"]).to_numpy(), n_entries
        ):
            yield batch[start:end]


def _vector_sizes(segments: DataFrame) -> DataFrame:
    return segments.groupBy("id").agg(
        F.count("*").alias("segments"), F.sum("n").alias("n")
    )


@dataclass(frozen=True)
class Packed:
    """Sparse vectors as both ``entries`` and materialized ``segments``, with size statistics.

    A segment holds ``n`` of a vector's entries as arrays of ``terms`` and ``weights``.
    """

    entries: DataFrame
    segments: DataFrame
    n_vectors: int
    n_segments: int
    n_entries: int
    longest: int
    _blocks: dict = field(default_factory=dict, init=False, repr=False, compare=False)
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(cls, vectors: "DataFrame | Packed") -> "Packed":
        """Pack entries into segments within each batch. This needs no shuffle and works for any vector length."""
        if isinstance(vectors, Packed):
            return vectors
        schema = vectors.selectExpr(
            "id", "array(term, NULL) AS terms", "array(0D, NULL) AS weights"
        ).schema
        segments = vectors.selectExpr("id", "term", "double(weight)").mapInArrow(
            _group_into_segments, schema
        )
        return cls._measured(
            vectors, materialize(segments.withColumn("n", F.size("terms")))
        )

    @classmethod
    def _measured(cls, entries: DataFrame, segments: DataFrame) -> "Packed":
        sizes = (
            _vector_sizes(segments)
            .agg(F.count("*"), F.sum("segments"), F.sum("n"), F.max("n"))
            .first()
        )
        return cls(entries, segments, *(size or 0 for size in sizes))

    def in_blocks(self, blocks: int, seats: DataFrame | None = None) -> DataFrame:
        """Materialize the vectors as compressed blocks, cached per scratch scope unless ``seats`` is given."""
        if seats is not None:
            return _compressed(self, blocks, seats)
        with self._lock:
            if (key := (blocks, current_scope())) not in self._blocks:
                self._blocks[key] = _compressed(self, blocks, None)
            return self._blocks[key]

    def ids(self) -> DataFrame:
        return self.segments.select("id").distinct()

    def ids_longer_than(self, n: int) -> DataFrame:
        return _vector_sizes(self.segments).filter(F.col("n") > n).select("id")

    def only(self, ids: DataFrame) -> "Packed":
        return self._measured(
            semi_join(self.entries, ids, "id"), semi_join(self.segments, ids, "id")
        )


def min_block_count(side: Packed) -> int:
    """Return the minimum number of blocks needed for each block to fit in a task's memory."""
    spark = side.segments.sparkSession
    blocks_by_entries = side.n_entries / settings.TILE_ENTRIES.of(spark)
    return math.ceil(
        max(1, blocks_by_entries, side.n_vectors / settings.TILE_VECTORS.of(spark))
    )


def _min_tasks_for_pairs(side: Packed, n_pairs: int) -> int:
    """Return the minimum task count for ``n_pairs`` listed pairs, regardless of the number of vectors."""
    spark = side.segments.sparkSession
    entries = n_pairs * _ENTRIES_PER_PAIR
    parallelism = min(task_slots(spark), entries // _SMALLEST_BLOCK_ENTRIES)
    return max(parallelism, math.ceil(entries / settings.TILE_ENTRIES.of(spark)))


def grid_shape(*sides: Packed, least_tiles: int = 1) -> list[int]:
    """Return the left and right block counts: the minimum that fits in memory, increased to use idle task slots."""
    blocks = [min_block_count(side) for side in sides]
    slots = task_slots(sides[LEFT].segments.sparkSession)
    while math.prod(blocks) < least_tiles:
        blocks[
            max(
                (LEFT, RIGHT),
                key=lambda role: (sides[role].n_vectors + 1) / blocks[role],
            )
        ] += 1
    while True:
        splittable = [
            role
            for role in (LEFT, RIGHT)
            if math.prod(blocks) + blocks[1 - role] <= slots
        ]
        entries, role = max(
            ((sides[role].n_entries / blocks[role], role) for role in splittable),
            default=(0, LEFT),
        )
        if entries < _SMALLEST_BLOCK_ENTRIES:
            return blocks
        blocks[role] += 1


def bundle_shape(
    shape: list[int],
    slots: int,
    max_blocks: int,
    min_tasks: int = 1,
    wide: bool = False,
) -> list[int]:
    """Return the smallest left and right bundle counts that hold all blocks and keep the task slots busy.

    With ``wide``, the left side is split first, so each left block is scored against many right blocks in one task.
    """
    bundles = [math.ceil(blocks / max_blocks) for blocks in shape]
    while math.prod(bundles) < min(
        max(_TASKS_PER_SLOT * slots, min_tasks), math.prod(shape)
    ):
        larger_side = max((LEFT, RIGHT), key=lambda role: shape[role] / bundles[role])
        bundles[LEFT if wide and bundles[LEFT] < shape[LEFT] else larger_side] += 1
    return bundles


@dataclass(frozen=True)
class HybridScore:
    """The dot product over terms starting with ``prefix``, plus ``share`` times the cosine similarity of the rest.

    This lets vectors be shuffled and stored unscaled, which compresses far better.
    """

    prefix: str
    share: float

    def length(self, role: int) -> float:
        return self.share if role == LEFT else 1.0


@dataclass(frozen=True)
class ScoringSpec:
    """A ``pick`` function that selects results from each tile, and the names and types of its output ``values``.

    Vectors are normalized to unit length if ``unit`` is true, or partially normalized if it is a ``HybridScore``.
    With ``listed_only``, only the vectors in listed pairs are considered.
    Set ``learns`` if ``pick`` gets cheaper with each right block scored against the same left vectors.
    """

    pick: Callable[[Tile], Iterator[tuple]]
    values: dict[str, str]
    unit: bool | HybridScore = True
    listed_only: bool = False
    learns: bool = False

    def schema(self, rows: DataFrame) -> str:
        id_type = rows.schema["id"].dataType.simpleString()
        columns = {"left_id": id_type, "right_id": id_type, **self.values}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def _scaled(self, block: Block, role: int) -> Block:
        if isinstance(self.unit, HybridScore):
            unscaled_mask = pc.starts_with(block.terms, self.unit.prefix).to_numpy(
                zero_copy_only=False
            )
            return block.partly_at_length(self.unit.length(role), unscaled_mask)
        return block.at_unit_length() if self.unit else block

    def _of_blocks(
        self, left: Block, right: Block, listed: pa.Table, carried: dict
    ) -> Iterator[pa.RecordBatch]:
        tile = Tile(left, right, listed, carried)
        names = ["left_id", "right_id", *self.values]
        score_batches = (
            pa.record_batch(
                [tile.left.ids.take(row), tile.right.ids.take(col), *value_arrays],
                names=names,
            )
            for row, col, *value_arrays in self.pick(tile)
            if len(row)
        )
        yield from map(
            pa.concat_batches, _group_batches_by_bytes(score_batches, _SCORE_BYTES)
        )

    def of_tile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        left, right = (
            self._scaled(Block.of(_filter_by_values(rows, role=role)), role)
            for role in (LEFT, RIGHT)
        )
        return self._of_blocks(left, right, _filter_by_values(rows, role=LISTED), {})

    def of_bundles(
        self, batches: Iterator[pa.RecordBatch], triangle: bool
    ) -> Iterator[pa.RecordBatch]:
        """Score each left block against each right block, decompressing only the current pair.

        Rows arrive sorted by ``turn``: the right blocks, which are buffered, then each left block with its listed pairs.
        """
        right_blocks = {}
        for rows in _group_batches_by_turn(batches):
            if rows["role"][0].as_py() == RIGHT:
                right_blocks[rows["block"][0].as_py()] = rows
            elif len(left_rows := _filter_by_values(rows, role=LEFT)):
                yield from self._of_left_block(
                    left_rows,
                    _filter_by_values(rows, role=LISTED),
                    right_blocks,
                    triangle,
                )

    def _opened(self, rows: pa.Table) -> tuple[Block, dict]:
        scale = partial(self._scaled, role=rows["role"][0].as_py())
        block = Block.from_pieces(rows.filter(pc.is_valid(rows["piece"])), scale)
        cells = rows.filter(pc.is_null(rows["piece"]))
        pa.default_memory_pool().release_unused()
        return block, dict(zip(cells["cell"].to_pylist(), cells["members"]))

    def _of_left_block(
        self,
        rows: pa.Table,
        partners: pa.Table,
        right_blocks: dict[int, pa.Table],
        triangle: bool,
    ) -> Iterator[pa.RecordBatch]:
        left_idx, (left, left_cells) = rows["block"][0].as_py(), self._opened(rows)
        state_by_cell = {cell: {} for cell in left_cells}
        for right_idx, right_rows in right_blocks.items():
            listed = _filter_by_values(partners, other=right_idx)
            if (self.listed_only and not len(listed)) or (
                triangle and left_idx in right_blocks and left_idx > right_idx
            ):
                continue
            right, right_cells = self._opened(right_rows)
            for cell in left_cells.keys() & right_cells.keys():
                row = left_cells[cell].values.to_numpy()
                col = right_cells[cell].values.to_numpy()
                yield from self._of_blocks(
                    left.take(row), right.take(col), listed, state_by_cell[cell]
                )
            del right


def _group_batches_by_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group consecutive rows by ``turn``, reading ahead only to the batch where the next group starts."""

    def split_by_turn(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["turn"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    for _, group in groupby(
        chain.from_iterable(map(split_by_turn, batches)),
        lambda rows: rows["turn"][0].as_py(),
    ):
        yield pa.Table.from_batches(list(group))


def _filter_by_values(rows: pa.Table, **values: int) -> pa.Table:
    return rows.filter(
        reduce(pc.and_, (pc.equal(rows[name], value) for name, value in values.items()))
    )


def _prepare_for_replication(side: Packed, role: int) -> DataFrame:
    """Tag segments with their role, first merging fragmented vectors because each row will be replicated many times."""
    rows = side.segments.drop("n")
    if side.n_segments > 2 * side.n_vectors:
        parts = rows.groupBy("id").agg(
            F.collect_list(F.struct("terms", "weights")).alias("parts")
        )
        rows = parts.selectExpr(
            "id", "flatten(parts.terms) AS terms", "flatten(parts.weights) AS weights"
        )
    return rows.selectExpr("*", f"{role} AS role", "slice(array(id), 1, 0) AS partners")


def _group_listed_pairs(listed: DataFrame, *group_cols: Column) -> DataFrame:
    grouped = listed.groupBy(F.col("left_id").alias("id"), *group_cols)
    return grouped.agg(
        F.lit(LISTED).alias("role"), F.collect_set("right_id").alias("partners")
    )


def _target_tile_ids(role: int, block_idx: Column, height: int, width: int) -> Column:
    """Explode a block index into row-major tile ids: a grid row for a left block, a grid column for a right block."""
    if role == LEFT:
        return F.explode(F.sequence(block_idx * width, block_idx * width + width - 1))
    return F.explode(F.sequence(block_idx, F.lit(height * width - 1), F.lit(width)))


def _partition_into_tiles(
    left: Packed, right: Packed, listed: DataFrame | None, min_tasks: int
) -> DataFrame:
    height, width = shape = grid_shape(left, right, least_tiles=min_tasks)
    replicas = (
        _prepare_for_replication(side, role).withColumn(
            "tile",
            _target_tile_ids(role, assign_block("id", shape[role]), height, width),
        )
        for role, side in enumerate((left, right))
    )
    rows = reduce(DataFrame.unionByName, replicas)
    if listed is not None:
        tile = assign_block("left_id", height) * width + assign_block("right_id", width)
        rows = rows.unionByName(
            _group_listed_pairs(listed, tile.alias("tile")), allowMissingColumns=True
        )
    return rows.withColumn("task", F.col("tile").cast("int")).repartitionById(
        height * width, "task"
    )


def _partition_into_triangle(vectors: Packed, blocks: int) -> DataFrame:
    """Partition into one tile per unordered block pair, including self-pairs, with the lower block on the left."""
    n_tasks = choose_task_count(
        vectors.segments.sparkSession, blocks * (blocks + 1) // 2
    )

    def replicate(role: int, bounds_sql: str) -> DataFrame:
        with_block = _prepare_for_replication(vectors, role).withColumn(
            "own", assign_block("id", blocks)
        )
        return with_block.withColumn(
            "other", F.expr(f"explode(sequence({bounds_sql}))")
        )

    rows = replicate(LEFT, f"own, {blocks - 1}").unionByName(replicate(RIGHT, "0, own"))
    tile_sql = (
        "greatest(own, other) * (greatest(own, other) + 1) div 2 + least(own, other)"
    )
    assigned = rows.selectExpr(
        "*", f"{tile_sql} AS tile", f"int(tile % {n_tasks}) AS task"
    )
    return assigned.drop("own", "other").repartitionById(n_tasks, "task")


def _score_tiles(rows: DataFrame, scoring: ScoringSpec) -> DataFrame:
    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from scoring.of_tile(batches)

    return rows.groupBy("task", "tile").applyInArrow(score_tile, scoring.schema(rows))


def _compress_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress segments into one ``part`` per ``block``, or several if the input exceeds the buffer size."""
    for buffer in _group_batches_by_bytes(
        _slice_batches_by_entries(batches, _SLICE_ENTRIES), _PART_BYTES
    ):
        segments = pa.Table.from_batches(buffer).sort_by("block")
        block_indices, offsets, sizes = np.unique(
            segments["block"].to_numpy(), return_index=True, return_counts=True
        )
        parts = [
            Block.of(segments.slice(offset, size)).to_bytes()
            for offset, size in zip(offsets, sizes)
        ]
        del buffer[:], segments
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"block": block_indices, "part": parts})


def compress_segments_by_block(segments: DataFrame) -> DataFrame:
    """Compress segments by ``block`` on the map side, so that each term is shuffled only once per ``part``."""
    rows = segments.selectExpr("id", "terms", "weights", "int(block) AS block")
    return rows.mapInArrow(_compress_parts, "block int, part binary")


def block_from_parts(rows: pa.Table) -> Block:
    return Block.merged(
        Block.from_bytes(part.as_py()) for part in rows["part"].drop_null()
    )


def _compress_block(key: tuple, rows: pa.Table) -> pa.Table:
    """Return a block's compressed pieces, followed by one row per ``cell`` with the indices of its ``members``."""
    block = block_from_parts(rows)
    if "cell" in rows.column_names:
        assignments = pa.table(
            {"cell": rows["cell"], "member": pc.index_in(rows["id"], block.ids)}
        ).drop_null()
        assignments = (
            assignments.group_by(assignments.column_names, use_threads=False)
            .aggregate([])
            .sort_by("member")
        )
    else:
        all_indices = np.arange(len(block.ids), dtype=np.int32)
        assignments = pa.table(
            {"cell": np.zeros_like(all_indices), "member": all_indices}
        )
    cells = assignments.group_by("cell", use_threads=False).aggregate(
        [("member", "list")]
    )
    combined = pa.concat_tables(
        [block.pieces(), cells.rename_columns(["cell", "members"])],
        promote_options="default",
    )
    pa.default_memory_pool().release_unused()
    return combined.append_column("block", pa.repeat(key[0], len(combined)))


def _repartition_parts(parts: DataFrame, blocks: int, seats: DataFrame) -> DataFrame:
    """Reassign vectors from id-hashed blocks to their ``block`` in ``seats``. Both shuffles move compressed parts."""

    def split_by_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = pa.Table.from_batches(list(batches))
        if block_rows["part"].null_count < len(block_rows):
            block = block_from_parts(block_rows)
            target = (
                block_rows["target"]
                .take(pc.index_in(block.ids, block_rows["id"]))
                .fill_null(-1)
                .to_numpy()
            )
            for block_idx in np.unique(target[target >= 0]):
                part = block.take(np.flatnonzero(target == block_idx)).to_bytes()
                yield pa.record_batch(
                    {"block": pa.array([block_idx], pa.int32()), "part": [part]}
                )

    targets = seats.select(
        "id",
        F.col("block").alias("target"),
        assign_block("id", blocks).cast("int").alias("block"),
    )
    rows = parts.unionByName(targets, allowMissingColumns=True)
    return (
        rows.repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(split_by_target, parts.schema)
    )


def _compressed(side: Packed, blocks: int, seats: DataFrame | None) -> DataFrame:
    """Materialize the ``_compress_block`` rows of each ``block``, hashed from the id unless assigned in ``seats``.

    Materializing releases the parts' shuffle data before any replication.
    """
    block_expr = assign_block("id", blocks).cast("int")
    rows = compress_segments_by_block(side.segments.withColumn("block", block_expr))
    cell_type = "int"
    if seats is not None:
        cell_type = seats.schema["cell"].dataType.simpleString()
        if "block" in seats.columns:
            rows = _repartition_parts(rows, blocks, seats)
        else:
            seats = seats.withColumn("block", block_expr)
        rows = rows.unionByName(seats, allowMissingColumns=True)

    def compress(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_rows = pa.Table.from_batches(list(batches))
        if block_rows["part"].null_count < len(block_rows):
            yield from _compress_block(key, block_rows).to_batches()

    schema = f"{PIECES_SCHEMA}, cell {cell_type}, members array<int>, block int"
    pieces = (
        rows.repartitionById(blocks, "block")
        .groupBy("block")
        .applyInArrow(compress, schema)
    )
    return materialize(pieces, by="block")


def _assign_blocks_by_cell(side: Packed, blocks: int, cells: DataFrame) -> DataFrame:
    """Return the ``cell`` and ``block`` of each ``id``. Small cells are co-located; large ones are hashed by id."""
    members = materialize(_vector_sizes(side.segments).join(cells, "id"))
    fraction = F.greatest(
        F.sum("n") / max(side.n_entries, 1), F.count("*") / max(side.n_vectors, 1)
    )
    parts = members.groupBy("cell").agg(
        F.ceil(fraction * blocks * _CELL_PARTS_PER_BLOCK).alias("parts")
    )
    block = (assign_block("cell", blocks) + assign_block("id", F.col("parts"))) % blocks
    return materialize(
        join_dimension(members, parts, "cell").select(
            "id", "cell", block.cast("int").alias("block")
        )
    )


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, so that Spark analyzes each one only a few times."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _assign_bundles(blocks: DataFrame, role: int, n_bundles: int) -> DataFrame:
    """Tag materialized blocks with their ``turn`` sort key and the ``row`` or ``col`` of the tasks that read them."""
    sort_key, axis = ("block", "row") if role == LEFT else ("-1 - block", "col")
    return blocks.selectExpr(
        "*", f"{role} AS role", f"{sort_key} AS turn", f"block % {n_bundles} AS {axis}"
    )


def _score_bundles(
    side: Packed,
    inputs: list[DataFrame],
    tasks: Iterable[tuple[int, int]],
    scoring: ScoringSpec,
    triangle: bool = False,
) -> DataFrame:
    """Score each ``(row, col)`` task on the rows of ``inputs`` whose ``row`` and ``col`` each match it or are null."""
    id_type = side.segments.schema["id"].dataType
    empty_df = side.segments.sparkSession.range(2, numPartitions=2).filter("id < 0")
    padding = empty_df.select(F.lit(None).cast(id_type).alias("id")).selectExpr(
        "id", "array(id) partners", "0 other"
    )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    rows = reduce(union_by_name, [*inputs, padding.limit(0)])

    def score_job(job: tuple[tuple[int, int], ...]) -> DataFrame:
        task_dfs = [
            rows.filter(
                f"nvl(row, {row}) = {row} AND nvl(col, {col}) = {col}"
            ).coalesce(1)
            for row, col in job
        ]
        # Pad with empty partitions: Spark would run a union of only single-partition inputs as one task.
        sorted_df = (
            union_by_name(_balanced_union(task_dfs), padding)
            .drop("row", "col")
            .sortWithinPartitions("turn")
        )
        return sorted_df.mapInArrow(
            partial(scoring.of_bundles, triangle=triangle), scoring.schema(rows)
        )

    jobs = list(batched(tasks, _TASKS_PER_JOB))
    return (
        score_job(jobs[0])
        if len(jobs) == 1
        else _balanced_union([materialize(score_job(job)) for job in jobs])
    )


def _partition_pairs_by_task(listed: DataFrame, height: int, width: int) -> DataFrame:
    """Group pairs by left block (``block``) and right block (``other``) in one shuffle, giving one file per ``task``."""
    task = (F.col("block") % height * width + F.col("other") % width).cast("int")
    partitioned = listed.withColumn("task", task).repartitionById(
        height * width, "task"
    )
    return _group_listed_pairs(partitioned, *map(F.col, ("block", "other", "task")))


def _multiply_in_bundles(
    left: Packed,
    right: Packed,
    scoring: ScoringSpec,
    listed: DataFrame | None,
    within: CellAssignments | None,
    min_tasks: int,
) -> DataFrame:
    spark = left.segments.sparkSession
    shape = grid_shape(left, right, least_tiles=min_tasks)
    max_blocks = settings.BUNDLE_BLOCKS.of(spark)
    wide = scoring.learns and not within
    height, width = bundles = bundle_shape(
        shape, task_slots(spark), max_blocks, min_tasks, wide
    )
    assignments = (None, None)
    if within:
        assignments = within[LEFT].select("id", "cell"), _assign_blocks_by_cell(
            right, shape[RIGHT], within[RIGHT]
        )
    blocks = run_concurrently(
        spark,
        *(
            partial(Packed.in_blocks, *args)
            for args in zip((left, right), shape, assignments)
        ),
    )
    inputs = [
        _assign_bundles(blocks[role], role, bundles[role]) for role in (LEFT, RIGHT)
    ]
    if listed is not None:
        if within:
            listed = join_dimension(
                listed,
                assignments[RIGHT].selectExpr("id AS right_id", "block AS other"),
                "right_id",
            )
        else:
            listed = listed.withColumn("other", assign_block("right_id", shape[RIGHT]))
        partners = _partition_pairs_by_task(
            listed.withColumn("block", assign_block("left_id", shape[LEFT])),
            height,
            width,
        )
        routing_exprs = (
            "int(block) AS turn",
            f"task div {width} AS row",
            f"task % {width} AS col",
        )
        inputs.append(
            materialize(partners, by="task").selectExpr(
                "id", "partners", "other", "role", *routing_exprs
            )
        )
    return _score_bundles(left, inputs, product(range(height), range(width)), scoring)


def multiply_in_tiles(
    left: Packed,
    right: Packed,
    scoring: ScoringSpec,
    listed: DataFrame | None = None,
    within: CellAssignments | None = None,
) -> DataFrame:
    """Multiply ``left`` by ``right``, returning ``left_id``, ``right_id`` and the values ``scoring`` selects per tile.

    Each ``listed`` pair is routed to its tile once. With ``within``, tiles are built separately for each cell.
    """
    min_tasks = _min_tasks_for_pairs(left, listed.count()) if scoring.listed_only else 1
    if within or max(min_block_count(left), min_block_count(right)) > 1:
        return _multiply_in_bundles(left, right, scoring, listed, within, min_tasks)
    return _score_tiles(_partition_into_tiles(left, right, listed, min_tasks), scoring)


def _multiply_triangle_in_bundles(
    vectors: Packed, blocks: int, scoring: ScoringSpec
) -> DataFrame:
    """Score each unordered bundle pair in one task, including self-pairs, with the lower bundle on the left."""
    spark = vectors.segments.sparkSession
    n_bundles = max(
        bundle_shape(
            [blocks, blocks], 2 * task_slots(spark), settings.BUNDLE_BLOCKS.of(spark)
        )
    )
    inputs = [
        _assign_bundles(vectors.in_blocks(blocks), role, n_bundles)
        for role in (LEFT, RIGHT)
    ]
    tasks = [(row, col) for col in range(n_bundles) for row in range(col + 1)]
    return _score_bundles(vectors, inputs, tasks, scoring, triangle=True)


def multiply_in_triangle(vectors: Packed, scoring: ScoringSpec) -> DataFrame:
    """Self-join variant of ``multiply_in_tiles`` using half the tiles. Each pair appears once, lower id on the left."""
    blocks = max(grid_shape(vectors, vectors))
    if min_block_count(vectors) > 1:
        pairs = _multiply_triangle_in_bundles(vectors, blocks, scoring)
    else:
        pairs = _score_tiles(_partition_into_triangle(vectors, blocks), scoring)
    deduped = pairs.filter(
        F.expr("left_id < right_id")
        | (assign_block("left_id", blocks) != assign_block("right_id", blocks))
    )
    return deduped.withColumns(
        {
            "left_id": F.least("left_id", "right_id"),
            "right_id": F.greatest("left_id", "right_id"),
        }
    )
