"""Size limits that control how work is partitioned. They affect query plans, but never exact results.

Each one is a Spark setting, such as ``--conf spark.platewise.tile.entries=2000000``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer Spark setting and its default."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with at most this many rows is never treated as a hot key.
HOT_KEY_ROWS = IntSetting("spark.platewise.hotKey.rows", 2_000)

# A profile with more bytes of text than this is assembled in chunks.
HOT_KEY_BYTES = IntSetting("spark.platewise.hotKey.bytes", 32 * 2**20)

# Maximum rows that one task may generate from a single input row.
FAN_OUT_ROWS = IntSetting("spark.platewise.fanOut.rows", 100_000)

# Non-zero weights and vectors on each side of one similarity tile.
TILE_ENTRIES = IntSetting("spark.platewise.tile.entries", 4_000_000)
TILE_VECTORS = IntSetting("spark.platewise.tile.vectors", 30_000)

# Compressed blocks (each one side of a tile) per side per task. Only right-side blocks are held in memory.
BUNDLE_BLOCKS = IntSetting("spark.platewise.bundle.blocks", 12)

# Candidate pairs per non-zero weight that a similarity join is always allowed to shuffle.
CANDIDATES_PER_ENTRY = IntSetting("spark.platewise.candidates.perEntry", 2)

# Members of one candidate bucket that are paired in the same task.
CANDIDATE_BLOCK = IntSetting("spark.platewise.candidates.block", 1_000)

# Bytes of text rewritten per task, and the size above which a text is split into chunks.
SHARD_BYTES = IntSetting("spark.platewise.shard.bytes", 32 * 2**20)
CHUNK_BYTES = IntSetting("spark.platewise.chunk.bytes", 2**20)

# Bytes of input files per word count task.
COUNT_BYTES = IntSetting("spark.platewise.count.bytes", 8 * 2**20)

# Vector weights that one task sorts for a join.
JOIN_ROWS = IntSetting("spark.platewise.join.rows", 1_000_000)

# Positions in one segment of a sparse matrix row.
SEGMENT_POSITIONS = IntSetting("spark.platewise.segment.positions", 100_000)

# Maximum length of a word list that is inlined into a query as literals.
INLINE_WORDS = IntSetting("spark.platewise.inline.words", 2_000)

# Maximum keys pushed down into a table scan, which then skips the pages that do not contain them.
INLINE_KEYS = IntSetting("spark.platewise.inline.keys", 500)
