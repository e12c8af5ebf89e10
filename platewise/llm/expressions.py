"""Column expression helpers for per-row array operations that scale near-linearly with array length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A paragraph is a line plus its trailing newlines, so concatenating paragraphs reproduces the text.
PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark does no subexpression elimination in lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda bound: body(bound))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _prefix_sums(numbers: Column, start: Column) -> Column:
    """Return ``start``, then the running totals of ``numbers`` added to it. Each step copies the accumulator."""
    return F.aggregate(
        numbers,
        F.array(start),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
    )


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive cumulative sum of an array, block by block."""

    def split_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        bases = F.slice(
            _prefix_sums(F.transform(blocks, total), F.lit(0).cast("bigint")),
            1,
            F.size(blocks),
        )
        return F.flatten(
            F.zip_with(
                blocks,
                bases,
                lambda block, base: F.slice(
                    _prefix_sums(block, base), 2, _SCAN_BLOCK_SIZE
                ),
            )
        )

    return let(let(numbers, split_blocks), scan_blocks)


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count elements <= ``value`` in an ascending array by binary search. Both arguments are evaluated repeatedly."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_values, candidate - 1) <= value, candidate
        ).otherwise(count)

    highest_bit = F.log2(F.size(sorted_values) + 1).cast("int")
    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, match)``, with 0-based code point offsets."""

    def build_span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            match.alias("match"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
