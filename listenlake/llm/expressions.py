"""Array expressions that Spark lacks, composed of built-in functions."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from listenlake.functions.binding import let


def prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the running totals, or running maxima, of an array of non-negative integers.

    Appending copies the array, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(block: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.aggregate(block, F.array(initial), accumulate)

    def split_into_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        starts = F.sequence(F.lit(1), F.size(values) + 1, block_size)
        return F.transform(starts, lambda start: F.slice(values, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.element_at(scan(block, F.lit(0)), -1)
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 2, F.size(block)),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def find_all(text: Column, pattern: str, group: int = 0, whole: bool = False) -> Column:
    """Return a group's ``start``, ``end`` and ``value`` for each leftmost non-overlapping match.

    The capture group must end where the match ends. With ``whole``, ``start`` is the start of the
    full match instead. Positions are zero-based code point offsets, and ends are exclusive.
    """

    def build_spans(values: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), 0) if group else values
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, hit: F.length(gap) + F.length(hit))
        )
        hits = F.zip_with(values, matches if whole else values, _match_struct)
        return F.when(
            F.size(values) > 0, F.zip_with(hits, ends, _span_struct)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), group), build_spans)


def _match_struct(value: Column, spanned: Column) -> Column:
    return F.struct(value.alias("value"), F.length(spanned).alias("length"))


def _span_struct(hit: Column, end: Column) -> Column:
    start = end - hit["length"]
    return F.struct(start.alias("start"), end.alias("end"), hit["value"].alias("value"))
