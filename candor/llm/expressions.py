"""Text column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from candor.functions.binding import bind_value

# Matches a word delimited by ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the faster built-in ``lower`` when the text is all ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start`` (0-based, in code points) and ``text``.

    The pattern must not match the empty string. Offsets come from the cumulative lengths of matches and gaps,
    so a text is scanned a second time only if it has a match.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"), match.alias("text")
            ),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind_value(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in chunks of about sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def split_into_chunks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(values), width),
            lambda start: F.slice(values, start, width),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x)
        )
        bases = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                bases,
                lambda chunk, base: F.slice(scan(chunk, base), 2, F.size(chunk)),
            )
        )

    return bind_value(bind_value(numbers, split_into_chunks), scan_chunks)
