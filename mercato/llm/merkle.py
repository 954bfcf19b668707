"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A paragraph is a line, cut into pieces at sentence ends and at 64 characters; a
section is eight paragraphs.  A section's digest is the SHA-256 of its
paragraphs, and the root that of the sections' digests, so equal roots mean equal
texts.  The fingerprint writes the tree as text:
``root;section section ...;piece piece/piece ...``, with a slash between
paragraphs, short hashes for pieces and the beginnings of the sections' digests.
Where roots differ, only differing sections need a look to find the edited
paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"[^.!?]{1,64}[.!?]*|[.!?]+"
SECTION = 8
#: Hexadecimal digits of a section's digest that the fingerprint shows.
SHOWN = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, read whole; a null text counts as empty."""
    piece = lambda p: F.hex(F.hash(p).bitwiseAND(F.lit(0xFFFFFFFF)))
    pieces = lambda p: F.array_join(F.transform(F.regexp_extract_all(p, F.lit(PIECE), F.lit(0)), piece), " ")

    def tree(paragraphs: Column) -> Column:
        leaves = F.array_join(F.transform(paragraphs, pieces), "/")
        return _let(_sections(paragraphs), lambda sections: F.concat_ws(";", F.sha2(F.array_join(sections, " "), 256), F.array_join(F.transform(sections, lambda s: F.substring(s, 1, SHOWN)), " "), leaves))

    return _let(F.split(F.coalesce(text, F.lit("")), "\n"), tree)


def _sections(paragraphs: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(paragraphs, i, SECTION), "\n"), 256))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct pieces that two fingerprints have in common, from 0 to 1; 1 for equal texts."""
    left, right = (F.array_distinct(F.split(F.element_at(F.split(x, ";"), 3), "[ /]")) for x in (a, b))
    return F.when(F.substring_index(a, ";", 1) == F.substring_index(b, ";", 1), 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``a`` that differ from those at the same place in ``b``.

    Paragraphs are compared only below sections that differ.
    """
    sections_a, sections_b = (F.split(F.element_at(F.split(x, ";"), 2), " ") for x in (a, b))
    left, right = (F.split(F.element_at(F.split(x, ";"), 3), "/") for x in (a, b))
    differing = F.filter(F.sequence(F.lit(0), F.size(sections_a) - 1), lambda i: ~F.get(sections_a, i).eqNullSafe(F.get(sections_b, i)))
    below = F.flatten(F.transform(differing, lambda i: F.sequence(i * SECTION, F.least(i * SECTION + SECTION, F.size(left)) - 1)))
    return F.filter(below, lambda i: ~F.get(left, i).eqNullSafe(F.get(right, i)))
