"""Document fingerprints from a Merkle tree over sections, paragraphs and runs of words.

Blank lines separate sections, line ends separate paragraphs, and a paragraph
is cut into runs of up to eight words.  A run's digest is a leaf; a paragraph's
digest covers its leaves, a section's its paragraphs, and the root its
sections.  The root is computed from full digests, so equal roots mean equal
texts.  The fingerprint holds the root and the leaves in order, shortened to 32
bits each; branches that differ show where a text was edited.  Everything here
is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RUN = r"(?:\s*+\S++){1,8}+\s*+|\s++"


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _node(children: Column) -> Column:
    """Digest of child digests in order."""
    return _digest(F.concat_ws(",", children))


def fingerprint(text: Column) -> Column:
    """``root:leaves`` with ``/`` between sections and ``.`` between paragraphs; a null text counts as empty."""
    leaves = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(
        F.split(section, "\n", -1), lambda paragraph: F.transform(
            F.regexp_extract_all(paragraph, F.lit(_RUN), 0), _digest)))
    # Digests and short leaves come from the same step, so Spark digests the text once for both.
    sections = F.transform(leaves, lambda section: F.struct(
        _node(F.transform(section, lambda runs: _digest(F.array_join(runs, "")))).alias("digest"),
        F.array_join(F.transform(section, _shortened), ".").alias("leaves")))
    return F.concat_ws(":", F.substring(_node(sections["digest"]), 1, 32), F.array_join(sections["leaves"], "/"))


def _shortened(runs: Column) -> Column:
    """The leaves of a paragraph in order, with 32 bits of each."""
    return F.array_join(F.transform(runs, lambda leaf: F.substring(leaf, 1, 8)), "")


def _leaves(of: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substring_index(of, ":", -1), F.lit("[0-9a-f]{8}"), 0))


def likeness(one: Column, other: Column) -> Column:
    """Share of the leaves of two fingerprints that both have, from 0 to 1; 1 for equal roots."""
    a, b = _leaves(one), _leaves(other)
    equal = F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1)
    # Not as branches of a condition: Spark reads the leaves once for all their uses only where every row needs them.
    return F.greatest(equal.cast("double"), 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Places (from 0) of the paragraphs, counted through all sections, whose branches differ."""
    a, b = (F.split(F.substring_index(x, ":", -1), "[./]", -1) for x in (one, other))
    places = F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    return F.filter(places, lambda k: ~F.get(a, k).eqNullSafe(F.get(b, k)))
