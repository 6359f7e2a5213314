"""Merkle trees of documents, in SQL expressions alone.

The leaves are the SHA-256 hashes of the paragraphs, which line feeds separate. A section ends at an
empty paragraph, and also after about every eighth paragraph as its hash decides, so that unbroken
text has sections too and an insertion moves no later boundary. A section hashes its leaves and the
root hashes the sections. Roots are equal exactly if the texts are, and where they differ only the
branches with different hashes have to be opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import common_prefix_length, let, text_or_empty
from shelfcast.sources.workspace import materialize

# A leaf whose hash, in hex digits, sorts before this one closes its section: 2 in 16 do.
_SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: str | Column) -> Column:
    """The tree of a text: its ``root``, and ``sections`` of a ``hash`` and ``leaves`` each.

    A null text is the empty text, which has one empty paragraph. The work is linear in the length.
    """

    def marked_leaf(paragraph: Column) -> Column:
        def mark(leaf: Column) -> Column:
            closes = (leaf < _SECTION_BOUNDARY_THRESHOLD) | paragraph.isin("", "\r")
            return F.concat(leaf, F.when(closes, "\n").otherwise(" "))

        return let(_hash("paragraph", paragraph), mark)

    def section(leaves: Column) -> Column:
        digest = _hash("section", leaves)
        return F.struct(digest.alias("hash"), F.split(leaves, " ").alias("leaves"))

    def rooted(sections: Column) -> Column:
        root = _hash("document", F.array_join(sections["hash"], " "))
        return F.struct(root.alias("root"), sections.alias("sections"))

    outline = F.array_join(
        F.transform(F.split(text_or_empty(text), "\n"), marked_leaf), ""
    )
    return let(
        F.transform(F.split(F.btrim(outline, F.lit(" \n")), "\n"), section), rooted
    )


def add_merkle_trees(
    docs: DataFrame, text_col: str = "text", tree_col: str = "tree"
) -> DataFrame:
    """Add the ``merkle_tree`` of each whole text, in place of any column of that name.

    Null and empty texts have the same tree, as have repeated rows. An empty table stays empty.
    """
    return docs.withColumn(tree_col, merkle_tree(text_col))


def dice_similarity(tree: Column, other: Column) -> Column:
    """From 0 to 1: the share of two trees' distinct leaves that both have (Dice's coefficient)."""
    leaves, other_leaves = (
        F.array_distinct(_leaves(side["sections"])) for side in (tree, other)
    )
    shared = F.size(F.array_intersect(leaves, other_leaves))
    dice = 2 * shared / (F.size(leaves) + F.size(other_leaves))
    return F.when(tree["root"] == other["root"], 1.0).otherwise(dice)


def edited_range(tree: Column, other: Column) -> Column:
    """A tree's paragraphs ``start`` to ``end``, exclusive, that enclose all edits in the other.

    Null if the roots are equal, and empty where the other only inserts at one place. Equal sections
    at either end are skipped by their hashes; only the first differing one is opened.
    """
    sections = tree["sections"]
    other_sections = other["sections"]
    count = F.size(_leaves(sections))
    shorter = F.least(count, F.size(_leaves(other_sections)))

    def enclose(start: Column) -> Column:
        tail = _count_common_leading_paragraphs(
            _reverse_sections(sections), _reverse_sections(other_sections)
        )
        return F.struct(
            start.alias("start"), (count - F.least(tail, shorter - start)).alias("end")
        )

    edits = let(_count_common_leading_paragraphs(sections, other_sections), enclose)
    return F.when(tree["root"] != other["root"], edits)


def locate_edits(
    before: DataFrame,
    after: DataFrame,
    *,
    id_col: str = "doc_id",
    tree_col: str = "tree",
) -> DataFrame:
    """Compare two snapshots of trees. Gives the id, ``change``, ``section`` and ``paragraph``.

    A paragraph of a changed section is ``removed`` or ``added`` if the other snapshot's changed
    sections lack it; it is numbered from 0 in its own text. Trees with equal roots stay closed.
    A document that one snapshot lacks, or that has no id, is removed or added whole. Repeated rows
    count once.
    """

    def side(docs: DataFrame, change: str) -> DataFrame:
        labels = F.col(id_col).alias("id"), F.lit(change).alias("change")
        return docs.select(*labels, f"{tree_col}.*")

    def unmatched(nodes: DataFrame, digest: str) -> DataFrame:
        sides = nodes.groupBy("id", digest).agg(
            F.size(F.collect_set("change")).alias("sides")
        )
        alone = sides.filter((F.col("sides") == 1) | F.col("id").isNull())
        alone = materialize(
            alone.select(F.struct("id", digest).alias("key")), "changed-nodes"
        )
        return nodes.join(alone, F.struct("id", digest) == F.col("key"), "left_semi")

    roots = unmatched(side(before, "removed").union(side(after, "added")), "root")
    owners = F.transform(
        "sections",
        lambda section, number: F.array_repeat(
            F.struct(number.alias("section"), section["hash"].alias("hash")),
            F.size(section["leaves"]),
        ),
    )
    pairs = F.arrays_zip(
        F.flatten(owners).alias("owner"), _leaves(F.col("sections")).alias("leaf")
    )
    leaves = roots.select(
        "id", "change", F.posexplode(pairs).alias("paragraph", "pair")
    )
    leaves = leaves.select("id", "change", "paragraph", "pair.leaf", "pair.owner.*")
    changed = unmatched(unmatched(materialize(leaves, "changed-trees"), "hash"), "leaf")
    return changed.select(
        F.col("id").alias(id_col), "change", "section", "paragraph"
    ).distinct()


def _hash(level: str, content: Column) -> Column:
    """The name of the level is hashed too, so that no text can pose as a node above it."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _leaves(sections: Column) -> Column:
    return F.flatten(sections["leaves"])


def _reverse_sections(sections: Column) -> Column:
    return F.transform(
        F.reverse(sections),
        lambda part: part.withField("leaves", F.reverse(part["leaves"])),
    )


def _count_common_leading_paragraphs(sections: Column, other: Column) -> Column:
    """How many leading paragraphs lie in equal sections or open the first unequal ones alike."""

    def descend(skipped: Column) -> Column:
        opened = [_leaves(F.slice(side, skipped + 1, 1)) for side in (sections, other)]
        return F.size(_leaves(F.slice(sections, 1, skipped))) + common_prefix_length(
            *opened
        )

    return let(common_prefix_length(sections["hash"], other["hash"]), descend)
