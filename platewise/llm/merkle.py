"""Document fingerprints as Merkle trees over paragraphs and sections, built with native Spark expressions.

Equal root hashes mean equal texts. When roots differ, only sections with differing hashes are compared,
and their differing paragraphs locate the edits. Section boundaries are content-defined (a blank line
or a paragraph hash below a threshold), so an insertion affects one section without shifting the others.

Many texts are mostly a single paragraph, so each paragraph also stores short hashes of its sentences.
These locate edits more precisely and do not contribute to the root hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.expressions import (
    PARAGRAPH_PATTERN,
    count_at_most,
    let,
    running_totals,
    total,
)
from platewise.llm.rows import left_join_on_keys, text_or_empty

# A paragraph ends its section if its hex hash sorts before this value (one in eight paragraphs).
_SECTION_END = "2"

# Matches a sentence with its trailing whitespace, or 256 characters of a longer one. Matches cover the whole paragraph.
_SENTENCE_PATTERN = r"[^.!?]{1,256}+[.!?]*+\s*+|[.!?]++\s*+"


def _hash_node(level: str, content: Column) -> Column:
    """Hash content prefixed with its level, for domain separation between paragraphs, sections and roots."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_sentence_nodes(paragraph: Column, start: Column) -> Column:
    def build_node(sentence: Column, relative_end: Column) -> Column:
        end = start + relative_end
        return F.struct(
            F.xxhash64(sentence).alias("hash"),
            (end - F.length(sentence)).alias("start"),
            end.alias("end"),
        )

    def build_nodes(sentences: Column) -> Column:
        return F.zip_with(
            sentences,
            running_totals(F.transform(sentences, lambda s: F.length(s))),
            build_node,
        )

    return let(
        F.regexp_extract_all(paragraph, F.lit(_SENTENCE_PATTERN), 0), build_nodes
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def build_leaf(paragraph: Column, end: Column) -> Column:
        def build_struct(start: Column) -> Column:
            span = start.alias("start"), end.alias("end")
            sentences = _build_sentence_nodes(paragraph, start).alias("sentences")
            return F.struct(
                _hash_node("paragraph", paragraph).alias("hash"), *span, sentences
            )

        return let(end - F.length(paragraph), build_struct)

    def build_section(leaves: Column) -> Column:
        return F.struct(
            _hash_node("section", F.array_join(leaves["hash"], "")).alias("hash"),
            leaves.alias("paragraphs"),
        )

    def group_leaves(leaves: Column) -> Column:
        def get_section_end(leaf: Column, i: Column) -> Column:
            has_blank_line = paragraphs[i].endswith("\n\n") | (paragraphs[i] == "\r\n")
            return F.when(
                (leaf["hash"] < _SECTION_END)
                | has_blank_line
                | (i + 1 == F.size(leaves)),
                i + 1,
            )

        def split_leaves(ends: Column) -> Column:
            starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
            return F.zip_with(
                starts, ends, lambda start, end: F.slice(leaves, start + 1, end - start)
            )

        return F.transform(
            let(F.array_compact(F.transform(leaves, get_section_end)), split_leaves),
            build_section,
        )

    return let(
        F.zip_with(
            paragraphs,
            running_totals(F.transform(paragraphs, lambda p: F.length(p))),
            build_leaf,
        ),
        group_leaves,
    )


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text as a ``(root, n_chars, sections)`` struct.

    Each section has a ``hash`` and ``paragraphs`` of ``(hash, start, end)``. Each paragraph also has
    ``sentences`` with the same three fields. Offsets are in code points from the start of the text.
    Null is treated as the empty text, which has a root and no sections.
    """
    text = F.coalesce(text, F.lit(""))

    def build_tree(sections: Column) -> Column:
        root = _hash_node("root", F.array_join(sections["hash"], ""))
        return F.struct(
            root.alias("root"),
            F.length(text).cast("bigint").alias("n_chars"),
            sections.alias("sections"),
        )

    return let(
        let(
            F.regexp_extract_all(text, F.lit(PARAGRAPH_PATTERN), 0),
            _build_section_nodes,
        ),
        build_tree,
    )


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the unmatched nodes in order, matching the n-th occurrence of a hash to its n-th in ``other_nodes``."""

    def filter_keys(sorted_keys: Column, hashes: Column, others: Column) -> Column:
        def is_unmatched(node: Column, i: Column) -> Column:
            occurrence = count_at_most(hashes, node["hash"]) - i
            return ~F.get(
                others, count_at_most(others, node["hash"]) - occurrence
            ).eqNullSafe(node["hash"])

        return F.filter(sorted_keys, is_unmatched)

    def find_unmatched(sorted_keys: Column) -> Column:
        other_hashes = F.sort_array(other_nodes["hash"])
        return let(
            sorted_keys["hash"],
            lambda hashes: let(
                other_hashes, lambda others: filter_keys(sorted_keys, hashes, others)
            ),
        )

    def select_unmatched(node_array: Column) -> Column:
        # Binary search finds the end of a run of equal hashes, so sort the first occurrence last.
        keys = F.transform(
            node_array,
            lambda node, i: F.struct(node["hash"].alias("hash"), (-i).alias("back")),
        )
        return F.transform(
            F.sort_array(let(F.sort_array(keys), find_unmatched)["back"], False),
            lambda neg_i: node_array[-neg_i],
        )

    return let(nodes, select_unmatched)


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two Merkle tree columns and return an ``(equal, likeness, removed, added)`` struct.

    Within the paragraphs that differ, ``removed`` and ``added`` are the spans of sentences found only in the
    old or only in the new text. If one side has extra copies of a sentence there, the last ones are reported.
    ``likeness`` is the fraction of both texts outside those spans: 1 if they are equal or only reordered.
    """
    is_equal = old["root"] == new["root"]

    def diff_nodes(left: Column, right: Column) -> Column:
        return F.array(_unmatched_nodes(left, right), _unmatched_nodes(right, left))

    def build_result(edits: Column) -> Column:
        changed_chars = total(
            F.transform(F.flatten(edits), lambda leaf: leaf["end"] - leaf["start"])
        )
        similarity = 1 - changed_chars / F.greatest(
            old["n_chars"] + new["n_chars"], F.lit(1)
        )
        removed, added = (
            F.transform(edits[side], lambda leaf: leaf.dropFields("hash"))
            for side in (0, 1)
        )
        fields = {
            "equal": is_equal,
            "likeness": similarity,
            "removed": removed,
            "added": added,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def diff_children(parent_diff: Column, child_field: str) -> Column:
        children = F.transform(parent_diff, lambda nodes: F.flatten(nodes[child_field]))
        return let(children, lambda sides: diff_nodes(sides[0], sides[1]))

    edits = diff_children(
        diff_children(diff_nodes(old["sections"], new["sections"]), "paragraphs"),
        "sentences",
    )
    return let(
        F.when(is_equal, F.array(F.array(), F.array())).otherwise(edits), build_result
    )


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add each full text's Merkle ``tree`` and its root hash as ``fingerprint``. Equal texts get equal values."""
    return docs.withColumn("tree", build_merkle_tree(F.col("text"))).withColumn(
        "fingerprint", F.col("tree")["root"]
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff each row of ``after`` against its version in ``before``, returning ``doc_id`` and the ``compare_trees`` fields.

    Only the trees are shuffled. A new or null ``doc_id`` is compared with the empty text. If ``before``
    has several rows for a ``doc_id``, the one with the smallest root hash is used.
    """
    tree = build_merkle_tree(text_or_empty())
    old_trees = (
        before.select("doc_id", tree.alias("old"))
        .groupBy("doc_id")
        .agg(F.min("old").alias("old"))
    )
    joined = left_join_on_keys(
        after.select("doc_id", tree.alias("new")), old_trees, doc_id=F.col("doc_id")
    )
    filled = joined.withColumn("old", F.coalesce("old", build_merkle_tree(F.lit(""))))
    return filled.select(
        "doc_id", compare_trees(F.col("old"), F.col("new")).alias("edits")
    ).select("doc_id", "edits.*")
