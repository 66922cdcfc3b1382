"""Fingerprints that tell whether two texts are equal, how alike they are, and
where they differ.

A text is a tree: blank lines part its sections, line breaks the paragraphs of
a section, and a paragraph falls into pieces of up to four words that end with
the sentence. A piece is known by its hash, and every part above by the hash of
its parts' hashes, so equal roots mean equal texts, and a comparison only goes
down into branches whose hashes differ.

Everything is Spark's own functions on columns: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeat.llm.common import read_corpus, text_or_empty

# Up to four words, cut after 32 characters where nothing parts them, with the
# dots and spaces that follow. The pieces of a paragraph joined give it again.
PIECE = r"(?: *[^ .]{1,32}){1,4}[ .]*|[ .]+"
# Hexadecimal digits of a piece's hash that the written fingerprint keeps, and of a root.
PIECE_DIGITS = 6
ROOT_DIGITS = 64


def merkle_tree(text: Column) -> Column:
    """The tree of a text: (root, sections: [(hash, paragraphs: [(hash, pieces: [hash])])])."""
    joined = lambda parts: F.md5(F.array_join(F.transform(parts, lambda part: part["hash"]), ""))
    pieces_of = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), F.md5)
    pieces = F.transform(F.split(text, "\n\n"), lambda section: F.transform(F.split(section, "\n"), pieces_of))
    paragraphs = F.transform(
        pieces,
        lambda section: F.transform(section, lambda p: F.struct(F.md5(F.array_join(p, "")).alias("hash"), p.alias("pieces"))),
    )
    # a list of one, so that each level is computed once and not for every use of it
    sections = F.transform(
        F.array(F.transform(paragraphs, lambda section: F.struct(joined(section).alias("hash"), section.alias("paragraphs")))),
        lambda found: F.struct(F.sha2(F.array_join(F.transform(found, lambda s: s["hash"]), ""), 256).alias("root"), found.alias("sections")),
    )
    return F.element_at(sections, 1)


def written(tree: Column) -> Column:
    """A tree as a string: the root, a colon, then the pieces' short hashes,
    with a dot between paragraphs and a slash between sections."""
    short = lambda paragraph: F.array_join(F.transform(paragraph["pieces"], lambda p: F.substring(p, 1, PIECE_DIGITS)), "")
    section = lambda s: F.array_join(F.transform(s["paragraphs"], short), ".")
    return F.concat(tree["root"], F.lit(":"), F.array_join(F.transform(tree["sections"], section), "/"))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes in a written fingerprint: its root and its pieces."""
    pieces = F.regexp_extract_all(F.substr(fingerprint, F.lit(ROOT_DIGITS + 2)), F.lit(f"[0-9a-f]{{{PIECE_DIGITS}}}"), F.lit(0))
    return F.array_distinct(F.concat(F.array(F.substring(fingerprint, 1, ROOT_DIGITS)), pieces))


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their written fingerprints, from 0 to 1: the
    share of hashes that both have. It is 1 for equal texts only, as others
    differ in the root."""
    both = lambda h: 2 * F.size(F.array_intersect(h["one"], h["other"])) / (F.size(h["one"]) + F.size(h["other"]))
    pair = F.array(F.struct(hashes(one).alias("one"), hashes(other).alias("other")))
    return F.when(one == other, F.lit(1.0)).otherwise(F.element_at(F.transform(pair, both), 1))


def edits(before: Column, after: Column) -> Column:
    """Where a text was edited, from its trees before and after: the parts of
    the new text that the old one lacks, as [(section, paragraph, pieces)], with
    numbers from 0. Branches with a hash that the old text has are not entered."""
    sections = F.transform(before["sections"], lambda s: s["hash"])
    paragraphs = F.flatten(F.transform(before["sections"], lambda s: s["paragraphs"]))
    paragraph_hashes = F.transform(paragraphs, lambda p: p["hash"])
    pieces = F.flatten(F.transform(paragraphs, lambda p: p["pieces"]))

    def numbered(parts: Column) -> Column:
        return F.transform(parts, lambda part, at: F.struct(at.alias("at"), part.alias("part")))

    def new_pieces(paragraph: Column) -> Column:
        return F.transform(F.filter(numbered(paragraph["pieces"]), lambda p: ~F.array_contains(pieces, p["part"])), lambda p: p["at"])

    def new_paragraphs(section: Column) -> Column:
        new = F.filter(numbered(section["part"]["paragraphs"]), lambda p: ~F.array_contains(paragraph_hashes, p["part"]["hash"]))
        return F.transform(
            new, lambda p: F.struct(section["at"].alias("section"), p["at"].alias("paragraph"), new_pieces(p["part"]).alias("pieces"))
        )

    new_sections = F.filter(numbered(after["sections"]), lambda s: ~F.array_contains(sections, s["part"]["hash"]))
    return F.when(before["root"] == after["root"], F.array().cast("array<struct<section:int,paragraph:int,pieces:array<int>>>")).otherwise(
        F.flatten(F.transform(new_sections, new_paragraphs))
    )


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the written fingerprint of the column ``text`` to every row.

    Null texts count as empty. Rows are judged one by one, so repeated rows and
    missing or repeated ids make no difference, and equal texts get equal
    fingerprints. All other columns stay; one called ``name`` is replaced.
    """
    return docs.withColumn(name, written(merkle_tree(text_or_empty(text))))


def corpus_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus: (doc_id, fingerprint)."""
    return with_fingerprint(read_corpus(spark, data_dir)).select("doc_id", "fingerprint")
