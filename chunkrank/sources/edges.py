"""Edge sources: edge-list text lines and crawled link records.

Edge-list text follows ``src dst [weight]``: blank lines (only spaces, tabs or
carriage returns) are skipped, tokens are separated by runs of those
characters, the first two tokens must be signed ASCII decimal integers that fit
in 64 bits, and anything after them (the weight) is ignored.  Everything is a
JVM-side column expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Separators between tokens of an edge-list line: space, tab and carriage return.
_BLANK_LINE = r"^[ \t\r]*\z"
_LEADING_SEPARATORS = r"^[ \t\r]+"
_SEPARATOR_RUN = r"[ \t\r]+"
# An optionally signed run of ASCII decimal digits, nothing else.
_INTEGER_TOKEN = r"^[+-]?[0-9]+\z"


def _tokens(line: Column) -> Column:
    return F.split(F.regexp_replace(line, _LEADING_SEPARATORS, ""), _SEPARATOR_RUN)


def with_parsed_edge(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``is_blank``, ``src`` and ``dst`` (null unless the line is a valid edge)."""
    toks = _tokens(F.col(line_col))
    t0 = F.get(toks, 0)
    t1 = F.get(toks, 1)
    src = F.when(t0.rlike(_INTEGER_TOKEN), t0.try_cast("bigint"))
    dst = F.when(t1.rlike(_INTEGER_TOKEN), t1.try_cast("bigint"))
    return lines.withColumns({
        "is_blank": F.col(line_col).rlike(_BLANK_LINE),
        "src": src,
        "dst": dst,
    })


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Valid edge-list lines as ``(file_name, line_no, src, dst)``; one row per valid line."""
    parsed = with_parsed_edge(lines)
    return (parsed.where(~F.col("is_blank") & F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select("file_name", "line_no", "src", "dst"))


def invalid_edge_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that cannot be read as two 64-bit ids, unchanged, for quarantine."""
    parsed = with_parsed_edge(lines)
    return (parsed.where(~F.col("is_blank") & (F.col("src").isNull() | F.col("dst").isNull()))
            .select("file_name", "line_no", "line"))


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all text files below a folder: ``(file_name, line_no, line)``, with ``line_no`` null.

    Spark splits large files, so many tasks read one dump.  Only reports of bad
    lines need numbers; :func:`invalid_file_lines` finds them.
    """
    return (spark.read.option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
                    F.col("value").alias("line")))


def invalid_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of the unreadable lines in all text files below a folder, numbered from 1 in each file.

    Spark reads a large file in several stretches.  Each stretch counts its own
    lines, and the counts of those before it give its first line's number.
    """
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("stretch"),
                     F.col("value").alias("line"), F.monotonically_increasing_id().alias("place")))
    counts = lines.groupBy("file_name", "stretch").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("file_name", "stretch", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    parsed = with_parsed_edge(lines).where(~F.col("is_blank") & (F.col("src").isNull() | F.col("dst").isNull()))
    return parsed.join(counts, ["file_name", "stretch"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read edge-list text files into ``(file_name, line, src, dst)`` rows, with null ids for invalid lines."""
    return with_parsed_edge(read_edge_lines(spark, path)).where(~F.col("is_blank")).select("file_name", "line", "src", "dst")


def link_records(web_links: DataFrame) -> DataFrame:
    """Link records with both ends known, one per distinct ``link_id``: ``(link_id, src, dst)``.

    Redelivered records repeat the whole row, so any copy may stand for the record.
    """
    return (web_links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select("link_id", "src", "dst")
            .dropDuplicates(["link_id"]))


def link_pairs(web_links: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of link records with their multiplicity.

    Distinct ``(src, dst, link_id)`` rows remove redeliveries; counting them
    per pair collapses parallel links with map-side partial counts, so a pair
    with very many parallel links does not meet in one task.
    """
    records = web_links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return (records.select("src", "dst", "link_id").distinct()
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity")))


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Collapse an edge multiset ``(src, dst)`` into pairs with multiplicity.

    A row with a missing end is not an edge and is dropped.
    """
    return (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("multiplicity")))


_ANCHOR_TAG = r"(?i)<a[ \t\r\n]([^>]*+)>"
_HREF = r"(?i)href=\"([^\"]*)\""


def html_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)`` of every link in ``pages(url, html)``, as URLs without their fragment.

    Links to a path get the page's site before them; those to other schemes, to
    places within the page and relative ones are left out.  Null pages have no links.
    """
    tags = pages.select("url", F.explode(F.regexp_extract_all("html", F.lit(_ANCHOR_TAG), F.lit(1))).alias("tag"))
    targets = tags.where(F.col("tag").rlike(_HREF)).select("url", F.regexp_extract("tag", _HREF, 1).alias("target"))
    site = F.regexp_extract("url", "^([^/?#]*://[^/?#]*)", 1)
    whole = (F.when(F.col("target").startswith("/") & ~F.col("target").startswith("//"), F.concat(site, "target"))
             .when(F.col("target").startswith("http://") | F.col("target").startswith("https://"), F.col("target")))
    return (targets.select(F.substring_index("url", "#", 1).alias("src"), F.substring_index(whole, "#", 1).alias("dst"))
            .where("dst is not null"))
