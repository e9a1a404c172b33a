"""Remove boilerplate lines that repeat across many pages of a site.

Only line hashes are counted, with partial aggregation before the shuffle. Results are joined back
to the pages on a hash of site and text, so even a site with a third of all pages causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import MAX_BROADCAST_VALUES, join_lookup, workspace
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 4

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def drop_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove per-site boilerplate from each ``text``, and add n_lines and dropped_lines.

    A line is boilerplate if it appears on more than ``ratio`` of the site's pages and on at least
    ``min_pages`` pages, which protects small sites. ``dropped_lines`` holds the zero-based indices
    of the removed lines. For web pages, pass the URL host as ``site``.

    Lines are split on \\n and compared after trimming whitespace. Blank lines are kept, and a line
    counts once per page. Rows with the same site and text count as one page, so duplicates don't
    turn each other into boilerplate. A null site is treated as a site of its own.

    Every row is returned, even if all its text is removed. Null text stays null and, like empty
    text, has zero lines. Texts may be of any length. Other columns pass through unless they share
    a name with an output column, and empty input returns an empty DataFrame.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    site_key = F.to_json(F.array(site))
    page_key = F.unhex(F.md5(F.concat(site_key, text)))
    lines = F.split(text, "\n")

    with workspace(docs.sparkSession) as persist:
        line_hashes = F.transform(lines, _line_hash).alias("lines")
        pages = docs.select(page_key.alias("key"), site_key.alias("site"), line_hashes)
        boilerplate = persist(
            _find_boilerplate_lines(
                materialize(pages.dropDuplicates(["key"])), ratio, min_pages
            )
        )
    can_broadcast = (
        boilerplate.agg(F.sum(F.size("numbers"))).first()[0] or 0
    ) <= MAX_BROADCAST_VALUES

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        drop_indices = F.coalesce(lookup_row["numbers"], F.array())
        return {
            "text": F.when(lookup_row.isNull(), F.col("text")).otherwise(
                _remove_lines(lines, drop_indices)
            ),
            "n_lines": F.when(text == "", 0).otherwise(F.size(lines)),
            "dropped_lines": drop_indices,
        }

    return join_lookup(
        docs,
        page_key,
        F.broadcast(boilerplate) if can_broadcast else boilerplate,
        build_output_columns,
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_boilerplate_lines(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted indices of the boilerplate lines for each page that has any."""
    site_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    page_lines = pages.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).dropna()
    line_counts = page_lines.groupBy("site", "line").agg(
        F.count("*").alias("line_pages")
    )
    frequent_lines = skew_join(
        line_counts.filter(F.col("line_pages") >= min_pages), site_counts, "site"
    )
    boilerplate = frequent_lines.filter(
        F.col("line_pages") / F.col("site_pages") > ratio
    )
    indexed_lines = pages.select(
        "key", "site", F.posexplode("lines").alias("number", "line")
    )
    matches = skew_join(indexed_lines, boilerplate, ["site", "line"], "left_semi")
    return matches.groupBy("key").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )


def _remove_lines(lines: Column, drop_indices: Column) -> Column:
    """Remove the lines at ``drop_indices`` (sorted ascending) and join the rest, in linear time."""
    prev_indices = F.slice(F.array_prepend(drop_indices, -1), 1, F.size(drop_indices))
    mask_segments = F.zip_with(
        drop_indices,
        prev_indices,
        lambda index, prev_index: F.array_append(
            F.array_repeat(F.lit(False), index - prev_index - 1), True
        ),
    )
    retained_lines = F.zip_with(
        lines,
        F.flatten(mask_segments),
        lambda line, is_dropped: F.when(~is_dropped.eqNullSafe(True), line),
    )
    return F.array_join(retained_lines, "\n")
