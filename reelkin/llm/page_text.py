"""Extract the main text of web pages by diffing each page against the pages with the nearest URLs.

Pages with nearby paths on the same host share a template. Each page's lines are therefore aligned with those of its
comparison pages (partners) by longest common subsequence, and the shared lines are removed as boilerplate.

Ads and comments vary between pages, so they never appear as shared lines. They are removed along with the shared
label at the start of their container, or because the markup identifies them. Content identified by markup, and
link-only lines outside an article, are dropped during parsing.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkin.llm.corpus import (
    PAGES_SCHEMA,
    make_arrow_udf,
    shuffles_released,
    sanitize_text,
)
from reelkin.llm.kernels import html_lines
from reelkin.llm.ranges import range_partition_with_overlap
from reelkin.operators.skew import lookup_join
from reelkin.sources.schemas import conform_to_schema
from reelkin.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_stats,
)

N_PARTNERS = 4
_HOST_AND_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*?)(?::\d*)?(?=[/?#]|$)([^#]*)"


def extract_text(pages: DataFrame, n_partners: int = N_PARTNERS) -> DataFrame:
    """Return each row's ``page_id, url``, main ``text``, ``n_chars``, ``n_shared_lines`` and ``partner_ids``.

    The text has one line per block, with character references decoded, whitespace collapsed and a blank line between
    blocks.

    Identical pages on a host are deduplicated to their first path and get the same text. A consecutive run of
    near-duplicates of any length forms one story, represented by its first page. Pages without lines do not form
    stories. Partners are chosen from the neighbouring stories in the host's path order, by longest common path and
    then by proximity; equal paths are ordered by id. Near-duplicates of the page's own story are skipped, and if no
    candidates remain, the page falls back to neighbours with a different headline. A line is removed if a majority
    of partners share it. Inside a marked-up article it must be shared by all partners, and by at least two, because
    articles can quote each other.

    Null or empty HTML yields an empty text, and HTML is parsed in full even if it is very long or malformed. A page
    has no partners if it has no host, has no lines, or is the only page on its host. Null ids pass through. Empty
    input gives empty output, and extra columns are ignored. Hosts of any size are distributed across all tasks.
    Partners are selected using line hashes, and the HTML is parsed a second time to avoid materializing the text.
    """
    if n_partners < 1:
        raise ValueError(f"n_partners must be positive, not {n_partners}")
    parsed_df = _parse_pages(pages)
    with shuffles_released(pages.sparkSession):
        template_lines = _detect_template_lines(
            _add_duplicate_runs(_deduplicate_versions(parsed_df)), n_partners
        )
    joined_df = lookup_join(
        parsed_df.select("page_id", "url", "content.lines", "version"),
        template_lines,
        ["version"],
        "left",
    )

    content_lines = F.filter(
        "lines", lambda _, i: ~F.get("is_shared", i).eqNullSafe(True)
    )
    return joined_df.withColumn("kept", content_lines).select(
        "page_id",
        "url",
        F.array_join("kept", "\n\n").alias("text"),
        F.length(F.array_join("kept", "\n\n")).cast("long").alias("n_chars"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_shared_lines"),
        F.coalesce("partner_ids", F.array().cast("array<long>")).alias("partner_ids"),
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id, url, host, path, content`` and ``version``, a hash of the host and content."""
    parse_udf = make_arrow_udf(
        html_lines.read_pages,
        "lines array<string>, boxes array<int>, is_article boolean, headline string",
    )
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = conform_to_schema(pages, PAGES_SCHEMA, "the pages").select(
        "page_id",
        "url",
        F.lower(host).alias("host"),
        path.alias("path"),
        parse_udf(sanitize_text("html")).alias("content"),
    )
    return parsed_df.withColumn(
        "version", F.unhex(F.md5(F.to_json(F.struct("host", "content"))))
    )


def _deduplicate_versions(parsed_df: DataFrame) -> DataFrame:
    """Return the first page's ``order, host, outline, boxes`` for each ``version`` that has a host and lines."""
    outline = F.struct(
        "page_id",
        "path",
        F.transform("content.lines", lambda line: F.xxhash64(line)).alias("lines"),
        "content.is_article",
        F.when(F.col("content.headline") != "", F.xxhash64("content.headline")).alias(
            "headline"
        ),
    )
    sort_key = F.concat_ws(
        " ",
        "host",
        "path",
        F.lpad(F.col("page_id").cast("string"), 20, "0"),
        F.hex("version"),
    )
    page = F.struct(
        sort_key.alias("order"), "host", outline.alias("outline"), "content.boxes"
    )
    first_pages_df = (
        parsed_df.filter(F.col("host") != "")
        .groupBy("version")
        .agg(F.min(page).alias("first"))
    )
    return materialize(
        first_pages_df.select("version", "first.*").filter(F.size("outline.lines") > 0)
    )


def _add_duplicate_runs(versions_df: DataFrame) -> DataFrame:
    """Add the starting ``order`` of each version's near-duplicate run (``story``) and headline run (``headline``)."""
    path_window = Window.partitionBy("range", "host").orderBy("side", "order")
    partitioned_df = range_partition_with_overlap(versions_df, "order", 1).withColumn(
        "before", F.lag("outline").over(path_window)
    )
    continues_run = {
        "story": make_arrow_udf(html_lines.are_copies, "boolean")(
            "outline", F.coalesce("before", "outline")
        ),
        "headline": (F.col("outline.headline") == F.col("before.headline")).eqNullSafe(
            True
        ),
    }
    run_starts = {
        run_col: F.when(F.col("before").isNull() | ~is_same_run, F.col("order"))
        for run_col, is_same_run in continues_run.items()
    }
    filled_df = (
        partitioned_df.filter("side = 0")
        .withColumns(run_starts)
        .withColumns(
            {run_col: F.max(run_col).over(path_window) for run_col in run_starts}
        )
    )
    runs_df = materialize(filled_df.drop("side", "before"))

    # Forward-fill across range partitions: a run with no start in its range continues the last run of an earlier one.
    last_starts = {
        row["range"]: row
        for row in runs_df.groupBy("range")
        .agg(*(F.max(c).alias(c) for c in run_starts))
        .collect()
    }
    for run_col in run_starts:
        range_starts = (
            last_starts[i][run_col] if i in last_starts else None
            for i in range(max(last_starts, default=0))
        )
        fill_values = list(
            accumulate(range_starts, lambda acc, x: x or acc, initial="")
        )
        runs_df = runs_df.withColumn(
            run_col, F.coalesce(run_col, F.get(F.lit(fill_values), F.col("range")))
        )
    return runs_df.drop("range")


def _detect_template_lines(runs_df: DataFrame, n_partners: int) -> MaterializedTable:
    """Return the per-line ``is_shared`` flags and the ``partner_ids`` for each ``version``."""
    compare_udf = make_arrow_udf(
        partial(html_lines.compare_pages, n_partners=n_partners),
        "is_shared array<boolean>, partner_ids array<long>",
    )

    def compare_to_neighbours(df: DataFrame) -> DataFrame:
        needs_fallback = (F.size("neighbours") > 0) & (
            F.size("verdict.partner_ids") == 0
        )
        compared_df = df.withColumn(
            "verdict", compare_udf("outline", "boxes", "neighbours")
        )
        return compared_df.select(
            "version", "verdict.*", needs_fallback.alias("is_hemmed_in")
        )

    def compare_run_members(
        run_heads_df: DataFrame, members_df: DataFrame, run_col: str
    ) -> DataFrame:
        lookup_df = run_heads_df.select(run_col, "neighbours").join(
            materialize_with_stats(members_df.select(run_col).distinct()).for_join,
            run_col,
            "semi",
        )
        salted_df = members_df.withColumn("salt", F.xxhash64("version"))
        return compare_to_neighbours(lookup_join(salted_df, lookup_df, [run_col]))

    stories_df = _add_neighbours(runs_df, "story", n_partners)
    duplicates_df = runs_df.filter(F.col("order") != F.col("story"))
    results = materialize_with_stats(
        compare_to_neighbours(stories_df).union(
            compare_run_members(stories_df, duplicates_df, "story")
        ),
        n_open=F.count_if("is_hemmed_in"),
    )
    if not results.totals["n_open"]:
        return results
    unmatched_df = runs_df.join(results.rows.filter("is_hemmed_in"), "version", "semi")
    fallback_df = compare_run_members(
        _add_neighbours(runs_df, "headline", n_partners), unmatched_df, "headline"
    )
    return materialize_with_stats(
        results.rows.filter("not is_hemmed_in").union(fallback_df)
    )


def _add_neighbours(runs_df: DataFrame, run_col: str, n_per_side: int) -> DataFrame:
    """Return the first version of each run, with the outlines of the host's nearest other runs as ``neighbours``."""
    partitioned_df = range_partition_with_overlap(
        runs_df.filter(F.col("order") == F.col(run_col)), "order", n_per_side
    )
    path_window = Window.partitionBy("range", "host").orderBy("side", "order")
    neighbour_cols = [
        shift_fn("outline", n).over(path_window)
        for n in range(1, n_per_side + 1)
        for shift_fn in (F.lag, F.lead)
    ]
    neighbours_df = partitioned_df.withColumn(
        "neighbours", F.array(*neighbour_cols)
    ).filter("side = 0")
    return neighbours_df.withColumn(
        "neighbours", F.filter("neighbours", lambda neighbour: neighbour.isNotNull())
    )
