"""Remove boilerplate lines that appear on many different sites.

Lines are flagged by distinct site count rather than total frequency, since a single site may repeat its own
content. The implementation uses only built-in DataFrame functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillpulse.llm.rows import (
    DOCUMENT_KEY_COLS,
    IsolatedFrame,
    bind_once,
    document_key,
    quoted_col,
    join_findings,
)
from skillpulse.runtime.scratch import Scratch, materialize

# Fall back to an exact count when an estimate is within this many standard errors of the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 12,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove every occurrence of each line that appears on at least `min_sites` distinct sites.

    Returns each row with its cleaned text, `n_lines` (before removal) and `n_removed`. Lines are split on line feeds
    and compared after trimming spaces, tabs and carriage returns. Blank lines are always kept. Each HyperLogLog
    sketch has `2 ** sketch_bits` registers; fewer registers only mean that more lines need an exact count.

    Null text stays null and has zero lines; an empty string has one. Text that is entirely boilerplate becomes
    empty. All null sites count as a single site. Duplicate rows and rows with a null id are each cleaned and
    returned. Other columns are preserved unless they share a name with an output column. Empty input returns no rows.
    """
    isolated = IsolatedFrame(
        docs,
        **document_key(id_col, text_col),
        text=quoted_col(text_col).cast("string"),
        site=F.xxhash64(quoted_col(site_col)),
    )
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(_hash_lines(isolated.rows))
        boilerplate = lines.join(
            find_boilerplate_lines(lines, min_sites, sketch_bits, scratch),
            "line_hash",
            "left_semi",
        )
        removals = materialize(
            boilerplate.groupBy(*DOCUMENT_KEY_COLS).agg(
                F.collect_set("number").alias("removed")
            )
        )

    text, removed = F.col("text"), F.col("removed")
    output_cols = {
        text_col: F.when(removed.isNull(), text).otherwise(
            _remove_lines(text, removed)
        ),
        "n_lines": F.coalesce(F.array_size(F.split(text, "\n")), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(removed), F.lit(0)).cast("long"),
    }
    return isolated.restore(join_findings(isolated.rows, removals), output_cols)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return `line_hash`, `sites` and `is_exact` for lines with at least `min_sites` distinct `site` values.

    Each task builds a HyperLogLog sketch of sites per line and the aggregation merges them, so even the most frequent
    line shuffles only one small row per task. Only lines whose estimate is near the threshold are counted exactly.
    """
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    n_sites = F.col("sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    candidates = scratch.keep(
        lines.groupBy("line_hash").agg(estimate).filter(n_sites >= min_sites - margin)
    )

    above_margin = n_sites > min_sites + margin
    borderline = (
        lines.select("line_hash", "site")
        .distinct()
        .join(candidates.filter(~above_margin), "line_hash", "left_semi")
    )
    exact_counts = (
        borderline.groupBy("line_hash")
        .agg(F.count("*").alias("sites"))
        .filter(n_sites >= min_sites)
    )
    approx_counts = candidates.filter(above_margin).withColumn("is_exact", F.lit(False))
    return scratch.keep(
        approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))
    )


def _hash_lines(df: DataFrame) -> DataFrame:
    lines = df.select(
        *DOCUMENT_KEY_COLS,
        "site",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    trimmed = F.btrim("line", F.lit(" \t\r"))
    non_blank = lines.filter(F.col("line").rlike(r"[^ \t\r]"))
    return non_blank.select(
        *DOCUMENT_KEY_COLS, "site", "number", F.unhex(F.md5(trimmed)).alias("line_hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_idx, lambda i: lines[i]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining_lines)
