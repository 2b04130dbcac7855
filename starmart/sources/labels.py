"""Parse the code-list text into (domain, code, label, ordinal) rows.

The code lists arrive as the lines of a format script.  A list starts at a
`value NAME` line (domain NAME, lower-cased, without `$`) or at the comment line
that introduces the I94VISA purpose list; it ends at a line that is just `;`,
at any line closing a comment (`*/`), or at the next list start.  Entry lines
inside a list hold `code = 'label'`.

Each line is assigned to its list with a bucketed range join against the list
intervals, so lines are never funnelled through one task; only the handful of
list-boundary lines are ordered together to find where each list ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import strip

# Lines per bucket of the range join between lines and list intervals.
_BUCKET = 256
_VALUE_HEADER = r"(?i)^\s*value\s+\$?([A-Za-z0-9_]+)"


def parse_code_labels(lines: DataFrame) -> DataFrame:
    """One row per code entry: domain, code, label (lower-case, quotes removed), ordinal."""
    text = F.col("text")
    header = F.regexp_extract(text, _VALUE_HEADER, 1)
    visa_start = text.rlike(r"(?i)i94visa") & text.contains("/*")
    start_domain = (F.when(header != "", F.lower(header))
                    .when(visa_start, F.lit("i94visa")))
    is_end = (strip(text) == ";") | text.contains("*/")

    marked = lines.select(
        F.col("line_no").cast("long").alias("line_no"),
        text,
        start_domain.alias("start_domain"),
        is_end.alias("is_end"),
    )

    # List boundaries are a few lines per list; order them to pair each start
    # with the boundary that follows it.
    boundaries = (
        marked.where(F.col("start_domain").isNotNull() | F.col("is_end"))
        .select("line_no", "start_domain")
        # The line after the last one closes a list left open at the end.
        .unionByName(marked.agg((F.max("line_no") + 1).alias("line_no"))
                     .select("line_no", F.lit(None).cast("string").alias("start_domain")))
    )
    following = F.lead("line_no").over(Window.orderBy("line_no"))
    intervals = (
        boundaries.select("line_no", "start_domain", following.alias("end_line"))
        .where(F.col("start_domain").isNotNull())
        .select(F.col("start_domain").alias("domain"),
                F.col("line_no").alias("start_line"), "end_line")
    )
    # Bucketed range join: an interval is listed under each bucket it covers.
    interval_buckets = intervals.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("start_line") / _BUCKET),
                             F.floor((F.col("end_line") - 1) / _BUCKET))).alias("bucket"),
    )
    entries = marked.where(
        F.col("text").contains("=")
        & ~strip(F.col("text")).startswith("/*")
        & F.col("start_domain").isNull()
        & ~F.col("is_end")
    ).withColumn("bucket", F.floor(F.col("line_no") / _BUCKET))

    inside = entries.alias("l").join(
        interval_buckets.alias("i"),
        (F.col("l.bucket") == F.col("i.bucket"))
        & (F.col("l.line_no") > F.col("i.start_line"))
        & (F.col("l.line_no") < F.col("i.end_line")),
        "inner",
    )
    body = F.lower(F.regexp_replace(F.col("l.text"), "'", ""))
    return inside.select(
        F.col("i.domain").alias("domain"),
        strip(F.regexp_extract(body, r"(?s)^([^=]*)=", 1)).alias("code"),
        strip(F.regexp_extract(body, r"(?s)^[^=]*=(.*)$", 1)).alias("label"),
        F.col("l.line_no").alias("ordinal"),
    )


# DuckDB SQL (common table expressions over a `label_lines` view) stating the
# same parse: code_labels(domain, code, label, ordinal), code_list (first
# listing per code) and country_aliases(alias, country_code).  Used to test
# the parser and the lookups against an independent engine.
CODE_LABELS_SQL = r"""
marked AS (
  SELECT line_no, text,
    CASE WHEN regexp_matches(text, '(?i)^\s*value\s+\$?[A-Za-z0-9_]+')
           THEN lower(regexp_extract(text, '(?i)^\s*value\s+\$?([A-Za-z0-9_]+)', 1))
         WHEN regexp_matches(text, '(?i)i94visa') AND contains(text, '/*') THEN 'i94visa'
    END AS start_domain,
    (regexp_replace(text, '^\s+|\s+$', '', 'g') = ';' OR contains(text, '*/')) AS is_end
  FROM label_lines),
list_bounds AS (
  SELECT start_domain AS domain, line_no AS start_line,
         lead(line_no) OVER (ORDER BY line_no) AS end_line
  FROM (SELECT line_no, start_domain FROM marked WHERE start_domain IS NOT NULL OR is_end
        UNION ALL SELECT max(line_no) + 1, NULL FROM marked)),
code_labels AS (
  SELECT b.domain,
    regexp_replace(regexp_extract(lower(replace(m.text, '''', '')), '^([^=]*)=', 1),
                   '^\s+|\s+$', '', 'g') AS code,
    regexp_replace(regexp_extract(lower(replace(m.text, '''', '')), '^[^=]*=(.*)$', 1),
                   '^\s+|\s+$', '', 'g') AS label,
    m.line_no AS ordinal
  FROM marked m JOIN list_bounds b ON m.line_no > b.start_line AND m.line_no < b.end_line
  WHERE b.domain IS NOT NULL AND contains(m.text, '=') AND m.start_domain IS NULL
    AND NOT m.is_end AND NOT starts_with(regexp_replace(m.text, '^\s+|\s+$', '', 'g'), '/*')),
code_list AS (
  SELECT domain, code, arg_min(label, ordinal) AS label FROM code_labels GROUP BY domain, code),
country_aliases AS (
  SELECT alias, arg_min(code, ordinal) AS country_code FROM (
    SELECT code, ordinal,
           regexp_replace(unnest(string_split(label, ',')), '^\s+|\s+$', '', 'g') AS alias
    FROM code_labels WHERE domain = 'i94cntyl')
  WHERE alias <> '' GROUP BY alias)
"""

PARSE_CODE_LABELS_SQL = ("WITH " + CODE_LABELS_SQL
                         + " SELECT domain, code, label, ordinal FROM code_labels")
