"""URL template mining from requested paths.

Every segment starts as a placeholder for its type, such as `{number}` or `{name}.html`. Paths are
grouped by template, and low-cardinality placeholders are replaced with their literal values. This
splits the group, and the smaller groups are refined until the templates converge. All segments are
classified in the same pass, so deep paths need no extra passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import is_success
from footfall.functions.urls import url_path
from footfall.operators.skew import join_lookup, salted_join
from footfall.storage.workspace import IntermediateTables

# Minimum successful requests under a top-level name to treat it as a separate section or page,
# regardless of total site traffic.
_SECTION_REQUEST_THRESHOLD = 5

_NAME_PLACEHOLDER = "{name}"
# The other placeholders, each with a regex matching the segment without its file extension.
_PLACEHOLDER_PATTERNS = {
    "{date}": r"\d{4}-\d\d-\d\d",
    "{key}": r"(?=\D*+\d)[\p{XDigit}-]{12,}+",
    "{number}": r"\d++",
}
_EXTENSION_PATTERN = r"\.[A-Za-z][A-Za-z0-9]{0,4}\z"
_YEAR_MONTH_PATTERN = r"/(?:19|20)\d\d/(?:0[1-9]|1[0-2])(?![^/])"


def url_template_mining(requests: DataFrame, min_names: int = 4) -> DataFrame:
    """Return each `template` with its distinct path count, request count and most requested path.

    Two adjacent numbers become `{year}/{month}` if they match that format in all of its paths.
    """
    dated_segments = F.zip_with(
        _split_path("template"),
        _split_path(F.regexp_replace("path", _YEAR_MONTH_PATTERN, "/{year}/{month}")),
        lambda original, dated: F.when(
            dated.isin("{year}", "{month}"), dated
        ).otherwise(original),
    )
    common_template = F.when(F.min("dated") == F.max("dated"), F.min("dated"))
    has_number_pair = F.col("template").contains("/{number}/{number}")
    return (
        assign_path_templates(requests, min_names)
        .withColumn("dated", F.when(has_number_pair, F.array_join(dated_segments, "/")))
        .groupBy(F.col("template").alias("plain"))
        .agg(
            common_template.alias("dated"),
            F.count("*").alias("paths"),
            *measures.sum_columns("requests"),
            measures.argmax("path", by="requests").alias("example_path"),
        )
        .selectExpr(
            "coalesce(dated, plain) AS template", "paths", "requests", "example_path"
        )
    )


def assign_path_templates(requests: DataFrame, min_names: int = 4) -> DataFrame:
    """Return every non-empty `path` with its `requests` count and its single matching `template`.

    A number, key or date segment needs two distinct values to be variable; a name needs `min_names`.
    """
    initial = (
        requests.groupBy(url_path().alias("path"))
        .agg(measures.requests(), F.count_if(is_success()).alias("successes"))
        .filter(F.col("path") != "")
        .withColumn(
            "template",
            F.array_join(F.transform(_split_path("path"), _segment_pattern), "/"),
        )
    )
    with IntermediateTables() as steps:
        paths, changed = _with_literal_sections(steps.store(initial, "shapes")), True
        while changed:
            paths, changed = steps.advance(
                _refine_templates(paths, min_names), "paths", F.some("changed")
            )
        return steps.keep(paths).drop("changed")


def _split_path(path: Column | str) -> Column:
    return F.split(path, "/")


def _segment_pattern(segment: Column) -> Column:
    stem = F.regexp_replace(segment, _EXTENSION_PATTERN, "")
    kind = F.when(stem == "", "")
    for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
        kind = kind.when(stem.rlike(rf"\A{pattern}\z"), placeholder)
    return F.concat(
        kind.otherwise(_NAME_PLACEHOLDER),
        F.regexp_extract(segment, _EXTENSION_PATTERN, 0),
    )


def _with_literal_sections(paths: DataFrame) -> DataFrame:
    """Keep top-level sections literal so routes like `/login` and `/cart` are not merged."""
    section = F.substring_index("path", "/", 2)
    sections = (
        paths.filter(F.col("template").startswith(f"/{_NAME_PLACEHOLDER}"))
        .groupBy(section.alias("section"))
        .agg(F.sum("successes").alias("served"))
        .filter(F.col("served") >= _SECTION_REQUEST_THRESHOLD)
    )
    section_template = F.concat(
        "section", F.regexp_replace("template", r"\A/[^/]*", "")
    )
    template = F.when(F.col("served").isNotNull(), section_template).otherwise(
        F.col("template")
    )
    joined = join_lookup(
        paths.withColumn("section", section), sections, ["section"], "left"
    )
    return joined.select("path", "requests", template.alias("template"))


def _refine_templates(paths: DataFrame, min_names: int) -> DataFrame:
    """Replace placeholders with literals where a segment is fixed or has the majority value."""

    def resolve_segment(value: Column, segment: Column) -> Column:
        return F.when(segment.is_fixed | (value == segment.majority), value).otherwise(
            segment.shown
        )

    template = F.array_join(
        F.zip_with(_split_path("path"), "places", resolve_segment), "/"
    )
    return (
        salted_join(paths, _classify_segments(paths, min_names), ["template"])
        .withColumns({"template": template, "before": F.col("template")})
        .selectExpr("path", "requests", "template", "template <> before AS changed")
    )


def _classify_segments(paths: DataFrame, min_names: int) -> DataFrame:
    """Return an array per template that classifies each segment as fixed or variable.

    A segment's `majority` is the name shared by more than half of the template's paths. It becomes a
    literal even if other names occur at the same position.
    """
    is_name = F.col("shown").startswith(_NAME_PLACEHOLDER)
    is_fixed = F.count("*") < F.when(is_name, min_names).otherwise(2)
    majority = F.when(
        is_name & (F.max("count") * 2 > F.sum("count")), F.max_by("value", "count")
    )
    return (
        paths.select(
            "template", F.posexplode(_split_path("path")).alias("place", "value")
        )
        .groupBy("template", "place", "value")
        .count()
        .groupBy(
            "template", "place", F.get(_split_path("template"), "place").alias("shown")
        )
        .agg(is_fixed.alias("is_fixed"), majority.alias("majority"))
        .groupBy("template")
        .agg(
            F.collect_list(F.struct("place", "shown", "is_fixed", "majority")).alias(
                "places"
            )
        )
        .withColumn("places", F.sort_array("places"))
    )
