"""Detect the license of each file in a set of repositories, from its header or the nearest license file.

File contents are scanned once and never shuffled. Inheritance is resolved on distinct directories,
by joining each directory's ancestors to the directories that contain a license file.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from wardline.functions.sql import literal, aliased_columns
from wardline.llm.blocks import sanitize_utf8, with_computed_columns
from wardline.llm.license_matching import TemplateMatcher
from wardline.llm.license_templates import TEMPLATES
from wardline.operators.lookup import lookup
from wardline.operators.scratch import written

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_NAME = (
    r"(?i)^((un)?licen[cs]e|copying)([-_.](?-i)[A-Z][-A-Z0-9.]*)?(\.(txt|md|rst))?\z"
)


def match_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Match passages of the full `text` against license templates, adding or replacing `license` and `similarity`.

    Both are null if no passage reaches a cosine similarity of `min_similarity` with a template,
    including for null and empty texts. Ties go to the license that sorts first. All rows and other
    columns are preserved.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(TemplateMatcher(templates))
    schema = "license string, similarity double"
    return with_computed_columns(
        docs,
        sanitize_utf8("text"),
        lambda texts: matcher.value.match(texts, min_similarity),
        schema,
    )


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Resolve the license of each file from its `repository`, `path` and `text`.

    Drops `text` and adds or replaces `license`, `similarity`, `origin` and `license_path` (the file
    that declares the license). `origin` is `header`, `license_file` or `inherited`; all four columns
    are null if no license applies.

    A license file that matches no template is reported as `NOASSERTION`, which is inherited and
    overrides licenses in parent directories. If a directory has several license files, the best
    match is used, with ties broken by smallest path. Null is treated as a separate repository, and
    a file with a null path inherits nothing. Duplicate rows are preserved, and empty input returns
    an empty DataFrame.
    """
    passthrough = files.drop("text", "license", "similarity", "origin", "license_path")
    with_directory = files.select(
        struct(passthrough["*"]).alias("row"),
        "text",
        expr("filter(split(path, '/'), step -> step NOT IN ('', '.')) AS steps"),
    ).selectExpr(
        "row",
        "text",
        "struct(row.repository, slice(steps, 1, greatest(size(steps) - 1, 0)) AS steps) AS directory",
        f"coalesce(try_element_at(steps, -1) RLIKE {literal(_LICENSE_FILE_NAME)}, false) AS is_license_file",
    )
    own_license_expr = f"struct(nvl(license, '{UNRECOGNISED}') AS license, similarity, row.path AS license_path)"
    scanned = written(
        match_licenses(with_directory, templates, min_similarity).selectExpr(
            "row",
            "directory",
            "is_license_file",
            f"IF(is_license_file OR license IS NOT NULL, {own_license_expr}, NULL) AS own",
        )
    )
    origin_expr = """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
        WHEN inherited IS NOT NULL THEN 'inherited' END"""
    with_inherited = lookup(
        scanned, _resolve_directory_licenses(scanned), ["directory"]
    )
    resolved = with_inherited.select(
        "row", *aliased_columns(found="nvl(own, inherited)", origin=origin_expr)
    )
    return resolved.select("row.*", "found.*", "origin")


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Return the license each `directory` inherits from the nearest license file in it or an ancestor, if any."""
    declared_licenses = (
        scanned.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            *aliased_columns(
                stated="min_by(own, struct(-nvl(own.similarity, 0), own.license_path, own.license))"
            )
        )
    )
    ancestors = (
        written(
            scanned.filter("own IS NULL AND directory.steps IS NOT NULL")
            .select("directory")
            .distinct()
        )
        .selectExpr("directory", "explode(sequence(0, size(directory.steps))) AS depth")
        .withColumn(
            "ancestor",
            expr(
                "struct(directory.repository, slice(directory.steps, 1, depth) AS steps)"
            ),
        )
    )
    ancestor_licenses = lookup(ancestors, declared_licenses, ["ancestor"], "inner")
    return ancestor_licenses.groupBy("directory").agg(
        *aliased_columns(inherited="max_by(stated, depth)")
    )
