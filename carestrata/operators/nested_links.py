"""Extract a record's links: the string values of all "reference" keys, at any nesting depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carestrata import tasks
from carestrata.functions.documents import text
from carestrata.functions.sql import literal
from carestrata.operators.records import (
    with_resource_as_json,
    is_parsed,
    prefilter_by_text,
    with_parsed_json,
)
from carestrata.operators.relational import extend, explode_with_index, project

# Valid JSON always escapes quotes inside strings, so `"reference":` with an unescaped opening quote
# is an object key and never part of a string value.
_LINK_MEMBER = r'"reference"(?<!\\"reference")\s*:\s*"((?:[^"\\]++|\\.)*+)"'
_ESCAPED_LETTER = r"\\u00[67]"
_BACKSLASH = literal("\\")


def nested_links(
    entries: DataFrame, *keep_cols: str, containing: str | None = None
) -> DataFrame:
    """Return one row per link occurrence, with `keep_cols` and a `link` column.

    Invalid records produce no links. `containing` is a substring shared by all links of interest; when it is
    set, records that cannot contain such a link are skipped without being parsed.
    """
    if containing:
        entries = prefilter_by_text(entries, containing)
    links_df = project(
        _with_valid_text(entries),
        *keep_cols,
        links=_extract_escaped_links("_valid_text"),
    )
    return project(
        explode_with_index(links_df, "links", "_place", "link"),
        *keep_cols,
        link=_unescape_json("link"),
    )


def link_lists(entries: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per entry, with `keep_cols` and a `links` array of all its links."""
    return project(_with_valid_text(entries), *keep_cols, links=links_in("_valid_text"))


def links_in(json_text: str) -> str:
    """Build a SQL expression for the array of links in `json_text`, which must be valid JSON with unescaped keys."""
    return f"coalesce(transform({_extract_escaped_links(json_text)}, link -> {_unescape_json('link')}), array())"


def link_paths(entries: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per entry, with `keep_cols` and a `links` array of (path, link) structs.

    Uses an Arrow UDF because no built-in function traverses arbitrarily nested JSON while tracking the path.
    """
    link_paths_udf = arrow_udf(
        tasks.link_paths, "array<struct<path:string,link:string>>"
    )
    return with_resource_as_json(entries).select(
        *keep_cols, link_paths_udf("resource").alias("links")
    )


def _with_valid_text(entries: DataFrame) -> DataFrame:
    if is_parsed(entries):
        return extend(entries, _valid_text="to_json(resource)")
    # Re-serializing the document normalizes escaped keys. It is slow, but almost never needed.
    valid_text = (
        "CASE WHEN _document IS NULL THEN NULL"
        f" WHEN contains(resource, {_BACKSLASH}) AND resource RLIKE {literal(_ESCAPED_LETTER)} THEN to_json(_document)"
        " ELSE resource END"
    )
    return extend(
        with_parsed_json(entries, "resource", "_document"), _valid_text=valid_text
    )


def _extract_escaped_links(json_text: str) -> str:
    return f"regexp_extract_all({json_text}, {literal(_LINK_MEMBER)}, 1)"


def _unescape_json(json_string: str) -> str:
    decoded = text("", of=f"""try_parse_json(concat('"', {json_string}, '"'))""")
    return f"if(contains({json_string}, {_BACKSLASH}), {decoded}, {json_string})"
