"""SQL expressions for parsing WARC records (ISO 28500) that contain HTTP messages."""

from pyspark.sql import DataFrame

from wardline.functions.sql import literal, aliased_columns

_BLANK_LINE = r"'\r\n\r\n'"
# Captures a URL's scheme, host, port, path and query; userinfo and the fragment are excluded.
_URL_PATTERN = r"(?s)^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]+)(?::(\d*))?([^?#>]*)(?:\?([^#>]*))?"
# Query parameters that identify the traffic source and do not affect the content.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z_]*|gclid|fbclid|msclkid)(=|$)"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Percent-encoded letters, digits and `-._~`, which are equivalent to their decoded forms (RFC 3986, 2.3).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse the binary `record` column into `warc` fields, HTTP `status`, HTTP `headers` and `payload`.

    Fields and headers are ordered arrays of (`name`, `value`) structs, with folded lines unfolded.
    The payload is the raw bytes after the headers. It is null for incomplete records, whose
    Content-Length is missing, exceeds the available bytes, or ends within the headers.
    """
    offsets_df = records_df.selectExpr(
        "record", f"substring_index(string(record), {_BLANK_LINE}, 2) AS heads"
    ).selectExpr(
        "record",
        f"octet_length(substring_index(heads, {_BLANK_LINE}, 1)) + 4 AS block_start",
        "octet_length(heads) + 4 AS payload_start",
    )
    headers_df = offsets_df.select(
        "*",
        *aliased_columns(
            warc_text="make_valid_utf8(string(substr(record, 1, block_start)))",
            http_text="make_valid_utf8(string(substr(record, block_start + 1, payload_start - block_start)))",
        ),
    )
    content_length_pattern = literal(
        r"(?i)\r\nContent-Length:[ \t]*(\d{1,10})[ \t]*\r\n"
    )
    block_end = f"block_start + try_cast(regexp_extract(warc_text, {content_length_pattern}) AS bigint)"
    return headers_df.selectExpr("*", f"{block_end} AS block_end").select(
        *aliased_columns(
            warc=_parse_header_fields("warc_text"),
            status=rf"try_cast(regexp_extract(http_text, {literal(r'^HTTP/[0-9.]+ +([0-9]{3})')}) AS int)",
            headers=_parse_header_fields("http_text"),
            payload="""IF(block_end BETWEEN payload_start AND length(record),
                substr(record, payload_start + 1, block_end - payload_start), NULL)""",
        )
    )


def field(fields: str, name: str) -> str:
    """Return an expression for the value of the first field matching `name` (case-insensitive), or null if absent."""
    return f"get(filter({fields}, each -> lower(each.name) = {literal(name.lower())}), 0).value"


def canonicalize_url(url: str) -> str:
    """Return an expression for the canonical form of a URL, or null if the input is not an absolute URL.

    The scheme and host are lowercased. Userinfo, default ports, the fragment and tracking parameters
    are removed, the remaining parameters are sorted, and an empty path becomes `/`. Percent-encoding
    is normalized, and `.` and `..` path segments are resolved.
    """
    scheme, host, port, path, query = (
        f"regexp_extract({url}, {literal(_URL_PATTERN)}, {group_index})"
        for group_index in range(1, 6)
    )
    non_default_port = f"nullif(nullif({port}, ''), decode(lower({scheme}), 'http', '80', 'https', '443', ''))"
    query_params = f"split({_normalize_percent_encoding(query)}, '&')"
    filtered_params = f"filter({query_params}, pair -> pair <> '' AND pair NOT RLIKE {literal(_TRACKING_PARAMETER_PATTERN)})"
    return f"""concat(
        nullif(lower({scheme}), ''), '://', trim(TRAILING '.' FROM lower({host})), nvl(':' || {non_default_port}, ''),
        {_remove_dot_segments(_normalize_percent_encoding(path))}, nvl('?' || nullif(array_join(sort_array({filtered_params}), '&'), ''), ''))"""


def _normalize_percent_encoding(text: str) -> str:
    normalized_part = f"""CASE
        WHEN part RLIKE '{_UNRESERVED_ESCAPE_PATTERN}' THEN string(unhex(substr(part, 2, 2))) || substr(part, 4)
        WHEN part RLIKE '^{_PERCENT_ESCAPE_PATTERN}' THEN upper(left(part, 3)) || substr(part, 4)
        ELSE part END"""
    return f"array_join(transform(split({text}, '(?={_PERCENT_ESCAPE_PATTERN})'), part -> {normalized_part}), '')"


def _remove_dot_segments(path: str) -> str:
    segments = f"split(substr(regexp_replace({path}, '/[.][.]?$', '$0/'), 2), '/')"
    merge_expr = """CASE step WHEN '.' THEN above WHEN '..' THEN slice(above, 1, greatest(size(above) - 1, 0))
        ELSE above || array(step) END"""
    return f"'/' || array_join(aggregate({segments}, CAST(array() AS array<string>), (above, step) -> {merge_expr}), '/')"


def _parse_header_fields(header_text: str) -> str:
    unfolded = rf"regexp_replace({header_text}, '\r\n[ \t]+', ' ')"
    lines = rf"regexp_extract_all({unfolded}, '\n([^: \t\r\n]+:[^\r\n]*)')"
    value = r"btrim(substr(line, instr(line, ':') + 1), ' \t')"
    return f"transform({lines}, line -> named_struct('name', substring_index(line, ':', 1), 'value', {value}))"
