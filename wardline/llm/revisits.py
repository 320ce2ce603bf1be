"""Resolve a crawl's not-modified revisits to full responses.

A crawler that receives "304 Not Modified" stores no body. The body is that of the latest
earlier full response for the same URL, provided that the validators match (RFC 9111, 4.3.4).

The as-of join forward-fills responses in time order per URL, which avoids a self-join, and a
heavily skewed URL is split into slices. It shuffles headers only. Payloads are shuffled
once, at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardline.functions.sql import literal, aliased_columns, is_in
from wardline.llm.warc import canonicalize_url, field, parse_records
from wardline.operators.lookup import salted_join
from wardline.operators.ordered import add_previous_non_null
from wardline.operators.scratch import written

# Headers that a 304 may not update (RFC 9111, 3.1 and 3.2): hop-by-hop headers, then those
# that describe the stored payload.
_NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-connection",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "content-digest",
)
_RECORD_ID = field("warc", "WARC-Record-ID")
_PAYLOAD_KEY = "named_struct('hash', xxhash64(payload), 'check', crc32(payload), 'bytes', length(payload))"
_IS_FULL_RESPONSE = "status = 200 AND payload IS NOT NULL"
_NOT_MODIFIED_PROFILE = literal(r"/revisit/server-not-modified>?$")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit among the WARC records in the binary column `record`.

    These are `revisit` records with the server-not-modified profile and `response` records with status
    304. A full response has status 200 and is neither marked as truncated nor incomplete. It must
    be strictly earlier than the revisit; timestamp ties are broken by the greatest record id.

    Returns `record_id`, `target_uri`, `url` (canonical), `captured_at`, the `response_id` and
    `response_at` of that response, and an `outcome`. Only `resolved` rows have the merged `headers`
    and the `payload`. The other outcomes are `undated_or_unaddressed`, `no_earlier_response`,
    `validator_mismatch`, and `unverifiable` (only one side has validators, or their types differ).

    Null records, malformed records, other record types and other columns are ignored. Records are
    deduplicated, payloads may be empty or of any length, and empty input yields empty output.
    """
    parsed = parse_records(records)
    captures = written(_select_captures(parsed).distinct())
    response_expr = (
        "IF(is_response, struct(record_id, captured_at, headers, payload_key), NULL)"
    )
    order_by = [
        "captured_at",
        "is_response",
        "record_id",
        "payload_key",
        "headers",
        "target_uri",
    ]
    revisits = add_previous_non_null(
        captures, ["url"], order_by, response_expr, "stored"
    ).filter("NOT is_response")
    classified = written(
        revisits.withColumn("outcome", expr(_outcome_expr())).select(
            "record_id",
            "target_uri",
            "url",
            "captured_at",
            *aliased_columns(
                response_id="stored.record_id", response_at="stored.captured_at"
            ),
            "outcome",
            *aliased_columns(
                headers=f"IF(outcome = 'resolved', {_merged_headers_expr()}, NULL)",
                payload_key="stored.payload_key",
            ),
        )
    )
    payloads = parsed.filter(_IS_FULL_RESPONSE).select(
        *aliased_columns(payload_key=_PAYLOAD_KEY), "payload"
    )
    resolved = salted_join(
        classified.filter("outcome = 'resolved'"), payloads, ["payload_key"]
    )
    return resolved.unionByName(
        classified.filter("outcome <> 'resolved'"), allowMissingColumns=True
    ).drop("payload_key")


def _select_captures(parsed: DataFrame) -> DataFrame:
    """Select all revisits, plus full responses that have a timestamp and URL, without their payloads."""
    warc_type = f"lower({field('warc', 'WARC-Type')})"
    metadata = parsed.select(
        *aliased_columns(
            record_id=_RECORD_ID,
            target_uri=field("warc", "WARC-Target-URI"),
            captured_at=f"try_cast({field('warc', 'WARC-Date')} AS timestamp)",
            is_response=f"({warc_type} = 'response' AND {_IS_FULL_RESPONSE} AND {field('warc', 'WARC-Truncated')} IS NULL) IS TRUE",
            is_revisit=f"""{warc_type} = 'response' AND status = 304
                OR {warc_type} = 'revisit' AND {field("warc", "WARC-Profile")} RLIKE {_NOT_MODIFIED_PROFILE}""",
            payload_key=_PAYLOAD_KEY,
        ),
        "headers",
    )
    # The generator blocks predicate pushdown, which would re-parse the record for each filter condition.
    with_url = metadata.selectExpr(
        f"inline(array(struct(*, {canonicalize_url('target_uri')} AS url)))"
    )
    captures = with_url.filter(
        "is_revisit OR is_response AND url IS NOT NULL AND captured_at IS NOT NULL"
    )
    return captures.drop("is_revisit")


def _outcome_expr() -> str:
    etag, stored_etag = (
        field(headers, "ETag") for headers in ("headers", "stored.headers")
    )
    last_modified, stored_last_modified = (
        field(headers, "Last-Modified") for headers in ("headers", "stored.headers")
    )
    return f"""CASE
        WHEN url IS NULL OR captured_at IS NULL THEN 'undated_or_unaddressed'
        WHEN stored IS NULL THEN 'no_earlier_response'
        WHEN coalesce({etag}, {stored_etag}, {last_modified}, {stored_last_modified}) IS NULL THEN 'resolved'
        ELSE decode(
            coalesce({etag} IN ({stored_etag}, 'W/' || {stored_etag}), {last_modified} = {stored_last_modified}),
            true, 'resolved', false, 'validator_mismatch', 'unverifiable')
    END"""


def _merged_headers_expr() -> str:
    """Build SQL for the stored headers the revisit does not override, followed by its updatable headers."""
    connection = "array_join(filter(headers, each -> lower(each.name) = 'connection').value, ',')"
    is_updatable = f"""NOT {is_in("lower(new.name)", _NON_UPDATABLE_HEADERS)}
        AND NOT array_contains(split(lower({connection}), '[ \\t]*,[ \\t]*'), lower(new.name))"""
    retained_headers = "filter(stored.headers, old -> NOT exists(updates, new -> lower(new.name) = lower(old.name)))"
    return f"transform(array(filter(headers, new -> {is_updatable})), updates -> {retained_headers} || updates)[0]"
