"""Column expressions for parsing WARC records of HTTP responses, reading headers and canonicalising URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from homestand.frames import with_column_once
from homestand.llm.spans import let

# Query parameters used only for visitor tracking.
TRACKING_PARAMETERS = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

_HEADER_TERMINATOR = "\r\n\r\n"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#@]*@)?([^/?#]+)([^?#]*)\??([^#]*).*"
)


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse one WARC record per row, string or binary, into the columns needed to resolve revisit records.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``captured_at``, ``profile``, ``truncated``,
    ``payload_digest``, the HTTP ``status`` and ``headers``, and the ``payload`` bytes. Missing or malformed fields
    are null. Each input row produces exactly one output row.
    """
    record = col(column).cast("string")
    # substring_index operates on bytes, so it is safe for payloads that are not valid UTF-8.
    head = substring_index("record", _HEADER_TERMINATOR, 2)
    with_head = with_column_once(records.select(record.alias("record")), "head", head)
    header_blocks = split("head", _HEADER_TERMINATOR, 2)
    with_headers = with_head.withColumns(
        {
            "warc": when(col("head").startswith("WARC/"), header_blocks[0]),
            "http": get(header_blocks, 1),
        }
    )
    warc, http = col("warc"), col("http")
    payload_length = (
        get_header_value(warc, "Content-Length").try_cast("int")
        - octet_length(http)
        - len(_HEADER_TERMINATOR)
    )
    payload_start = octet_length("head") + len(_HEADER_TERMINATOR) + 1
    return with_headers.select(
        get_header_value(warc, "WARC-Record-ID").alias("record_id"),
        lower(get_header_value(warc, "WARC-Type")).alias("warc_type"),
        get_header_value(warc, "WARC-Target-URI").alias("target_uri"),
        get_header_value(warc, "WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_header_value(warc, "WARC-Profile").alias("profile"),
        get_header_value(warc, "WARC-Truncated").isNotNull().alias("truncated"),
        get_header_value(warc, "WARC-Payload-Digest").alias("payload_digest"),
        regexp_extract(http, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int").alias("status"),
        regexp_extract(http, r"(?s)^HTTP/[^\r]*\r\n(.*)", 1).alias("headers"),
        substring(col("record").cast("binary"), payload_start, payload_length).alias(
            "payload"
        ),
    )


def get_header_value(block: Column, name: str) -> Column:
    """Return the first value of a header, matching its name case-insensitively, or null if it is missing or empty."""
    return get(
        regexp_extract_all(block, lit(rf"(?i)(?:\A|\n){name}:[ \t]*([^\r\n]*\S)"), 1), 0
    )


def header_lines(block: Column) -> Column:
    """Split a header block into fields, keeping continuation lines with their field."""
    return array_remove(split(coalesce(block, lit("")), r"\r\n(?![ \t])"), "")


def field_name(line: Column) -> Column:
    """Return a header field's name in lower case."""
    return lower(trim(substring_index(line, ":", 1)))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    The scheme and host are lower-cased. Credentials, default ports, the fragment and tracking parameters are removed,
    an empty path becomes ``/``, and the remaining query parameters are sorted. Percent-encoding and the path segments
    ``.`` and ``..`` are normalised according to RFC 3986.
    """

    def build_url(parts: Column) -> Column:
        origin = regexp_replace(
            lower(parts[0]), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
        )
        path = let(_normalise_percent_encoding(parts[1]), _remove_dot_segments)
        params = split(_normalise_percent_encoding(parts[2]), "&")
        filtered_params = F.filter(
            params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS)
        )
        query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
        return when(size(parts) == 3, concat_ws("?", concat(origin, path), query))

    without_fragment = substring_index(btrim(url, lit("<> \t")), "#", 1)
    return let(
        split(regexp_replace(without_fragment, _URL_PATTERN, "$1$2#$3#$4"), "#"),
        build_url,
    )


def _normalise_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case all other escapes."""

    def normalise_escape(token: Column) -> Column:
        escape = substring(token, 1, 3)
        suffix = substr(token, lit(4))
        character = char(conv(substring(token, 2, 2), 16, 10).cast("int"))
        replacement = when(character.rlike("[A-Za-z0-9._~-]"), character).otherwise(
            upper(escape)
        )
        return when(
            token.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), concat(replacement, suffix)
        ).otherwise(token)

    normalised = array_join(
        transform(split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalise_escape), ""
    )
    return when(text.contains("%"), normalised).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` in an empty or absolute path. A ``..`` at the root is ignored."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)
