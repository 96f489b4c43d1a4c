"""Resolve WARC not-modified revisit records to their original responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    last,
    least,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    unix_seconds,
    when,
)

from homestand.llm.spans import let
from homestand.llm.staging import Stage, scratch, stored
from homestand.llm.warc import canonical_url, get_header_value, field_name, header_lines

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 response never updates: hop-by-hop headers and those that describe the stored payload.
PROTECTED_FIELDS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each not-modified revisit to the latest strictly earlier full response with the same canonical URL.

    ``records`` has the output schema of :func:`homestand.llm.warc.parse_records`; extra columns are ignored. A full
    response has status 200, has a non-null ``record_id`` and is not truncated. Timestamp ties go to the highest
    ``record_id``. Duplicate responses count once, while each duplicate revisit produces its own row.

    Returns the revisit's ``record_id``, ``url`` and ``captured_at``, the matched response's ``original_id`` and
    ``original_at``, and an ``outcome``:

    - ``unaddressed``: the revisit has no valid URL or timestamp;
    - ``no_original``: there is no earlier full response;
    - ``mismatch``: the payload digests or ETags differ, falling back to Last-Modified if either ETag is missing;
    - ``unverified``: the revisit has validators, but the response has none of the same type;
    - ``resolved``: all other cases. Only these rows have the merged ``headers`` and the response's ``payload``.

    Matching uses headers only. Payloads are shuffled once, by record ID.
    """
    is_full = (
        (col("warc_type") == "response")
        & (col("status") == 200)
        & col("record_id").isNotNull()
    )
    is_full &= ~coalesce("truncated", lit(False))
    is_revisit = (col("warc_type") == "revisit") & col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    metadata_cols = ["record_id", "captured_at", "payload_digest", "headers"]

    with scratch(records) as stage:
        url = canonical_url(col("target_uri"))
        kind = when(is_full, "full").when(is_revisit, "revisit")
        index = stage(
            records.select(*metadata_cols, url.alias("url"), kind.alias("kind"))
        )
        originals = _find_latest_prior_response(
            index.dropna(subset=["url", "captured_at", "kind"]), stage
        )
        matched = index.where(col("kind") == "revisit").join(
            originals, ["url", "captured_at"], "left"
        )
        classified = matched.withColumn("outcome", _resolution_status())
        is_resolved = col("outcome") == "resolved"
        resolutions = stored(
            classified.select(
                "record_id",
                "url",
                "captured_at",
                col("original.record_id").alias("original_id"),
                col("original.captured_at").alias("original_at"),
                "outcome",
                when(
                    is_resolved, merge_headers(col("original.headers"), col("headers"))
                ).alias("headers"),
            )
        )
        id_counts = index.where(col("kind") == "full").groupBy("record_id").count()
        has_duplicate_ids = not id_counts.where(col("count") > 1).isEmpty()

    payloads = records.where(is_full).select(
        col("record_id").alias("source"), "payload"
    )
    if has_duplicate_ids:
        payloads = stored(
            payloads.groupBy("source").agg(F.max("payload").alias("payload"))
        )
    with_join_key = resolutions.withColumn(
        "source", coalesce("original_id", "record_id")
    )
    payload = when(is_resolved, col("payload")).alias("payload")
    return with_join_key.join(payloads, "source", "left").select(
        *resolutions.columns, payload
    )


def merge_headers(original: Column, update: Column) -> Column:
    """Update the original headers with those of a 304 response, except for protected fields (RFC 9111)."""
    hop_by_hop = split(
        lower(coalesce(get_header_value(update, "Connection"), lit(""))), r"\s*,\s*"
    )

    def drop_fields(lines: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                lines, lambda line: ~array_contains(excluded, field_name(line))
            ),
        )

    def merge(new_lines: Column) -> Column:
        return array_join(
            concat(
                drop_fields(header_lines(original), transform(new_lines, field_name)),
                new_lines,
            ),
            "\r\n",
        )

    return let(
        drop_fields(
            header_lines(update), concat(lit(list(PROTECTED_FIELDS)), hop_by_hop)
        ),
        merge,
    )


def _find_latest_prior_response(index: DataFrame, stage: Stage) -> DataFrame:
    """Return the latest prior response, if any, as ``original`` for each revisited URL and timestamp.

    To avoid skew, a hot URL's records are never sent to a single task. They are aggregated to one row per timestamp,
    each day is searched separately, and only one row per day is carried forward to later days.
    """
    response = when(
        col("kind") == "full",
        struct("captured_at", "record_id", "payload_digest", "headers"),
    )
    by_timestamp = index.groupBy("url", "captured_at").agg(
        F.max(response).alias("response"),
        F.max(col("kind") == "revisit").alias("revisited"),
    )
    by_timestamp = stage(
        by_timestamp.withColumn("day", floor(unix_seconds("captured_at") / 86_400))
    )

    def get_prior_response(*keys: str, order: str) -> Column:
        preceding_rows = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("response", ignorenulls=True).over(preceding_rows)

    daily_latest = by_timestamp.groupBy("url", "day").agg(
        F.max("response").alias("response")
    )
    carried_forward = daily_latest.select(
        "url", "day", get_prior_response("url", order="day").alias("carried")
    )
    intraday = by_timestamp.withColumn(
        "same_day", get_prior_response("url", "day", order="captured_at")
    ).where("revisited")
    matched = intraday.join(carried_forward, ["url", "day"]).withColumn(
        "original", coalesce("same_day", "carried")
    )
    return stage(matched.select("url", "captured_at", "original"))


def _resolution_status() -> Column:
    def get_validators(headers: Column, digest: Column) -> list[Column]:
        return [
            digest,
            regexp_replace(get_header_value(headers, "ETag"), "^W/", ""),
            get_header_value(headers, "Last-Modified"),
        ]

    revisit_validators = get_validators(col("headers"), col("payload_digest"))
    original_validators = get_validators(
        col("original.headers"), col("original.payload_digest")
    )
    same_digest, same_etag, same_date = (
        left == right for left, right in zip(revisit_validators, original_validators)
    )
    validators_match = least(same_digest, coalesce(same_etag, same_date))
    fallback_status = when(
        coalesce(*revisit_validators).isNull(), "resolved"
    ).otherwise("unverified")
    return (
        when(col("url").isNull() | col("captured_at").isNull(), "unaddressed")
        .when(col("original").isNull(), "no_original")
        .when(validators_match, "resolved")
        .when(~validators_match, "mismatch")
        .otherwise(fallback_status)
    )
