"""Parsing geocoder reply bodies with native JSON expressions.

A reply is classified by the first rule that applies:

* ``timeout``     - no HTTP status (the request timed out);
* ``http_error``  - a status other than 200;
* ``bad_reply``   - the body is not valid JSON, or ``total_results > 0`` and the
  first result lacks a numeric (or numeric-string) ``lat`` or ``lng``;
* ``no_result``   - ``total_results`` is 0 or absent, or ``results`` is empty;
* ``ok``          - the first result's geometry is the point.

Every leaf is read as a string and converted with ``try_cast``, so numbers and
numeric strings both give coordinates and no reply can fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ["timeout", "http_error", "bad_reply", "no_result", "ok"]

# Statuses worth asking again later: rate limiting and server faults (timeouts too).
RETRYABLE_STATUS = (429,)
RETRYABLE_STATUS_RANGE = (500, 599)

REPLY_BODY_SCHEMA = (
    "total_results STRING, "
    "results ARRAY<STRUCT<geometry: STRUCT<lat: STRING, lng: STRING>, confidence: STRING>>"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(text: Column) -> Column:
    """Whether all of ``text`` is one JSON value.

    JSON functions stop at the end of the first value, so the text is tried as
    the one element of a list and as a member of an object: whatever follows
    the value breaks one of them.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit("}")), "$").isNotNull()
    return F.coalesce(alone & member, F.lit(False))


def read_body(body="body") -> Column:
    """Struct ``(is_json, doc)`` of a reply's body, which :func:`parse_reply` reads."""
    return F.struct(is_json(_col(body)).alias("is_json"), F.from_json(_col(body), REPLY_BODY_SCHEMA).alias("doc"))


def parse_reply(http_status="http_status", body="body", read: Column | str | None = None) -> Column:
    """Struct ``(outcome, lat, lng, n_results, confidence)`` describing one reply.

    ``read`` may name a column made by :func:`read_body`, which is then used
    instead of ``body``: the text is parsed once and not for every value.
    """
    status, read = _col(http_status), read_body(body) if read is None else _col(read)
    valid_json, doc = read.getField("is_json"), read.getField("doc")
    results = doc.getField("results")
    total = doc.getField("total_results").try_cast("double")
    first = F.get(results, 0)
    lat = first.getField("geometry").getField("lat").try_cast("double")
    lng = first.getField("geometry").getField("lng").try_cast("double")
    n_results = F.when(valid_json, F.size(results))
    has_first = F.coalesce(F.size(results) > 0, F.lit(False))
    positive = F.coalesce(total > 0, F.lit(False))
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(~valid_json, "bad_reply")
        .when(positive & has_first & (lat.isNull() | lng.isNull()), "bad_reply")
        .when(~positive | ~has_first, "no_result")
        .otherwise("ok")
    )
    ok = outcome == "ok"
    return F.struct(
        outcome.alias("outcome"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, lng).alias("lng"),
        n_results.cast("int").alias("n_results"),
        F.when(ok, first.getField("confidence").try_cast("int")).alias("confidence"),
    )


def is_retryable(http_status: Column | str) -> Column:
    """True for a timeout (null status), 429 or any 5xx status."""
    s = _col(http_status)
    lo, hi = RETRYABLE_STATUS_RANGE
    return s.isNull() | s.isin(*RETRYABLE_STATUS) | s.between(lo, hi)
