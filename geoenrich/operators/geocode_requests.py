"""Asking a geocoding service: one request per address, answers stored before anything reads them.

What sends the requests is exchangeable: a *sender* takes a table ``address,
request`` and returns ``address, http_status, body`` (both null when a request
failed).  ``http_sender`` asks a service over HTTP; ``recorded_sender`` answers
from replies on record, without a network.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.replies import parse_reply

#: Seconds that a request waits at most, and requests under way at one time.
TIMEOUT_S, CONNECTIONS = 10.0, 8
ANSWER_SCHEMA = "address string, http_status int, body string"

Sender = Callable[[DataFrame], DataFrame]


def form_encoded(text: Column) -> Column:
    """``text`` as a form value: UTF-8 bytes other than letters, digits and ``- . _ ~`` as ``%XX``, a space as ``+``."""
    # the built-in function leaves the star and encodes the tilde
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def request_text(address: Column | str = "address") -> Column:
    """The query string that asks for an address's best hit alone; the access key is added only on sending."""
    address = F.col(address) if isinstance(address, str) else address
    return F.concat(F.lit("q="), form_encoded(address), F.lit("&limit=1&no_annotations=1"))


def recorded_sender(replies: DataFrame) -> Sender:
    """Answers with the latest reply on record (``requested_at``, then ``request_id``) to exactly that address."""
    latest = F.max(F.struct("requested_at", "request_id", "http_status", "body")).alias("latest")

    def send(requests: DataFrame) -> DataFrame:
        on_record = replies.groupBy("address").agg(latest)
        return requests.join(on_record, "address", "left").select("address", "latest.http_status", "latest.body")

    return send


def http_sender(url: str, key: str, connections: int = CONNECTIONS, timeout_s: float = TIMEOUT_S, open_url: Callable = urlopen) -> Sender:
    """Asks a service at ``url``, at most ``connections`` requests at a time.

    An error status is an answer like any other; no answer in time, or none
    that can be read, gives nulls.  The texts of errors are dropped, as they can
    hold the key.
    """

    def answer(request: str) -> tuple[int | None, str | None]:
        try:
            with open_url(f"{url}?{request}&key={quote_plus(key)}", timeout=timeout_s) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, ValueError):
            return None, None

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            answers = [answer(request) for request in rows["request"]]
            statuses = pd.array([status for status, _ in answers], "Int32")
            yield pd.DataFrame({"address": rows["address"], "http_status": statuses, "body": [body for _, body in answers]})

    return lambda requests: requests.repartition(connections).mapInPandas(ask, ANSWER_SCHEMA)


def stored_answers(spark, store: str) -> DataFrame | None:
    """All answers in a store, or None before its first request."""
    try:
        return spark.read.schema(ANSWER_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def ask_once(addresses: DataFrame, send: Sender, store: str) -> DataFrame:
    """The answer to every address (column ``address``), asking only for those that ``store`` lacks.

    New answers are written to the folder ``store`` and the result is read from
    there, so reading it again sends nothing, and a run after a stopped one asks
    only for what is missing.  Failures are stored too and not asked again.  A
    lost task may repeat its requests, but stores each answer once.  Repeated
    and null addresses need no request of their own.
    """
    spark = addresses.sparkSession
    wanted = addresses.select("address").where(F.col("address").isNotNull()).distinct()
    known = stored_answers(spark, store)
    missing = wanted if known is None else wanted.join(known, "address", "left_anti")
    send(missing.withColumn("request", request_text())).write.mode("append").parquet(store)
    return stored_answers(spark, store).join(wanted, "address", "left_semi")


def with_points(answers: DataFrame) -> DataFrame:
    """Answers with what they mean: ``outcome`` and, where it is ``ok``, the point."""
    return answers.withColumn("_p", parse_reply()).select("address", "http_status", "body", "_p.outcome", "_p.lat", "_p.lng")


def request_batches(plan: DataFrame) -> DataFrame:
    """One row per day of a quota plan (``address, rank, day_no``): its requests in order of rank.

    The plan's quota bounds every list.
    """
    ordered = F.sort_array(F.collect_list(F.struct("rank", request_text().alias("request"))))
    return plan.groupBy("day_no").agg(F.count("*").alias("n_requests"), ordered.getField("request").alias("requests"))
