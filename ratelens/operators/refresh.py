"""Replaying country comparison requests as refreshes of the relative change table.

Requests apply one at a time in (requested_at, request_id) order. Each request
upserts relative change rows for its countries' currencies, comparing only the
change: an existing row takes the new rate and change only when the change
differs. Applied one by one, that is a chain of dependent writes; but the final
state of a key only depends on the sequence of values it was offered, so the
whole replay is computed at once, set-based:

* per key, order the offers (the starting row first, then each request's value);
* an offer *starts a run* when its change differs from the offer before it;
* the final change is the last offer's, and the final rate is the rate of the
  offer that started the last run (later offers with an equal change leave the
  stored rate alone).

That is one shuffle by key plus a window over each key's offers, however many
requests there are. The runs also give the change log: each run start that is a
request is the update (or insert) that request made, so the table as it stood
after any request is the starting table overlaid with the log up to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ratelens import schemas
from ratelens.operators.baselines import relative_change
from ratelens.operators.compare import request_countries
from ratelens.operators.merge import last_write_wins

KEY = schemas.RELATIVE_CHANGE_KEY


def request_offers(
    requests: DataFrame, baselines: DataFrame, request_quotes: DataFrame
) -> DataFrame:
    """The relative change rows that requests offer, without those that cannot change anything.

    A request that brings the same rate for a currency and date as the one before it
    changes no country's row, so only the points where a rate changes are fanned out
    to the countries.

    ``baselines`` are latest baselines (one per country and currency);
    ``request_quotes`` are accepted extracted quotes with their page's
    ``request_id``. A request's currencies are those the baselines pair with a
    listed country; its quotes are its own pages' quotes of those currencies,
    one per (currency, date) by the latest-fetch rule (each currency is fetched
    once per request); each quote fans out to every country sharing the
    currency. Returns request_id, requested_at, country, currency, rate_date,
    rate, rel_change.
    """
    b = baselines.select("country", "currency", "baseline_rate")
    wanted = (
        request_countries(requests)
        .select("request_id", "country")
        .join(b.select("country", "currency"), "country", "inner")
        .select("request_id", "currency")
        .distinct()
    )
    q = request_quotes.select(
        "request_id", "currency", "rate_date", "fetched_at", "page_id", "row_no", "rate"
    ).join(wanted, ["request_id", "currency"], "left_semi")
    q = last_write_wins(q, ["request_id", "currency", "rate_date"], ["fetched_at", "page_id", "row_no"])
    q = q.join(requests.select("request_id", "requested_at"), "request_id", "inner")
    in_turn = Window.partitionBy("currency", "rate_date").orderBy("requested_at", "request_id")
    q = q.withColumn("_before", F.lag("rate").over(in_turn)).where("_before IS NULL OR _before <> rate")
    return q.join(b, "currency", "inner").select(
        "request_id", "requested_at", "country", "currency", "rate_date", "rate",
        relative_change(F.col("rate"), F.col("baseline_rate")).alias("rel_change"),
    )


def change_log(start: DataFrame, offers: DataFrame) -> DataFrame:
    """The inserts and updates each request makes when the offers are applied in request order.

    One row per change: request_id, requested_at, country, currency, rate_date,
    rate, rel_change, outcome ('inserted' or 'updated').
    """
    s = start.select(
        *KEY, "rate", "rel_change",
        F.lit(0).alias("_phase"), F.lit(None).cast("timestamp_ntz").alias("requested_at"),
        F.lit(None).cast("long").alias("request_id"),
    )
    o = offers.select(*KEY, "rate", "rel_change", F.lit(1).alias("_phase"), "requested_at", "request_id")
    allo = s.unionByName(o).withColumn("_seq", F.struct("_phase", "requested_at", "request_id"))
    w = Window.partitionBy(*KEY).orderBy("_seq")
    allo = allo.withColumn("_prev", F.lag("rel_change").over(w)).withColumn("_pos", F.row_number().over(w))
    starts = (F.col("_pos") == 1) | ~F.col("_prev").eqNullSafe(F.col("rel_change"))
    return allo.where(starts & (F.col("_phase") == 1)).select(
        "request_id", "requested_at", *KEY, "rate", "rel_change",
        F.when(F.col("_pos") == 1, "inserted").otherwise("updated").alias("outcome"),
    )


def table_after_request(start: DataFrame, log: DataFrame, requested_at=None, request_id: int | None = None) -> DataFrame:
    """The relative change table as it stood right after one request (after all when none is given).

    The starting table overlaid with every change-log entry of requests up to
    and including the given one in (requested_at, request_id) order; each key
    takes its latest entry.
    """
    upto = log
    if requested_at is not None:
        cutoff = F.struct(F.lit(requested_at).cast("timestamp_ntz"), F.lit(request_id).cast("long"))
        upto = log.where(F.struct("requested_at", "request_id") <= cutoff)
    s = start.select(*KEY, "rate", "rel_change", F.lit(0).alias("_phase"),
                     F.lit(None).cast("timestamp_ntz").alias("requested_at"), F.lit(None).cast("long").alias("request_id"))
    o = upto.select(*KEY, "rate", "rel_change", F.lit(1).alias("_phase"), "requested_at", "request_id")
    latest = last_write_wins(s.unionByName(o), KEY, ["_phase", "requested_at", "request_id"])
    return latest.select(*KEY, "rate", "rel_change")


def replay(start: DataFrame, offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the offers to the starting table in request order: ``(final_table, change_log)``.

    The final table is the start overlaid with the change log, so committing
    the log first and overlaying the committed log computes the replay once.
    """
    log = change_log(start, offers)
    return table_after_request(start, log), log
