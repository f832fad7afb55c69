"""The outbox of publishing requests, its effect, and the request history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.functions.naming import base_name, published_name, run_stamp
from panelfill.functions.values import current_number, to_publish_value
from panelfill.spec import DEFAULT_SPEC, Spec

REQUEST_COLUMNS = ["kpicode", "year", "don_code", "value", "source", "user"]


def publish_requests(diff: DataFrame, target: int, user: str, changed_only: bool = True,
                     spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """One request per changed cell; a NULL value asks to clear the published cell.

    The outbox holds what to send, never a credential.
    """
    rows = diff.where(F.col("changed")) if changed_only else diff
    return rows.select(published_name("indicator", spec.published_suffix).alias("kpicode"),
                       F.lit(target).cast("int").alias("year"),
                       F.col("entity_id").alias("don_code"),
                       F.col("new").alias("value"), "source", F.lit(user).alias("user"))


def skip_zeros(requests: DataFrame) -> DataFrame:
    """Withhold zero values; clears (NULL) still go out."""
    return requests.where(~F.col("value").eqNullSafe(0))


def publish_estimate(requests: DataFrame, entities: DataFrame, n_indicators: int,
                     seconds_per_request: float = 0.5) -> DataFrame:
    """Requests and minutes of throttled sending: changed cells, and every cell."""
    changed = requests.agg(F.lit("changed").alias("mode"), F.count("*").alias("requests"))
    every = entities.agg(F.lit("all").alias("mode"),
                         (F.count_distinct("entity_id") * F.lit(n_indicators)).cast("bigint").alias("requests"))
    return (changed.unionByName(every)
            .select("mode", "requests", (F.col("requests") * F.lit(seconds_per_request) / 60.0).alias("minutes")))


def apply_publish(published: DataFrame, requests: DataFrame, target: int,
                  spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The published target-year cells after the requests: an upsert by cell."""
    req = requests.select(F.col("don_code").alias("entity_id"),
                          base_name("kpicode", spec.published_suffix).alias("indicator"),
                          F.col("value").alias("sent"), F.lit(True).alias("hit"))
    return (published.where(F.col("period") == target)
            .join(req, ["entity_id", "indicator"], "left")
            .select("entity_id", "period", "indicator",
                    F.when(F.col("hit"), F.col("sent")).otherwise(F.col("current")).alias("current")))


def published_after(diff: DataFrame, target: int) -> DataFrame:
    """The same snapshot from the diff that the requests came from, which holds both values of each cell."""
    return diff.select("entity_id", F.lit(target).cast("int").alias("period"), "indicator",
                       F.when(F.col("changed"), F.col("new")).otherwise(F.col("current")).alias("current"))


def publish_failures(post_results: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """Every request of earlier runs the server refused (a NULL status too)."""
    return (post_results.where(~F.col("status").eqNullSafe(200))
            .select("post_id", "log_id", base_name("kpicode", spec.published_suffix).alias("indicator"),
                    F.col("don_code").alias("entity_id"), "year", "status", "message", "posted_at"))


CELL = ["kpicode", "year", "don_code"]


def accepted_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The requests of a run that any of its replies accepts."""
    return requests.join(replies.where(F.col("status") == 200).select(*CELL).distinct(), CELL, "left_semi")


def refusals(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Every reply to the requests of a run that is no acceptance, a broken connection included."""
    return replies.where(~F.col("status").eqNullSafe(200)).join(requests.select(*CELL), CELL, "left_semi")


def settle_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each request with its outcome: accepted, refused or unanswered, and the reply that decides it.

    The earliest acceptance decides, whatever else was replied; without one
    it is the latest refusal.
    """
    ok = F.col("status").eqNullSafe(200)
    reply = F.struct("status", "message", "replied_at")
    settled = replies.groupBy(*CELL).agg(
        F.count("*").alias("n"), F.min_by(reply, F.when(ok, F.struct("replied_at", "reply_id"))).alias("accepted"),
        F.max_by(reply, F.when(~ok, F.struct("replied_at", "reply_id"))).alias("refused"))
    decided = F.coalesce("accepted", "refused")
    outcome = F.when(F.col("accepted").isNotNull(), "accepted").when(F.col("refused").isNotNull(), "refused").otherwise("unanswered")
    return requests.join(settled, CELL, "left").select(
        *CELL, "value", "source", outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_replies"),
        *[decided[c].alias(c) for c in ("status", "message", "replied_at")])


def wall_clock(ts: _dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time, whatever the zones."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def audit_rows(requests: DataFrame, target: int, run_ts: _dt.datetime) -> DataFrame:
    """The audit lines of a run: entity, published code, and the value as plain integer text."""
    ts = wall_clock(run_ts)
    return requests.select(run_stamp(target, ts).alias("file_name"),
                           F.col("don_code").alias("entity_id"), F.col("kpicode").alias("indicator"),
                           F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"))


def write_audit_log(requests: DataFrame, target: int, run_ts: _dt.datetime, folder: str) -> str:
    """Write the run's audit file ``<folder>/imputed_values_<T>_<stamp>.csv``.

    Lines are ``entity,indicator,value`` with no header; Spark writes the
    file as a folder of parts, read back with ``read_audit_files``.
    Returns the written path.
    """
    rows = audit_rows(requests, target, run_ts)
    name = f"imputed_values_{target}_{run_ts.strftime('%d_%m_%Y_%H_%M_%S')}.csv"
    path = f"{folder.rstrip('/')}/{name}"
    (rows.select("entity_id", "indicator", "value")
     .write.mode("errorifexists").option("emptyValue", "").option("nullValue", "").csv(path))
    return path


def _last_success(post_results: DataFrame) -> DataFrame:
    latest = F.struct("posted_at", "post_id")
    return (post_results.where(F.col("status") == 200)
            .groupBy("year", "don_code", "kpicode")
            .agg(F.max_by(F.struct("value", "log_id", "posted_at"), latest).alias("w"),
                 F.count_distinct("log_id").alias("n_runs"),
                 F.count_distinct(F.trim(F.coalesce(F.col("value"), F.lit("")))).alias("n_values")))


def posted_integer(text) -> F.Column:
    """Posted value text to an integer; '' and any non-integer text mean a clear."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def last_posted_values(post_results: DataFrame, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The latest value each cell was successfully published with (ties to the larger post id)."""
    return (_last_success(post_results)
            .select("year", F.col("don_code").alias("entity_id"),
                    base_name("kpicode", spec.published_suffix).alias("indicator"),
                    posted_integer(F.col("w.value")).alias("value"),
                    F.col("w.log_id").alias("log_id"), F.col("w.posted_at").alias("posted_at")))


def repeated_posts(post_results: DataFrame) -> DataFrame:
    """Cells published successfully by two or more runs, with how their values varied."""
    return (_last_success(post_results).where(F.col("n_runs") >= 2)
            .select("year", "don_code", "kpicode", "n_runs", "n_values",
                    F.col("w.value").alias("last_value"), F.col("w.posted_at").alias("last_posted_at")))


def publish_resume(requests: DataFrame, post_results: DataFrame, run_start: _dt.datetime) -> DataFrame:
    """Outbox requests still to send after a stop.

    A request is skipped when the same cell was accepted at or after the run
    start with the same value: the trimmed text is '' for a clear, or else
    the integer's own text.  Refused requests and other values stay.
    """
    # Distinct (cell, text) first: a cell accepted by many runs is then one
    # row per value, not a hot join key.
    accepted = (post_results.where((F.col("status") == 200) & (F.col("posted_at") >= wall_clock(run_start)))
                .select("kpicode", "year", "don_code", F.trim(F.col("value")).alias("text")).distinct())
    r, a = requests.alias("r"), accepted.alias("a")
    sent_text = F.coalesce(F.col("r.value").cast("string"), F.lit(""))
    same = ((F.col("r.kpicode") == F.col("a.kpicode")) & (F.col("r.year") == F.col("a.year"))
            & (F.col("r.don_code") == F.col("a.don_code")) & (sent_text == F.col("a.text")))
    return r.join(a, same, "left_anti").select(*REQUEST_COLUMNS)


def latest_run(post_results: DataFrame) -> int | None:
    """The run that sent the latest request (ties to the larger post id)."""
    return post_results.agg(F.max_by("log_id", F.struct("posted_at", "post_id"))).first()[0]


def undo_requests(post_results: DataFrame, kpi_values: DataFrame, run: int, user: str, spec: Spec = DEFAULT_SPEC) -> DataFrame:
    """The requests that give every cell changed by a run the value that was public before it.

    That is the latest value posted by another run or landed from the API
    before the run's first request; a post counts before a landing of the
    same time.  Without one the cell is cleared.  Left out are cells that would not
    change, and cells that another run has changed since.  The source label is
    that of the earlier post, or 'I' where the value comes from a landing.
    """
    began = post_results.where(F.col("log_id") == run).agg(F.min("posted_at")).first()[0]
    cell, began = ["kpicode", "year", "don_code"], wall_clock(began or _dt.datetime(1970, 1, 1))
    place, own = F.struct("posted_at", "post_id"), F.col("log_id").eqNullSafe(run)
    earlier = ~own & (F.col("posted_at") < began)
    posts = (post_results.where(F.col("status") == 200).withColumn("number", posted_integer("value")).groupBy(*cell)
             .agg(F.max(F.when(own, place)).alias("last_own"), F.max_by("number", F.when(own, place)).alias("undone"),
                  F.max(F.when(~own, place)).alias("last_other"), F.max(F.when(earlier, F.col("posted_at"))).alias("posted_before"),
                  F.max_by(F.struct("number", "source"), F.when(earlier, place)).alias("posted"))
             .where("last_own is not null and (last_other is null or last_other < last_own)"))
    landed = (kpi_values.where((F.col("endpoint") == spec.published_endpoint) & F.endswith("kpi_code", F.lit(spec.published_suffix))
                               & F.col("value").isNotNull() & (F.col("fetched_at") < began))
              .groupBy(F.col("kpi_code").alias("kpicode"), F.col("kpi_year").cast("int").alias("year"), F.col("doncode").alias("don_code"))
              .agg(to_publish_value(current_number()).alias("landed"), F.max("fetched_at").alias("landed_at")))
    by_post = F.col("posted_before").isNotNull() & (F.col("landed_at").isNull() | (F.col("posted_before") >= F.col("landed_at")))
    return (posts.join(landed, cell, "left")
            .select(*cell, F.when(by_post, F.col("posted.number")).otherwise(F.col("landed")).alias("value"),
                    F.coalesce(F.when(by_post, F.col("posted.source")), F.lit(spec.imputed_label)).alias("source"), F.lit(user).alias("user"), "undone")
            .where(~F.col("value").eqNullSafe(F.col("undone"))))
