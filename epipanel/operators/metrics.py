"""Summary documents: display-text JSON objects turned into typed metrics.

Each document is one row, and everything about it is computed inside that row
with higher-order array functions: the entries in document order, the rule
each entry triggers and the precedence between writes. No shuffle is needed
until documents are compared with each other (latest per feed, history).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arrays import let
from ..functions.epiweek import utc_date
from ..functions.parsing import is_json, json_entries, json_kind, numerator, percent_share, strict_integer
from ..functions.text import normalize_key, strip_blanks

ENTRY_TYPE = "array<struct<pos:int,raw_key:string,key:string,kind:string,value_text:string>>"
WRITE_TYPE = "array<struct<metric:string,value:double,cond:boolean>>"


@dataclass(frozen=True)
class MetricRules:
    """Which entry keys give which metrics (keys are compared after normalisation).

    - ``integer_keys``: the integer of the value, under the same name.
    - ``percent_keys``: key -> metric for a percent read from the value's text.
    - ``numerator_keys``: key -> (count metric, fallback percent metric); the
      count comes from '(N of M)', the percent is written only if still unset.
    - Any other key whose value is a string containing '%' gives a percent
      under its own name.
    """

    integer_keys: tuple = ("total_cases", "total_deaths")
    percent_keys: dict = field(default_factory=lambda: {"us_hospitalizations_in_2024": "hospitalized_pct"})
    numerator_keys: dict = field(default_factory=lambda: {"cases_hospitalized": ("hospitalized_cases",
                                                                                   "hospitalized_pct")})
    percent_pattern: str = r"(\d+)%"
    numerator_pattern: str = r"\((\d+)\s+of"

    def integer_metrics(self) -> list[str]:
        """Metric names whose values are whole counts."""
        return list(self.integer_keys) + [v[0] for v in self.numerator_keys.values()]


DEFAULT_RULES = MetricRules()


def payload_status(http_status: Column, payload: Column, object_only: bool = True) -> Column:
    """unavailable / invalid / not_object / ok for one landed JSON document."""
    first = F.substring(strip_blanks(payload), 1, 1)
    valid = is_json(payload)
    status = (F.when((http_status != 200) | http_status.isNull() | payload.isNull(), "unavailable")
              .when(~valid, "invalid"))
    if object_only:
        status = status.when(first != "{", "not_object")
    return status.otherwise("ok")


def entries_column(payload: Column) -> Column:
    """Top-level entries of a JSON object in document order, as an array of structs.

    An exactly repeated key is one entry at its first place with its last
    value. Nested values keep their own keys in order, repeated ones too.
    """
    def entries(raw):
        keys = F.array_distinct(F.transform(raw, lambda e: e["key"]))

        def entry(k, i):
            last = F.try_element_at(F.filter(raw, lambda e: e["key"] == k), F.lit(-1))
            kind = json_kind(last["marked"])
            return F.struct((i + 1).cast("int").alias("pos"), k.alias("raw_key"), normalize_key(k).alias("key"),
                            kind.alias("kind"), F.coalesce(last["value"], F.lit("null")).alias("value_text"))

        return F.transform(keys, entry)

    return F.coalesce(let(json_entries(payload), entries), F.array().cast(ENTRY_TYPE))


def integer_value(kind: Column, text: Column) -> Column:
    """Integer of an entry: JSON integers as is, floats truncated, strict digit text."""
    as_number = F.when(text.rlike(r"^-?\d+$"), text.try_cast("bigint")).otherwise(
        text.try_cast("double").try_cast("bigint"))
    return F.when(kind == "number", as_number).when(kind == "string", strict_integer(text))


def _write(metric, value, cond: bool = False) -> Column:
    return F.struct(metric.cast("string").alias("metric"), value.cast("double").alias("value"),
                    F.lit(cond).alias("cond"))


def _writes(e: Column, rules: MetricRules) -> Column:
    """The metric writes one entry makes, in order; NULL values mean no write."""
    key, kind, text = e["key"], e["kind"], e["value_text"]
    empty = F.array().cast(WRITE_TYPE)
    pct = percent_share(text, rules.percent_pattern)
    out = F.when(key.isin(list(rules.integer_keys)), F.array(_write(key, integer_value(kind, text))))
    for src, metric in rules.percent_keys.items():
        out = out.when(key == src, F.array(_write(F.lit(metric), pct)))
    for src, (count_metric, pct_metric) in rules.numerator_keys.items():
        out = out.when(key == src, F.array(_write(F.lit(count_metric), numerator(text, rules.numerator_pattern)),
                                           _write(F.lit(pct_metric), pct, cond=True)))
    out = out.when((kind == "string") & text.contains("%"), F.array(_write(key, pct)))
    return out.otherwise(empty)


def metric_writes(entries: Column, rules: MetricRules = DEFAULT_RULES) -> Column:
    """Every successful metric write of one document, in entry order."""
    return F.filter(F.flatten(F.transform(entries, lambda e: _writes(e, rules))),
                    lambda w: w["value"].isNotNull())


def resolve_writes(writes: Column) -> Column:
    """Resolved metrics of one document: array of (metric, value, ordinal).

    Later writes overwrite; a conditional (fallback) write only counts when
    the metric is still unset, so the value is the last unconditional write,
    else the first write. Ordinal is the order of each metric's first write.
    """
    def resolved(ws):
        names = F.array_distinct(F.transform(ws, lambda w: w["metric"]))

        def resolve(m, i):
            last_plain = F.try_element_at(F.filter(ws, lambda w: (w["metric"] == m) & ~w["cond"]), F.lit(-1))
            first = F.try_element_at(F.filter(ws, lambda w: w["metric"] == m), F.lit(1))
            return F.struct(m.alias("metric"), F.coalesce(last_plain["value"], first["value"]).alias("value"),
                            (i + 1).cast("int").alias("ordinal"))

        return F.transform(names, resolve)

    return let(writes, resolved)


def parse_summary_documents(docs: DataFrame, rules: MetricRules = DEFAULT_RULES) -> DataFrame:
    """One row per document: its status, entries and resolved metrics (arrays).

    Entries, writes and metrics are computed in successive projections of
    the same row, each referring to the previous column, so no expression is
    repeated inside another.
    """
    payload = F.col("payload")
    status = payload_status(F.col("http_status"), payload)
    ok = status == "ok"
    parsed = docs.select("doc_id", "source", "fetched_at", status.alias("status"),
                         F.when(ok, entries_column(payload)).otherwise(F.array().cast(ENTRY_TYPE)).alias("entries"))
    parsed = parsed.withColumn("_writes", metric_writes(F.col("entries"), rules))
    return parsed.withColumn("metrics", resolve_writes(F.col("_writes"))).drop("_writes")


def document_entries(parsed: DataFrame) -> DataFrame:
    """doc_id, pos, raw_key, key, kind, value_text for every entry of usable documents."""
    return (parsed.where(F.col("status") == "ok").select("doc_id", F.explode_outer("entries").alias("e"))
            .where(F.col("e").isNotNull())
            .select("doc_id", "e.pos", "e.raw_key", "e.key", "e.kind", "e.value_text"))


def summary_metrics(parsed: DataFrame) -> DataFrame:
    """doc_id, metric, value, ordinal: one row per document and metric."""
    return (parsed.select("doc_id", F.explode_outer("metrics").alias("m")).where(F.col("m").isNotNull())
            .select("doc_id", "m.metric", "m.value", "m.ordinal"))


def summary_doc_status(parsed: DataFrame) -> DataFrame:
    """doc_id, source, fetched_at, status, metric_count for every document."""
    return parsed.select("doc_id", "source", "fetched_at", "status",
                         F.size("metrics").cast("bigint").alias("metric_count"))


def integer_metrics(entries: DataFrame, rules: MetricRules = DEFAULT_RULES) -> DataFrame:
    """Integer counts of the integer-rule entries that convert."""
    value = integer_value(F.col("kind"), F.col("value_text"))
    return (entries.where(F.col("key").isin(list(rules.integer_keys)))
            .select("doc_id", "pos", F.col("key").alias("metric"), value.alias("value"))
            .where(F.col("value").isNotNull()))


def percent_metrics(entries: DataFrame, rules: MetricRules = DEFAULT_RULES) -> DataFrame:
    """Shares from every string entry with digits directly followed by '%'."""
    share = percent_share(F.col("value_text"), rules.percent_pattern)
    return (entries.where(F.col("kind") == "string").select("doc_id", "pos", "key", share.alias("share"))
            .where(F.col("share").isNotNull()))


def hospitalized_numerators(entries: DataFrame, rules: MetricRules = DEFAULT_RULES) -> DataFrame:
    """Counts from '(N of M)' text in the numerator-rule entries."""
    keys = list(rules.numerator_keys)
    n = numerator(F.col("value_text"), rules.numerator_pattern)
    return (entries.where(F.col("key").isin(keys))
            .select("doc_id", "pos", n.alias("hospitalized_cases"))
            .where(F.col("hospitalized_cases").isNotNull()))


def latest_summary_metrics(parsed: DataFrame) -> DataFrame:
    """Per source, the metrics of its latest document (by fetched_at, then doc_id) with any metric."""
    order = F.struct("fetched_at", "doc_id")
    best = (parsed.where(F.size("metrics") > 0).groupBy("source")
            .agg(F.max_by(F.struct("doc_id", "fetched_at", "metrics"), order).alias("b")))
    return best.select("source", "b.doc_id", "b.fetched_at", F.explode("b.metrics").alias("m")).select(
        "source", "doc_id", "fetched_at", "m.metric", "m.value")


def summary_metric_history(parsed: DataFrame) -> DataFrame:
    """Per source, metric and UTC fetch day: the value of the day's latest document with it."""
    rows = (parsed.select("source", "doc_id", "fetched_at", utc_date("fetched_at").alias("fetch_day"),
                          F.explode_outer("metrics").alias("m")).where(F.col("m").isNotNull()))
    best = rows.groupBy("source", F.col("m.metric").alias("metric"), "fetch_day").agg(
        F.max_by(F.struct(F.col("m.value").alias("value"), "doc_id"), F.struct("fetched_at", "doc_id")).alias("b"))
    return best.select("source", "metric", "fetch_day", "b.value", "b.doc_id")


def metric_column_order(parsed: DataFrame, most: int = 2000) -> list[str]:
    """Metric names in order of first write: by fetch time, then document, then place in the document.

    More than ``most`` names are no table any more and raise an error.
    """
    writes = parsed.where(F.col("status") == "ok").select("fetched_at", "doc_id", F.posexplode("metrics").alias("at", "m"))
    names = writes.groupBy(F.col("m.metric").alias("metric")).agg(F.min(F.struct("fetched_at", "doc_id", "at")).alias("first"))
    found = [r["metric"] for r in names.orderBy("first").select("metric").limit(most + 1).collect()]
    if len(found) > most:
        raise ValueError(f"more than {most} metric names; state the wanted columns")
    return found


def summary_metrics_wide(parsed: DataFrame, rules: MetricRules = DEFAULT_RULES,
                         names: list[str] | None = None) -> DataFrame:
    """One row per usable document, one column per metric in order of first write.

    ``names`` states the metric columns; without it they are the metric names
    found, read before the projection. Each document's metrics become a map inside its own row,
    so the widening is a projection with no shuffle. Counts are BIGINT,
    shares DOUBLE.
    """
    names = metric_column_order(parsed) if names is None else names
    usable = parsed.where(F.col("status") == "ok").select(
        "doc_id", "source", "fetched_at",
        F.map_from_arrays(F.transform("metrics", lambda m: m["metric"]),
                          F.transform("metrics", lambda m: m["value"])).alias("_m"))
    counts = set(rules.integer_metrics())
    cols = [F.try_element_at(F.col("_m"), F.lit(n)).cast("bigint" if n in counts else "double").alias(n)
            for n in names]
    return usable.select("doc_id", "source", "fetched_at", *cols)
