"""Dynamic alert rules over the payment feed.

The rule command feed (JSON or nine-field text lines) becomes a checked
command table, then versions of each rule with the span of arrival time in
which each is in force. Every payment is copied once per version in force at
its arrival and keyed by the fields that version groups by; each copy of an
active version is evaluated against the trailing aggregate of its key's
history of distinct payments, and alerts when the aggregate breaks the limit.

History partitions are (rule_id, generation, epoch, grouping_key): a delete
of the rule starts a new generation and a CLEAR_STATE_ALL command a new
epoch, so neither needs state to be cleared by hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.compare import OPERATOR_SYMBOLS, SYMBOL_OPERATORS, limit_holds
from tideline.functions.parse import DECIMAL_TEXT, INTEGER_TEXT
from tideline.functions.times import utc_date
from tideline.operators import sessions, trailing, windows
from tideline.operators.spans import NUMBER_BITS, points_in_spans
from tideline.session import new_run_dir, shuffles_removed
from tideline.sources.tables import PAYMENTS, read_table

# Rule vocabulary: states, control commands, aggregators and the count pseudo-fields.
STATES = ["ACTIVE", "PAUSE", "DELETE", "CONTROL"]
CONTROLS = ["CLEAR_STATE_ALL", "CLEAR_STATE_ALL_STOP", "DELETE_RULES_ALL", "EXPORT_RULES_CURRENT"]
AGGREGATORS = ["SUM", "AVG", "MIN", "MAX"]
COUNT_FIELD = "COUNT_FLINK"
COUNT_WITH_RESET_FIELD = "COUNT_WITH_RESET_FLINK"
AMOUNT_FIELD = "payment_amount"
RULE_FIELDS = [AMOUNT_FIELD, COUNT_FIELD, COUNT_WITH_RESET_FIELD]
PAYMENT_COLUMNS = PAYMENTS.fieldNames()
OPERATOR_NAMES = list(OPERATOR_SYMBOLS)
MINUTE_US = 60_000_000
#: Rules are evaluated in as many turns as the payments hold this number, so that only a part of all copies is shuffled at a time.
PAYMENTS_A_TURN = 4_000_000

COMMAND_COLUMNS = ["rule_id", "rule_state", "control_type", "grouping_keys", "unique_fields", "aggregate_field",
                   "aggregator", "limit_operator", "limit_value", "window_minutes"]


# -- ingest --------------------------------------------------------------------------------------

def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _java_split_sql(text: str, sep_regex: str) -> str:
    """SQL for Java's split of ``text`` at regex ``sep_regex`` (trailing empty fields dropped)."""
    stripped = rf"regexp_replace({text}, r'({sep_regex})+\z', '')"
    return (f"CASE WHEN {text} IS NULL THEN NULL WHEN {text} = '' THEN array('') "
            f"WHEN {stripped} = '' THEN CAST(array() AS array<string>) "
            f"ELSE split({stripped}, '{sep_regex}', -1) END")


def _json_int(path: str, dtype: str) -> str:
    d = f"try_variant_get(_json, '{path}', 'decimal(38,18)')"
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {dtype}) END"


def parse_rule_lines(lines: DataFrame, with_line: bool = False) -> DataFrame:
    """Check every rule line; accepted rows carry the command, rejected rows a reason.

    Columns: seq, received_at, accepted, reason, the command fields and, if asked for, the line. A line starting
    with ``{`` is JSON with enum names; any other line must have nine comma fields.
    """
    ops = " ".join(f"WHEN _t6 = '{sym}' THEN '{name}'" for sym, name in SYMBOL_OPERATORS.items())
    empty_list = "CAST(array() AS array<string>)"

    def as_list(c: str) -> str:
        return f"CASE WHEN {c} = '' THEN {empty_list} ELSE {_java_split_sql(c, '&')} END"

    staged = lines.selectExpr(
        "seq", "received_at", "line",
        "coalesce(startswith(line, '{'), false) AS _is_json",
        "CASE WHEN startswith(line, '{') THEN try_parse_json(line) END AS _json",
        f"CASE WHEN NOT coalesce(startswith(line, '{{'), false) THEN {_java_split_sql('line', ',')} END AS _f")
    staged = staged.selectExpr("*", "size(coalesce(_f, array())) AS _nf",
                               *[f"regexp_replace(get(_f, {i}), '[()]', '') AS _t{i}" for i in range(9)])
    text_id_ok = f"coalesce(_t0 RLIKE r'{INTEGER_TEXT}' AND try_cast(_t0 AS int) IS NOT NULL, false)"
    json_keys = "try_variant_get(_json, '$.groupingKeyNames', 'array<string>')"
    fields = {
        "parsed": ("coalesce(startswith(schema_of_variant(_json), 'OBJECT'), false)", "coalesce(_nf = 9, false)"),
        "rule_id": (_json_int("$.ruleId", "int"), f"CASE WHEN {text_id_ok} THEN try_cast(_t0 AS int) END"),
        "id_ok": (f"{_json_int('$.ruleId', 'int')} IS NOT NULL", text_id_ok),
        "rule_state": ("try_variant_get(_json, '$.ruleState', 'string')", "upper(_t1)"),
        "control_type": ("try_variant_get(_json, '$.controlType', 'string')", "CAST(NULL AS string)"),
        "grouping_keys": (f"coalesce({json_keys}, {empty_list})", as_list("_t2")),
        "keys_ok": (f"variant_get(_json, '$.groupingKeyNames', 'variant') IS NULL "
                    f"OR is_variant_null(variant_get(_json, '$.groupingKeyNames', 'variant')) "
                    f"OR {json_keys} IS NOT NULL", "true"),
        "unique_fields": (f"coalesce(try_variant_get(_json, '$.unique', 'array<string>'), {empty_list})",
                          as_list("_t3")),
        "aggregate_field": ("try_variant_get(_json, '$.aggregateFieldName', 'string')", "_t4"),
        "aggregator": ("try_variant_get(_json, '$.aggregatorFunctionType', 'string')", "upper(_t5)"),
        "limit_operator": ("try_variant_get(_json, '$.limitOperatorType', 'string')", f"CASE {ops} END"),
        "limit_value": ("try_variant_get(_json, '$.limit', 'decimal(38,6)')",
                        f"CASE WHEN _t7 RLIKE r'{DECIMAL_TEXT}' THEN try_cast(_t7 AS decimal(38,6)) END"),
        "window_minutes": (_json_int("$.windowMinutes", "int"),
                           f"CASE WHEN _t8 RLIKE r'{INTEGER_TEXT}' THEN try_cast(_t8 AS int) END"),
    }
    d = staged.selectExpr("seq", "received_at", "line", "_is_json",
                          *[f"CASE WHEN _is_json THEN {j} ELSE {t} END AS _{k}" for k, (j, t) in fields.items()])
    body = "_rule_state IN ('ACTIVE', 'PAUSE')"
    keys_valid = f"forall(_grouping_keys, k -> k IN ({_sql_list(PAYMENT_COLUMNS)}))"
    checks = [
        ("line IS NOT NULL AND line <> ''", "empty line"),
        ("_parsed", None),
        (f"_rule_state IN ({_sql_list(STATES)})", "unknown rule state"),
        (f"_rule_state <> 'CONTROL' OR _control_type IN ({_sql_list(CONTROLS)})", "unknown control type"),
        ("_rule_state = 'CONTROL' OR _id_ok", "missing or non-integer rule id"),
        (f"NOT {body} OR _aggregator IN ({_sql_list(AGGREGATORS)})", "unknown aggregator function"),
        (f"NOT {body} OR _limit_operator IN ({_sql_list(OPERATOR_NAMES)})", "unknown limit operator"),
        (f"NOT {body} OR _limit_value IS NOT NULL", "limit is not a number"),
        (f"NOT {body} OR _window_minutes > 0", "window minutes not a positive integer"),
        (f"NOT {body} OR _aggregate_field IN ({_sql_list(RULE_FIELDS)})", "unknown aggregate field"),
        (f"NOT {body} OR (_keys_ok AND {keys_valid})", "unknown grouping key"),
    ]
    whens = []
    for cond, msg in checks:
        text = msg and f"'{msg}'" or "CASE WHEN _is_json THEN 'malformed json' ELSE 'expected nine fields' END"
        whens.append(f"WHEN NOT coalesce({cond}, false) THEN {text}")
    d = d.selectExpr("*", f"CASE {' '.join(whens)} END AS reason").selectExpr("*", "reason IS NULL AS accepted")
    acc = "accepted"
    cmd = f"accepted AND {body}"
    keep = {
        "rule_id": f"{acc} AND (_rule_state <> 'CONTROL' OR _id_ok)",
        "rule_state": acc,
        "control_type": f"{acc} AND _rule_state = 'CONTROL'",
        "grouping_keys": cmd, "unique_fields": cmd, "aggregate_field": cmd, "aggregator": cmd,
        "limit_operator": cmd, "limit_value": cmd, "window_minutes": cmd,
    }
    return d.selectExpr("seq", "received_at", "accepted", "reason",
                        *[f"CASE WHEN {cond} THEN _{k} END AS {k}" for k, cond in keep.items()],
                        *(["line"] if with_line else []))


def rule_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule line, checked: commands for accepted lines, reasons for rejected ones."""
    return parse_rule_lines(read_table(spark, folder, "rule_feed"))


def rule_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`rule_commands`; rejected lines are also written, with reasons, to a quarantine folder."""
    parsed = parse_rule_lines(read_table(spark, folder, "rule_feed"), with_line=True)
    parsed.where(~F.col("accepted")).select("seq", "received_at", "reason", "line").write.mode("errorifexists").parquet(
        new_run_dir(spark, "rule-feed-rejected"))
    return parsed.drop("line")


# -- versions ------------------------------------------------------------------------------------

def versions_of(commands: DataFrame) -> DataFrame:
    """Versions of each rule with ``valid_from`` / ``valid_to`` and ``generation``.

    The command table is small and bounded by the feed, so its windows run on one task.
    """
    c = commands.where("accepted")
    dra = (F.col("rule_state") == "CONTROL") & (F.col("control_type") == "DELETE_RULES_ALL")
    closes = F.col("rule_state").isin("ACTIVE", "PAUSE", "DELETE")
    following = Window.orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    c = c.withColumn("_next_dra", F.min(F.when(dra, F.col("seq"))).over(following))
    same = (c.where(closes)
            .withColumn("_next_same", F.lead("seq").over(Window.partitionBy("rule_id").orderBy("seq")))
            .withColumn("_next_same_state", F.lead("rule_state").over(Window.partitionBy("rule_id").orderBy("seq"))))
    opened = same.where(F.col("rule_state").isin("ACTIVE", "PAUSE"))
    close_seq = F.least("_next_same", "_next_dra")
    kind = (F.when(close_seq.isNull(), F.lit(None))
            .when(F.col("_next_dra") == close_seq, F.lit("delete"))
            .when(F.col("_next_same_state") == "DELETE", F.lit("delete"))
            .otherwise(F.lit("overwrite")))
    v = opened.withColumn("_close_seq", close_seq).withColumn("_close_kind", kind)
    times = commands.select(F.col("seq").alias("_close_seq"), F.col("received_at").alias("valid_to"))
    v = v.join(times, "_close_seq", "left")
    by_rule = Window.partitionBy("rule_id").orderBy("seq")
    v = (v.withColumn("version", F.row_number().over(by_rule).cast("int"))
         .withColumn("generation", F.coalesce(
             F.sum(F.when(F.col("_close_kind") == "delete", 1).otherwise(0))
             .over(by_rule.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("int")))
    return v.select("rule_id", "version", "seq", "rule_state", "grouping_keys", "aggregate_field", "aggregator",
                    "limit_operator", "limit_value", "window_minutes", F.col("received_at").alias("valid_from"),
                    "valid_to", "generation", F.col("_close_seq").alias("close_seq"))


def rule_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each rule with the span of arrival time in which each is in force."""
    return versions_of(rule_commands(spark, folder)).drop("close_seq")


def clear_epochs(commands: DataFrame) -> DataFrame:
    """Spans of arrival time between CLEAR_STATE_ALL commands: ``epoch``, ``epoch_from``, ``epoch_to``."""
    clears = commands.where("accepted AND rule_state = 'CONTROL' AND control_type = 'CLEAR_STATE_ALL'")
    w = Window.orderBy("received_at", "seq")
    numbered = clears.select(F.row_number().over(w).cast("int").alias("epoch"), F.col("received_at").alias("epoch_from"))
    first = commands.sparkSession.createDataFrame([(0, None)], "epoch int, epoch_from timestamp")
    spans = first.unionByName(numbered)
    return spans.withColumn("epoch_to", F.lead("epoch_from").over(Window.orderBy("epoch")))


# -- fan-out -------------------------------------------------------------------------------------

def grouping_key(keys: Column) -> Column:
    """``{name=value;...}`` of the payment columns named in ``keys``; null prints as ``null``.

    Each name is turned into text only when a rule names it.
    """
    def text(c: str) -> Column:
        if c in ("event_time", "ingestion_time"):
            return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                                    F.col(c).cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss.SSS")
        return F.col(c).cast("string")

    def value(k: Column) -> Column:
        expr = F.lit(None).cast("string")
        for c in reversed(PAYMENT_COLUMNS):
            expr = F.when(k == c, text(c)).otherwise(expr)
        return F.coalesce(expr, F.lit("null"))

    pairs = F.transform(keys, lambda k: F.concat(k, F.lit("="), value(k)))
    return F.concat(F.lit("{"), F.array_join(pairs, ";"), F.lit("}"))


def rule_spans(versions: DataFrame, epochs: DataFrame) -> DataFrame:
    """Versions cut at the commands that clear all state: one row per version and epoch, in force from ``_from`` to before ``_to``.

    Each row has a number (``span``), one for the history it shares with others of its rule (``history``), the widest window
    of its rule, whether one of the rule's counts resets, and whether any evaluation can see payments that arrive in it (``seen``):
    those of a paused version count only if the rule is active again later.
    """
    per_rule = Window.partitionBy("rule_id", "generation")
    versions = (versions
                .withColumn("_bucket", F.max("window_minutes").over(per_rule).cast("long") * MINUTE_US)
                .withColumn("_sequential", F.max((F.col("aggregate_field") == COUNT_WITH_RESET_FIELD).cast("int"))
                            .over(per_rule) == 1))
    valid_from, valid_to, epoch_from, epoch_to = (F.unix_micros(c) for c in ("valid_from", "valid_to", "epoch_from", "epoch_to"))
    first = points_in_spans(versions, epochs, valid_from, epoch_from, epoch_to).withColumn("_from", F.col("valid_from"))
    later = points_in_spans(epochs, versions, epoch_from, valid_from, valid_to).where("epoch_from > valid_from").withColumn(
        "_from", F.col("epoch_from"))
    spans = first.unionByName(later).withColumn("_to", F.least("valid_to", "epoch_to")).where("_to is null or _from < _to")
    return (spans.withColumn("span", F.row_number().over(Window.orderBy("rule_id", "version", "epoch")))
            .withColumn("history", F.dense_rank().over(Window.orderBy("rule_id", "generation", "epoch")))
            .withColumn("seen", F.coalesce(F.max(F.when(F.col("rule_state") == "ACTIVE", F.col("_from"))).over(
                Window.partitionBy("history")) >= F.col("_from"), F.lit(False))))


def fan_out(payments: DataFrame, spans: DataFrame) -> DataFrame:
    """Each payment once per version in force at its arrival, with its grouping key and epoch.

    ``spans`` are those of :func:`rule_spans`. Read from a written table their size is known, and Spark
    broadcasts them only if they are small.
    """
    joined = points_in_spans(payments, spans, *[F.unix_micros(c) for c in ("ingestion_time", "_from", "_to")])
    return (joined.withColumn("grouping_key", grouping_key(F.col("grouping_keys")))
            .withColumn("paused", F.col("rule_state") == "PAUSE"))


def rule_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment copied once per rule version in force at its arrival, keyed by that rule's fields."""
    fo = fan_out(read_table(spark, folder, "payments"), _written_spans(spark, rule_commands(spark, folder)))
    return fo.select("transaction_id", "ingestion_time", "event_time", "rule_id", "version", "grouping_key", "paused")


def _written_spans(spark: SparkSession, commands: DataFrame) -> DataFrame:
    path = new_run_dir(spark, "rule-spans")
    versions, epochs = versions_of(commands).persist(), clear_epochs(commands).persist()
    rule_spans(versions, epochs).write.parquet(path)
    versions.unpersist()
    epochs.unpersist()
    return spark.read.parquet(path)


# -- evaluation ----------------------------------------------------------------------------------

def rule_value(frame_rows: Column, frame_n: Column, frame_sum: Column, frame_min: Column, frame_max: Column,
               aggregator: Column, field: Column) -> Column:
    """The rule's aggregate from frame aggregates of cents, as decimal(38,6)."""
    count_field = field.isin(COUNT_FIELD, COUNT_WITH_RESET_FIELD)

    def cents(c: Column) -> Column:
        return c.cast("decimal(38,0)") / F.lit(100)

    avg = F.round(frame_sum.cast("decimal(38,0)") / (frame_n * 100).cast("decimal(38,0)"), 6)
    amount = (F.when(frame_n == 0, F.lit(None))
              .when(aggregator == "SUM", cents(frame_sum))
              .when(aggregator == "MIN", cents(frame_min))
              .when(aggregator == "MAX", cents(frame_max))
              .when(aggregator == "AVG", avg))
    counted = F.when(frame_rows == 0, F.lit(None)).when(aggregator == "SUM", frame_rows).otherwise(F.lit(1))
    return F.when(count_field, counted.cast("decimal(38,6)")).otherwise(amount.cast("decimal(38,6)"))


def _frame_inputs(df: DataFrame, query: Column, window_minutes: Column) -> DataFrame:
    return (df.withColumn("_e", F.unix_micros("event_time"))
            .withColumn("_ing", F.unix_micros("ingestion_time"))
            .withColumn("_tid", F.col("transaction_id"))
            .withColumn("_v", (F.col("payment_amount") * 100).cast("long"))
            .withColumn("_query", query)
            .withColumn("_w", window_minutes.cast("long") * MINUTE_US))


PARTITION = ["rule_id", "generation", "epoch", "grouping_key"]
# A whole payment in the columns that frames are worked out from.
WHOLE_PAYMENT = ["_ing", "_tid", "_e", "_v", "payee_id", "beneficiary_id", "payment_type"]


def evaluate_rules(payments: DataFrame, spans: DataFrame, emit: str | None = None, resets: DataFrame | None = None) -> DataFrame:
    """Evaluate every payment for every active version in force: ``triggering_value`` and ``violated``.

    ``spans`` are those of :func:`rule_spans`, written to a table. With ``emit`` (a boolean column of ``payments``) only rows
    where it holds are evaluated and returned; the others serve as history. ``resets`` then holds the earlier alerts of rules
    whose counts reset, by ``PARTITION`` and arrival: what had arrived by then is forgotten.
    Payments are shuffled with the number of their span only, and get the rest of the rule afterwards.
    """
    fanned = fan_out(payments, spans.where("seen"))
    wanted = ~F.col("paused") & F.col(emit) if emit else ~F.col("paused")
    d = _frame_inputs(fanned, wanted, F.col("window_minutes"))
    keys, passthrough = ["history", "grouping_key"], ["span", "grouping_key", "_tid", "_e", "_ing", "_v"]
    parallel = trailing.trailing_frames(d.where(~F.col("_sequential")), keys, passthrough, "_w", "_bucket", WHOLE_PAYMENT)
    walked = d.where(F.col("_sequential"))
    if resets is not None:
        arrival = F.struct("ingestion_time", "transaction_id")
        last = resets.groupBy(*PARTITION).agg(F.max(arrival).alias("_forgotten"))
        walked = walked.join(last, PARTITION, "left").where(
            F.col(emit) | F.col("_forgotten").isNull() | (arrival > F.col("_forgotten"))).drop("_forgotten")
    seq_in = (walked
              .withColumn("_agg", F.col("aggregator"))
              .withColumn("_count_field", F.col("aggregate_field").isin(COUNT_FIELD, COUNT_WITH_RESET_FIELD))
              .withColumn("_op", F.col("limit_operator"))
              .withColumn("_limit", F.col("limit_value").cast("string"))
              .withColumn("_reset", F.col("aggregate_field") == COUNT_WITH_RESET_FIELD))
    sequential = trailing.sequential_frames(seq_in, keys, passthrough, "_w", WHOLE_PAYMENT).drop("_violated")
    frames = parallel.unionByName(sequential).join(spans.select(
        "span", "rule_id", "version", "generation", "epoch", "aggregator", "aggregate_field", "limit_operator", "limit_value"), "span")
    value = rule_value(F.col("frame_rows"), F.col("frame_n"), F.col("frame_sum"), F.col("frame_min"),
                       F.col("frame_max"), F.col("aggregator"), F.col("aggregate_field"))
    return (frames.withColumn("triggering_value", value)
            .withColumn("violated", limit_holds(F.col("triggering_value"), F.col("limit_operator"),
                                                F.col("limit_value")))
            .withColumn("transaction_id", F.col("_tid"))
            .withColumn("event_time", F.timestamp_micros("_e"))
            .withColumn("ingestion_time", F.timestamp_micros("_ing"))
            .withColumn("payment_amount", (F.col("_v").cast("decimal(20,0)") / 100).cast("decimal(18,2)")))


ALERT_COLUMNS = ["rule_id", "version", "grouping_key", "transaction_id", "event_time", "ingestion_time",
                 "payment_amount", "triggering_value", "limit_operator", "limit_value"]


def stored_evaluations(found: DataFrame, *more: str) -> DataFrame:
    """Evaluations as they are kept: the payment's event time and amount are stored with alerts only, the one output that shows them."""
    return found.select(*ALERT_COLUMNS, "violated", *more).withColumns(
        {c: F.when(F.col("violated"), F.col(c)) for c in ("event_time", "payment_amount")})


def turns(payments: DataFrame, spans: DataFrame) -> Iterator[DataFrame]:
    """The spans of :func:`rule_spans` in parts to evaluate one after the other: one part for few payments, at most one for each history."""
    histories = spans.where("seen").select("history").distinct().count()
    parts = max(1, min(histories, math.ceil(payments.count() / PAYMENTS_A_TURN)))
    for part in range(parts):
        yield spans.where(F.pmod("history", F.lit(parts)) == part)


def run_rules_engine(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Evaluate the rules over the payments and route each output to its own sink under ``out``:

    ``audit`` (every evaluation, Parquet), ``alerts`` (nested JSON messages, gzip), ``exports``
    (current-rules exports, JSON) and ``rejected_rules`` (rule lines that failed ingest, with
    reasons). Returns the alert rows.
    """
    commands = parse_rule_lines(read_table(spark, folder, "rule_feed"), with_line=True).persist()
    spans = _written_spans(spark, commands)
    payments = read_table(spark, folder, "payments")
    with shuffles_removed(spark):
        for turn, part in enumerate(turns(payments, spans)):
            found = stored_evaluations(evaluate_rules(payments, part))
            found.write.mode("append" if turn else "errorifexists").option("compression", "zstd").parquet(f"{out}/audit")
    alerts = spark.read.schema(found.schema).parquet(f"{out}/audit").where("violated").select(*ALERT_COLUMNS)
    alert_messages(alerts, spans).write.mode("errorifexists").option("compression", "gzip").text(f"{out}/alerts")
    exports = exports_of(commands, versions_of(commands))
    exports.select(F.to_json(F.struct("*")).alias("value")).write.mode("errorifexists").text(f"{out}/exports")
    commands.where(~F.col("accepted")).select("seq", "received_at", "reason", "line").write.mode("errorifexists").parquet(
        f"{out}/rejected_rules")
    commands.unpersist()
    return alerts


def rule_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts: each evaluation of an active rule whose trailing aggregate breaks its limit.

    The audit trail, the alert messages, the rule exports and the rejected rule lines are
    written to separate sinks of a fresh run folder on the way.
    """
    return run_rules_engine(spark, folder, new_run_dir(spark, "rules-engine"))


def rule_evaluation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One row per evaluation of an active rule on a payment, with its value and verdict."""
    ev = evaluate_rules(read_table(spark, folder, "payments"), _written_spans(spark, rule_commands(spark, folder)))
    return ev.select("rule_id", "version", "grouping_key", "transaction_id", "ingestion_time", "triggering_value",
                     "violated")


def alert_messages(alerts: DataFrame, spans: DataFrame) -> DataFrame:
    """Alerts as nested JSON records: rule, key, triggering payment and value.

    ``spans`` are those of :func:`rule_spans`, written to a table: Spark then knows if they are small, and leaves the alerts in place.
    """
    rule = F.struct(F.col("rule_id").alias("ruleId"), F.col("rule_state").alias("ruleState"),
                    F.col("grouping_keys").alias("groupingKeyNames"),
                    F.col("aggregate_field").alias("aggregateFieldName"),
                    F.col("aggregator").alias("aggregatorFunctionType"),
                    F.col("limit_operator").alias("limitOperatorType"), F.col("limit_value").alias("limit"),
                    F.col("window_minutes").alias("windowMinutes"))
    payment = F.struct(F.col("transaction_id").alias("transactionId"),
                       F.unix_millis("event_time").alias("eventTime"),
                       F.col("payment_amount").alias("paymentAmount"),
                       F.unix_millis("ingestion_time").alias("ingestionTimestamp"))
    versions = spans.select("rule_id", "version", "rule_state", "grouping_keys", "aggregate_field", "aggregator",
                            "window_minutes").dropDuplicates(["rule_id", "version"])
    joined = alerts.join(versions, ["rule_id", "version"])
    return joined.select(F.to_json(F.struct(F.col("rule_id").alias("ruleId"), rule.alias("violatedRule"),
                                            F.col("grouping_key").alias("key"), payment.alias("triggeringEvent"),
                                            F.col("triggering_value").alias("triggeringValue"))).alias("value"))


# -- exports and gauges --------------------------------------------------------------------------

VERSION_FIELDS = ["rule_id", "version", "rule_state", "grouping_keys", "aggregate_field", "aggregator",
                  "limit_operator", "limit_value", "window_minutes"]


def exports_of(commands: DataFrame, versions: DataFrame) -> DataFrame:
    exports = commands.where("accepted AND rule_state = 'CONTROL' AND control_type = 'EXPORT_RULES_CURRENT'")
    ex = exports.select(F.col("seq").alias("export_seq"), F.col("received_at").alias("export_time"))
    # An export and an opening or closing command never share a number.
    stored = points_in_spans(ex, versions, F.col("export_seq"), F.col("seq"), F.col("close_seq"), NUMBER_BITS)
    return stored.select("export_seq", "export_time", *VERSION_FIELDS)


def current_rules_export(spark: SparkSession, folder: str) -> DataFrame:
    """For each EXPORT_RULES_CURRENT command, the rules stored at that moment, active or paused."""
    commands = rule_commands(spark, folder)
    return exports_of(commands, versions_of(commands))


def stored_rule_count(spark: SparkSession, folder: str) -> DataFrame:
    """After each accepted command, how many rules are stored (active or paused)."""
    commands = rule_commands(spark, folder)
    versions = versions_of(commands).select(F.col("seq").alias("_open"), F.col("close_seq").alias("_close"))
    taken = commands.where("accepted").select("seq", "received_at")
    stored = points_in_spans(taken, versions, F.col("seq"), F.col("_open"), F.col("_close"), NUMBER_BITS).groupBy("seq").agg(
        F.count("*").alias("stored_rules"))
    return taken.join(stored, "seq", "left").select("seq", "received_at", F.coalesce("stored_rules", F.lit(0)).alias("stored_rules"))


def alert_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per second over one-minute tumbling windows of payment arrival time."""
    alerts = rule_alerts(spark, folder)
    counts = windows.window_counts(alerts, "ingestion_time", [], "60 seconds", None, "alerts")
    return counts.withColumn("alerts_per_second", F.col("alerts") / F.lit(60.0))


def rule_latency_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean latency from ingestion stamp to evaluation, per ten seconds of ingestion time.

    The evaluation time is the processing time of the run; in a live stream it is the
    micro-batch clock, so the gauge shows how far behind the feed the engine runs.
    """
    ev = rule_evaluation_audit(spark, folder).withColumn("_evaluated", F.current_timestamp())
    lat = (F.unix_micros("_evaluated") - F.unix_micros("ingestion_time")) / 1000.0
    return windows.window_agg(ev, "ingestion_time", [], "10 seconds",
                              [F.avg(lat).alias("avg_latency_ms"), F.count(F.lit(1)).alias("evaluations")])


def alerts_by_rule_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alerts, distinct alerted keys and alerted amount per rule (UTC days of arrival)."""
    alerts = rule_alerts(spark, folder)
    return (alerts.groupBy(utc_date(F.col("ingestion_time")).alias("day"), "rule_id")
            .agg(F.count(F.lit(1)).alias("alerts"), F.countDistinct("grouping_key").alias("distinct_keys"),
                 F.sum("payment_amount").cast("decimal(38,2)").alias("amount")))


def alert_incidents(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """Runs of alerts of one rule on one key without an hour's silence, all versions of the rule together."""
    alerts = rule_alerts(spark, folder).select(
        "rule_id", "grouping_key", "transaction_id", "payment_amount", F.unix_micros("ingestion_time").alias("at"))
    runs = sessions.with_session_start(alerts, ["rule_id", "grouping_key"], "at", gap_minutes * MINUTE_US)
    return runs.groupBy("rule_id", "grouping_key", "session_start").agg(
        F.max("at").alias("last"), F.count("*").alias("alerts"), F.count_distinct("transaction_id").alias("payments"),
        F.max("payment_amount").alias("max_amount")).select(
        "rule_id", "grouping_key", F.timestamp_micros("session_start").alias("first_alert"), F.timestamp_micros("last").alias("last_alert"),
        "alerts", "payments", "max_amount")


def payee_history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How far back payments must be kept so that no value of a rule changes: the widest window and the longest delay of this feed."""
    widest = rule_versions(spark, folder).where("rule_state = 'ACTIVE'").agg(
        F.coalesce(F.max("window_minutes").cast("long") * 60_000, F.lit(0)).alias("widest_window_ms"))
    delay = F.max(F.unix_micros("ingestion_time") - F.unix_micros("event_time"))
    late = read_table(spark, folder, "payments", ["event_time", "ingestion_time"]).agg(
        F.greatest(F.coalesce(F.ceil(delay / 1000), F.lit(0)), F.lit(0)).cast("long").alias("max_delay_ms"))
    return widest.withColumn("feed", F.lit("payments")).join(late.withColumn("feed", F.lit("payments")), "feed").select(
        "feed", "widest_window_ms", "max_delay_ms", (F.col("widest_window_ms") + F.col("max_delay_ms")).alias("retention_ms"))


# -- single-rule jobs over the payment history -----------------------------------------------------

def candidate_rule_backtest(spark: SparkSession, folder: str, limit: str = "2000", minutes: int = 60) -> DataFrame:
    """Payments that one candidate rule (per payee, SUM of amount over an hour, > limit) would alert on."""
    p = read_table(spark, folder, "payments")
    d = _frame_inputs(p, F.lit(True), F.lit(minutes)).withColumn("_bucket", F.lit(minutes * MINUTE_US).cast("long"))
    fr = trailing.trailing_frames(d, ["payee_id"], ["payee_id", "transaction_id", "ingestion_time", "event_time"],
                                  "_w", "_bucket", WHOLE_PAYMENT, want_minmax=False)
    value = F.when(F.col("frame_n") > 0, F.col("frame_sum").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    return (fr.withColumn("triggering_value", value)
            .where(F.col("triggering_value") > F.lit(limit).cast("decimal(38,2)"))
            .select("payee_id", "transaction_id", "ingestion_time", "event_time", "triggering_value"))


def payee_trailing_aggregates(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """For every payment, its payee's sum, count, min, max and mean over the trailing hour of arrived rows."""
    p = read_table(spark, folder, "payments")
    d = _frame_inputs(p, F.lit(True), F.lit(minutes)).withColumn("_bucket", F.lit(minutes * MINUTE_US).cast("long"))
    fr = trailing.trailing_frames(d, ["payee_id"], ["transaction_id", "ingestion_time", "payee_id", "event_time"],
                                  "_w", "_bucket", None)
    has = F.col("frame_n") > 0

    def cents(c: str, dtype: str) -> Column:
        return F.when(has, (F.col(c).cast("decimal(38,0)") / F.lit(100)).cast(dtype))

    avg = F.when(has, F.round(F.col("frame_sum").cast("decimal(38,0)") / (F.col("frame_n") * 100).cast("decimal(38,0)"), 6))
    return fr.select("transaction_id", "ingestion_time", "payee_id", "event_time",
                     cents("frame_sum", "decimal(38,2)").alias("sum_amount"),
                     F.col("frame_n").alias("n_payments"),
                     cents("frame_min", "decimal(18,2)").alias("min_amount"),
                     cents("frame_max", "decimal(18,2)").alias("max_amount"),
                     avg.cast("decimal(38,6)").alias("avg_amount"))


def payee_count_with_reset(spark: SparkSession, folder: str, minutes: int = 60, limit: int = 5) -> DataFrame:
    """Alert when a payee reaches ``limit`` distinct payments in the trailing span, then forget its history."""
    p = read_table(spark, folder, "payments")
    d = (_frame_inputs(p, F.lit(True), F.lit(minutes))
         .withColumn("_agg", F.lit("SUM")).withColumn("_count_field", F.lit(True))
         .withColumn("_op", F.lit("GREATER_EQUAL")).withColumn("_limit", F.lit(str(limit)))
         .withColumn("_reset", F.lit(True)))
    fr = trailing.sequential_frames(d, ["payee_id"], ["payee_id", "transaction_id", "ingestion_time", "event_time"],
                                    "_w", WHOLE_PAYMENT)
    return fr.where("_violated").select("payee_id", "transaction_id", "ingestion_time", "event_time",
                                        F.col("frame_rows").alias("payment_count"))


PAYEE_TRAILING_AGGREGATES_SQL = """
WITH r AS (
  SELECT *, CAST(payment_amount * 100 AS BIGINT) AS cents,
         row_number() OVER (ORDER BY ingestion_time, transaction_id, event_time,
                                     payment_amount NULLS LAST) AS rn
  FROM payments),
f AS (
  SELECT q.rn, any_value(q.transaction_id) AS transaction_id, any_value(q.ingestion_time) AS ingestion_time,
         any_value(q.payee_id) AS payee_id, any_value(q.event_time) AS event_time,
         sum(s.cents) AS sc, count(s.cents) AS n, min(s.payment_amount) AS mn, max(s.payment_amount) AS mx
  FROM r q JOIN r s
    ON s.payee_id = q.payee_id AND s.rn <= q.rn
   AND s.event_time >= q.event_time - INTERVAL 60 MINUTE AND s.event_time <= q.event_time
  GROUP BY q.rn)
SELECT transaction_id, ingestion_time, payee_id, event_time,
       CAST(CAST(sc AS DECIMAL(38,2)) / 100 AS DECIMAL(38,2)) AS sum_amount, n AS n_payments,
       mn AS min_amount, mx AS max_amount,
       CASE WHEN n > 0 THEN CAST(CAST((2 * sc * 10000 + n) // (2 * n) AS DECIMAL(38,6)) * 0.000001 AS DECIMAL(38,6))
       END AS avg_amount
FROM f
"""

CANDIDATE_RULE_BACKTEST_SQL = """
WITH h AS (SELECT DISTINCT * FROM payments),
f AS (
  SELECT q.payee_id, q.transaction_id, q.ingestion_time, q.event_time,
         (SELECT sum(s.payment_amount) FROM h s
           WHERE s.payee_id = q.payee_id
             AND (s.ingestion_time < q.ingestion_time
                  OR (s.ingestion_time = q.ingestion_time AND s.transaction_id <= q.transaction_id))
             AND s.event_time >= q.event_time - INTERVAL 60 MINUTE AND s.event_time <= q.event_time) AS v
  FROM payments q)
SELECT payee_id, transaction_id, ingestion_time, event_time, CAST(v AS DECIMAL(38,2)) AS triggering_value
FROM f WHERE v > 2000
"""
