"""Completeness and timeliness reports for daily extracts and the live message feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count, expr, posexplode, struct

from hazemill.functions import clock
from hazemill.operators.joins import Lookup
from hazemill.operators.profiles import cross_join_dates
from hazemill.operators.readings import parse_valid_readings
from hazemill.rules import DAILY_RUN_HOUR, GRACE_HOURS
from hazemill.schema import MEASURES
from hazemill.sources import extracts
from hazemill.storage.scratch import checkpoint

_READING_KEYS = ["station_id", "timestamp"]
_OUTCOME_CONDITIONS = {
    "feed_only": "not in_extracts",
    "extract_only": "not in_feed",
    "conflicting": "conflicts",
    "agreeing": "in_feed and in_extracts and not conflicts",
    "pm25_recoverable": "recoverable",
}


def delivery_timeliness(
    deliveries: DataFrame,
    stations: DataFrame,
    period: clock.Period,
    due_hour: int = DAILY_RUN_HOUR,
) -> DataFrame:
    """Classify the extract for each district and date as on_time, late or missing.

    An extract is due at ``due_hour`` the next day. One is expected for each date in the period from
    every district with a registered station. Extracts for other dates are reported but not required.
    """
    expected_df = cross_join_dates(stations.select("district_id").distinct(), period)
    arrivals_df = deliveries.selectExpr(
        "district_id", "extract_date as date", "delivered_at"
    )
    arrivals_df = arrivals_df.unionByName(expected_df, allowMissingColumns=True)
    delay = col("first_delivered_at") - clock.timestamp_at_hour(
        "date + 1", str(due_hour)
    )
    status_sql = "case when files = 0 then 'missing' when delay > 0 then 'late' else 'on_time' end"
    return (
        arrivals_df.groupBy("district_id", "date")
        .agg(
            count("delivered_at").alias("files"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
        .withColumn("delay", clock.interval_to_seconds(delay))
        .selectExpr(
            "* except (delay)",
            f"{status_sql} as status",
            "if(delay < 0, 0, delay) / 3600 as hours_late",
        )
    )


def feed_latency(messages: DataFrame, grace_hours: int = GRACE_HOURS) -> DataFrame:
    """Compute message counts, duplicate counts and event-to-arrival latency per station.

    An ``early`` message arrived before its event time, which suggests clock skew. Messages without
    a valid timestamp are counted but have a null delay.
    """
    deduplicated_df = messages.groupBy(
        "message_id", "station_id", "timestamp", "received_at"
    ).count()
    return (
        deduplicated_df.withColumn(
            "delay",
            clock.interval_to_seconds(col("received_at") - clock.parse_timestamp()),
        )
        .groupBy("station_id")
        .agg(
            count("*").alias("messages"),
            expr("sum(count - 1) as copies"),
            expr(f"count_if(delay > {grace_hours * 3600}) as late"),
            expr("count_if(delay < 0) as early"),
            expr("avg(delay) / 60 as avg_delay_minutes"),
            expr("max(delay) / 60 as max_delay_minutes"),
        )
    )


def _get_latest_extract_lines(deliveries: DataFrame) -> DataFrame:
    """Return the accepted lines of each station-day's latest file, with timestamps parsed."""
    accepted_df = extracts.select_accepted(
        extracts.parse_deliveries(deliveries), "file_name"
    )
    delivery_lookup = Lookup(
        deliveries.select("file_name", "delivered_at"), ["file_name"]
    )
    lines_df = checkpoint(
        delivery_lookup.attach(
            parse_valid_readings(accepted_df, "station_id")
        ).withColumns(
            {"date": clock.date_of(), "origin": struct("delivered_at", "file_name")}
        )
    )
    join_keys = ["station_id", "date"]
    latest_lookup = Lookup(
        lines_df.groupBy(*join_keys).agg(F.max("origin").alias("newest")), join_keys
    )
    return latest_lookup.attach(lines_df, "inner").filter("origin = newest")


def _compare_ranges(readings: DataFrame) -> DataFrame:
    """Flag each reading with ``in_feed``, ``in_extracts``, ``conflicts`` and ``recoverable``.

    Compares only the min and max of each measure per source. ``conflicts`` is null when those all
    match but values between them could still differ.
    """
    source_filters = {"fed": "is_fed", "extracted": "not is_fed"}
    agg_exprs = [
        f"count_if({condition}) as {source}"
        for source, condition in source_filters.items()
    ] + [
        f"{agg}(if({condition}, {m}, null)) as {source}_{agg}_{m}"
        for source, condition in source_filters.items()
        for agg in ("min", "max")
        for m in MEASURES
    ]
    ranges_differ_sql = " or ".join(
        f"fed_min_{m} != extracted_min_{m} or fed_max_{m} != extracted_max_{m}"
        for m in MEASURES
    )
    values_vary_sql = " or ".join(f"fed_min_{m} < extracted_max_{m}" for m in MEASURES)
    return (
        readings.groupBy(*_READING_KEYS)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *_READING_KEYS,
            "fed > 0 as in_feed",
            "extracted > 0 as in_extracts",
            f"""case when {ranges_differ_sql} then true
                     when greatest(fed, extracted) > 2 and ({values_vary_sql}) then null
                     else false end as conflicts""",
            "fed_min_pm25 is not null and extracted_min_pm25 is null as recoverable",
        )
    )


def _compare_values(readings: DataFrame) -> DataFrame:
    """Compute the flags of :func:`_compare_ranges` exactly, by shuffling one row per value."""
    # Each distinct value of a reading gets a bitmask per source, with a bit for every measure it
    # appears in. This compares value sets of any size without collecting them.
    presence_bit = 1 << len(MEASURES)
    pm25_bit = 1 << MEASURES.index("pm25")
    mask_sql = f"{presence_bit} | if(value is null, 0, shiftleft(1, place))"
    mask_exprs = (
        f"if(is_fed, {mask_sql}, 0) as fed",
        f"if(is_fed, 0, {mask_sql}) as extracted",
    )
    mask_aggs = [bit_or(source).alias(source) for source in ("fed", "extracted")]
    return (
        readings.select("*", posexplode(array(*MEASURES)).alias("place", "value"))
        .selectExpr(*_READING_KEYS, "value", *mask_exprs)
        .groupBy(*_READING_KEYS, "value")
        .agg(*mask_aggs)
        .groupBy(*_READING_KEYS)
        .agg(*mask_aggs, expr("bit_or(fed ^ extracted) as uneven"))
        .selectExpr(
            *_READING_KEYS,
            "fed != 0 as in_feed",
            "extracted != 0 as in_extracts",
            f"(uneven & fed & extracted & {presence_bit - 1}) != 0 as conflicts",
            f"(fed & ~extracted & {pm25_bit}) != 0 as recoverable",
        )
    )


def _count_outcomes(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    grouped = readings.groupBy("station_id", clock.date_of().alias("date"), *extra_keys)
    return grouped.agg(
        *(
            expr(f"count_if({condition}) as {name}")
            for name, condition in _OUTCOME_CONDITIONS.items()
        )
    )


def feed_extract_reconciliation(
    messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Count feed-only, extract-only, conflicting and agreeing readings per station-day.

    Readings are counted once per station and valid timestamp. The sources conflict if both have
    values for a measure and the value sets differ. ``pm25_recoverable`` counts readings with PM2.5
    in the feed only. Only the latest extract for each station-day is used.
    """
    feed_df = parse_valid_readings(messages, "station_id").selectExpr(
        *_READING_KEYS, *MEASURES, "true as is_fed"
    )
    combined_df = feed_df.union(
        _get_latest_extract_lines(deliveries).selectExpr(
            *_READING_KEYS, *MEASURES, "false"
        )
    )
    # A reading unresolved by the range check keeps its own row and falls back to exact comparison.
    unresolved_ts = expr("if(conflicts is null, timestamp, null) as open_at")
    counts_df = checkpoint(_count_outcomes(_compare_ranges(combined_df), unresolved_ts))
    resolved_df = counts_df.filter("open_at is null").drop("open_at")
    unresolved_keys_df = counts_df.filter("open_at is not null").selectExpr(
        "station_id", "open_at as timestamp"
    )
    unresolved_lookup = Lookup(unresolved_keys_df, _READING_KEYS)
    if unresolved_lookup.is_empty():
        return resolved_df
    candidates_df = (
        combined_df
        if unresolved_lookup.is_broadcast()
        else unresolved_lookup.split(combined_df)[0]
    )
    compared_df = _compare_values(unresolved_lookup.attach(candidates_df, "left_semi"))
    grouped = resolved_df.unionByName(_count_outcomes(compared_df)).groupBy(
        "station_id", "date"
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in _OUTCOME_CONDITIONS))
