"""Data quality audits of input files, cleaning rules, and changes between downloads."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when, year

from curbcast.functions.aggregates import sum_columns
from curbcast.functions.clock import hours_between, month_start
from curbcast.functions.digests import row_digest
from curbcast.functions.parsing import prevent_inlining
from curbcast.model import DEFAULT_RULES, Rules
from curbcast.operators.nearest import with_neighbours
from curbcast.operators.quantiles import exact_quantiles
from curbcast.plans.trips import with_rates, with_start_time
from curbcast.plans.weather import count_reports
from curbcast.sources.csv_files import SUFFIX, CsvSchema, split_cells
from curbcast.sources.scratch import materialize_lookup, materialize

# Floating-point tolerance: a rate counts as capped only if it exceeds its cap by more than this.
_CAP_MARGIN = 0.0001


def validate_lines(lines: DataFrame, folder: str, schema: CsvSchema) -> DataFrame:
    """Validate each archived line of a delivery against its schema.

    Adds `folder`; `is_read`, whether the line's file is ingested; `header_ok` on header lines; `is_data`;
    and `reason`, a comma-separated list of a data line's errors (`short`, `long`, `bad_cell`), empty if none.
    """
    is_read = col("file_path").startswith(f"{folder}/") & col("file_path").endswith(
        SUFFIX
    )
    text = col("line_text")
    parsed_lines = lines.select(
        lit(folder).alias("folder"),
        "*",
        is_read.alias("is_read"),
        (is_read & (col("line_no") > 1) & text.rlike(r"[^\x00- ]")).alias("is_data"),
        prevent_inlining(when(is_read, split_cells(text))).alias("cells"),
    ).selectExpr(
        "*",
        "size(cells) AS cell_count",
        f"struct({', '.join(schema.cell_texts('cells'))}) AS texts",
    )

    header_ok = col("cells") == lit(schema.columns)
    cast_failures = [
        (col("texts")[name] != "") & value.isNull()
        for name, value in schema.typed_cells("texts.").items()
    ]
    checks = {
        "short": col("cell_count") < len(schema.columns),
        "long": col("cell_count") > len(schema.names),
        "bad_cell": reduce(operator.or_, cast_failures, lit(False)),
    }
    reason = concat_ws(
        ",", *[when(col("is_data") & failed, name) for name, failed in checks.items()]
    )
    result_columns = {
        "header_ok": when(col("line_no") == 1, header_ok),
        "reason": reason,
    }
    return parsed_lines.withColumns(result_columns).drop("cells", "cell_count", "texts")


def filter_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their location and failure reason."""
    return validated_lines.filter("reason != ''").select(
        "folder", "file_path", "line_no", "reason", "line_text"
    )


def summarize_files(validated_lines: DataFrame) -> DataFrame:
    """Return the header check and error counts per file, with nulls for files that aren't ingested."""
    aggregates = {
        "header_ok": "coalesce(any(header_ok), false)",
        "data_rows": "count_if(is_data)",
        "short_rows": "count_if(contains(reason, 'short'))",
        "long_rows": "count_if(contains(reason, 'long'))",
        "bad_cell_rows": "count_if(contains(reason, 'bad_cell'))",
        "faulty_rows": "count_if(reason != '')",
    }
    return validated_lines.groupBy("folder", "file_path", "is_read").agg(
        *[
            expr(f"if(is_read, {sql}, NULL) AS {name}")
            for name, sql in aggregates.items()
        ]
    )


def summarize_rule_outcomes(
    trips: DataFrame, reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count dropped trips by reason, and used trips with missing or capped values, per file year and company."""
    covered_hours = materialize_lookup(
        count_reports(reports).withColumnRenamed("timernd", "startrnd"), "covered-hours"
    )
    outcome = f"""CASE WHEN trip_tot IS NULL THEN 'no_total'
                       WHEN trip_tot >= {rules.max_total}D THEN 'over_limit'
                       WHEN startrnd IS NULL THEN 'bad_time'
                       WHEN reports IS NULL THEN 'no_weather' ELSE 'used_rows' END"""
    outcomes = ["no_total", "over_limit", "bad_time", "no_weather", "used_rows"]
    quality_checks = {
        "no_area": "comm_pick IS NULL",
        "no_cab": "taxi IS NULL",
        "default_permile": "raw_permile IS NULL",
        "default_permin": "raw_permin IS NULL",
        "capped_permile": f"raw_permile > {rules.per_mile.cap + _CAP_MARGIN}D",
        "capped_permin": f"raw_permin > {rules.per_minute.cap + _CAP_MARGIN}D",
    }
    return (
        with_rates(with_start_time(trips), rules)
        .join(covered_hours, "startrnd", "left")
        .withColumn("outcome", expr(outcome))
        .groupBy("file_year", "company")
        .agg(
            count("*").alias("raw_rows"),
            *[expr(f"count_if(outcome = '{name}') AS {name}") for name in outcomes],
            *[
                expr(f"count_if(outcome = 'used_rows' AND {cond}) AS {name}")
                for name, cond in quality_checks.items()
            ],
        )
    )


def cap_quantiles(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact upper quantiles per file year of all billed totals, and of uncapped rates of non-outlier trips."""
    is_under_limit = f"trip_tot < {rules.max_total}D"
    values = with_rates(trips, rules).selectExpr(
        "file_year",
        "double(trip_tot) AS trip_tot",
        f"if({is_under_limit}, raw_permile, NULL) AS permile",
        f"if({is_under_limit}, raw_permin, NULL) AS permin",
    )
    unpivoted = values.unpivot(
        "file_year", ["trip_tot", "permile", "permin"], "metric", "value"
    )
    probabilities = {"q50": 0.5, "q95": 0.95, "q99": 0.99, "q999": 0.999}
    return exact_quantiles(unpivoted, ["file_year", "metric"], "value", probabilities)


def diff_reload(trips: DataFrame, download: DataFrame) -> DataFrame:
    """Return the ids whose set of distinct rows differs between a download and the stored years it would replace."""
    years = materialize_lookup(download.select("file_year").distinct(), "file-years")
    old = trips.join(years, "file_year", "semi").select(
        "id", row_digest(trips).alias("row"), lit(True).alias("old")
    )
    new = download.select(
        "id", row_digest(download).alias("row"), lit(False).alias("old")
    )
    change_type = "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change"
    return (
        old.unionByName(new)
        .groupBy("id", "row")
        .agg(expr("count_if(old) AS old_rows"), expr("count_if(NOT old) AS new_rows"))
        .groupBy("id")
        .agg(
            expr("any(old_rows = 0 OR new_rows = 0) AS differs"),
            *sum_columns(["old_rows", "new_rows"]),
        )
        .filter("differs")
        .selectExpr("id", change_type, "old_rows", "new_rows")
    )


def download_completeness(trips: DataFrame, download: DataFrame) -> DataFrame:
    """Compute the fraction of a later download's trip ids already present in `trips`, per month and company."""
    final_trips = with_start_time(download).filter("startrnd IS NOT NULL")
    known_ids = trips.select("id", lit(True).alias("known")).distinct()
    return (
        final_trips.select("id", month_start("startrnd").alias("month"), "company")
        .distinct()
        .join(known_ids, "id", "left")
        .groupBy("month", "company")
        .agg(count("*").alias("final_trips"), count("known").alias("known_trips"))
        .withColumn("completeness", expr("known_trips / final_trips"))
    )


def _add_hours(time_column: str, hours: int) -> Column:
    return expr(f"{time_column} + INTERVAL {hours} HOUR")


def find_coverage_gaps(rides: DataFrame, reports: DataFrame) -> DataFrame:
    """Find gaps in hourly weather coverage between the first and last report, and the rides dropped in each.

    Missing hours are never enumerated. Each hour with rides, and the hour after each report, is matched to
    its previous and next report. Hours strictly between two reports are then grouped by that pair.
    """
    marker_hours = count_reports(reports).selectExpr(
        "stack(2, timernd, timernd, timernd + INTERVAL 1 HOUR, NULL) AS (startrnd, covered)"
    )
    hours = (
        rides.filter("startrnd IS NOT NULL")
        .select("startrnd", "total")
        .unionByName(marker_hours, allowMissingColumns=True)
        .groupBy("startrnd")
        .agg(
            F.max("covered").alias("covered"),
            count("total").alias("lost_rides"),
            expr("coalesce(sum(total), 0) AS lost_revenue"),
        )
    )
    return (
        with_neighbours(
            materialize(hours, "hours"), "startrnd", "covered", cell=year("startrnd")
        )
        .filter("below < startrnd AND startrnd < above")
        .groupBy(
            _add_hours("below", 1).alias("first_hour"),
            _add_hours("above", -1).alias("last_hour"),
            (hours_between(col("below"), col("above")) - 1).alias("hours"),
        )
        .agg(*sum_columns(["lost_rides", "lost_revenue"]))
    )
