"""Format reports as numbered lines of text and export them to files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsweep.functions.frames import union_by_name
from seatsweep.functions.money import total_money
from seatsweep.functions.ordering import with_row_number
from seatsweep.functions.text import pad_right
from seatsweep.operators.overlaps import costliest_pair_first
from seatsweep.operators.reports import order_by_cost_desc, order_by_waste_desc

# Report line templates. Values are formatted as strings, so amounts are never cast to double.
IDLE_LINE = "[Sub #%s] %s team=%s cost=₹%s seats=%s idle=%s wasted=₹%s/mo"
IDLE_TOTAL_LINE = "--> Estimated total wasted spend: ₹%s/mo"
OVERLAP_LINE = "[Team %s] %s %s <-> %s combined=₹%s/mo"
TOTAL_SPEND_LINE = "Total monthly SaaS spend:   ₹%s"
FLAGGED_SPEND_LINE = "Already flagged for review: ₹%s"
FLAGGED_LINE = "[Sub #%s] %s team=%s cost=₹%s"
NOTHING_FOUND_LINE = "(none found)"
NOTHING_FLAGGED_LINE = "(none)"


def idle_lines(idle_report: DataFrame) -> DataFrame:
    """Format one line per row of the idle report, followed by the total wasted spend."""
    line = F.format_string(
        IDLE_LINE,
        *_subscription_label(),
        pad_right("monthly_cost", 8),
        "seats_purchased",
        "idle_seat_count",
        F.zeroifnull("estimated_wasted_spend"),
    )
    body = with_row_number(idle_report, "line_no", order_by_waste_desc())
    total_line = F.format_string(IDLE_TOTAL_LINE, total_money("estimated_wasted_spend"))
    footer = F.when(F.count("*") == 0, NOTHING_FOUND_LINE).otherwise(total_line)
    return _with_footer(body, line, footer)


def overlap_lines(overlap_report: DataFrame) -> DataFrame:
    """Format one line per pair of overlapping subscriptions."""
    line = F.format_string(
        OVERLAP_LINE,
        pad_right("team_id", 2),
        pad_right("category", 20),
        "tool_a",
        "tool_b",
        "combined_monthly_cost",
    )
    body = with_row_number(overlap_report, "line_no", costliest_pair_first())
    return _with_footer(body, line, F.when(F.count("*") == 0, NOTHING_FOUND_LINE))


def flagged_lines(summary: DataFrame, flagged_report: DataFrame) -> DataFrame:
    """Format a two-line spend summary, followed by one line per subscription under review."""
    header_lines = [
        F.format_string(TOTAL_SPEND_LINE, "total_monthly_spend"),
        F.format_string(FLAGGED_SPEND_LINE, "flagged_monthly_spend"),
    ]
    header = summary.select(
        F.posexplode(F.array(*header_lines)).alias("index", "line")
    ).select((F.col("index") + 1).cast("bigint").alias("line_no"), "line")
    start = len(header_lines) + 1
    line = F.format_string(FLAGGED_LINE, *_subscription_label(), "monthly_cost")
    body = with_row_number(flagged_report, "line_no", order_by_cost_desc(), start)
    footer = F.when(F.count("*") == 0, NOTHING_FLAGGED_LINE)
    return union_by_name([header, _with_footer(body, line, footer, start)])


def export_report(lines: DataFrame, path: str) -> DataFrame:
    """Write lines formatted by this module as UTF-8 files in a new directory, and return them.

    The lines are range-partitioned in report order, so the files are written in parallel and
    still preserve that order when read in filename order.
    """
    lines.select("line").write.text(path)
    return lines


def _subscription_label() -> list[Column]:
    return [
        pad_right("subscription_id", 3),
        pad_right("tool_name", 16),
        pad_right("team_id", 2),
    ]


def _with_footer(
    body: DataFrame, line: Column, footer: Column, start: int = 1
) -> DataFrame:
    """Format the body lines and append the ``footer`` aggregate unless it is null."""
    footer_df = body.agg((F.count("*") + start).alias("line_no"), footer.alias("line"))
    return union_by_name(
        [body.select("line_no", line.alias("line")), footer_df.dropna(subset=["line"])]
    )
