"""Render the daily digest: a book's four leaderboards formatted as one chat message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    expr,
    format_string,
    lit,
    when,
)

from sectorflow.functions.dates import SLASH_DATE_FORMAT
from sectorflow.functions.expressions import literal, named_exprs
from sectorflow.functions.numbers import two_decimals_text
from sectorflow.operators.leaderboards import RATIO_METRIC, RETURN_METRIC

# Message templates and labels. Each metric maps to its title, column headers and horizontal rule width.
HEADLINE_TEMPLATE = "📊 %s モメンタムショートサマリー\n\n"
METRIC_LABELS = {
    RETURN_METRIC: ("騰落率", ("順位", "業種", "上昇率", "平均騰落率", "連続日数"), 46),
    RATIO_METRIC: (
        "売買代金5日平均/20日平均 比率",
        ("順位", "業種", "比率", "連続日数"),
        29,
    ),
}
SIDE_LABELS = {"top": "トップ5", "bottom": "ボトム5"}
SECTION_HEADER = "```業種別 {title}\n```{header}\n{rule}\n"
SECTION_FOOTER = "```\n"
SEPARATOR = " | "


def _format_entry() -> Column:
    counts = (
        expr(f"coalesce(string({column}), 'nan')") for column in ("advancers", "total")
    )
    breadth_text = format_string(
        "%s/%s (%s)", *counts, two_decimals_text("advance_ratio")
    )
    optional_breadth = when(expr(f"metric = {literal(RETURN_METRIC)}"), breadth_text)
    fields = [
        "place",
        "sector",
        optional_breadth,
        two_decimals_text("metric_value"),
        "streak",
    ]
    return concat(concat_ws(SEPARATOR, *fields), lit("\n"))


def _format_section(metric: str, side: str) -> Column:
    title, headers, rule_width = METRIC_LABELS[metric]
    section_header = SECTION_HEADER.format(
        title=title + SIDE_LABELS[side],
        header=SEPARATOR.join(headers),
        rule="-" * rule_width,
    )
    entries_sql = f"filter(entries, entry -> entry.metric = {literal(metric)} AND entry.side = {literal(side)})"
    return concat(
        lit(section_header),
        expr(f"array_join({entries_sql}.line, '')"),
        lit(SECTION_FOOTER),
    )


def render_messages(leaderboards: DataFrame) -> DataFrame:
    """Render the ``message`` text and its JSON ``payload`` for a chat webhook, per book and date."""
    headline = format_string(
        HEADLINE_TEMPLATE, date_format("trade_date", SLASH_DATE_FORMAT)
    )
    sections = [
        _format_section(metric, side)
        for metric in METRIC_LABELS
        for side in SIDE_LABELS
    ]
    return (
        leaderboards.withColumn("line", _format_entry())
        .groupBy("book_id", "trade_date")
        .agg(
            *named_exprs(
                entries="sort_array(collect_list(struct(place, metric, side, line)))"
            )
        )
        .select("book_id", "trade_date", concat(headline, *sections).alias("message"))
        .withColumn("payload", expr("to_json(struct(message AS content))"))
    )
