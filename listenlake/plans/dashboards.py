"""Build per-listener dashboards for a period and write one table per panel."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.operators.periods import Period, with_local_time
from listenlake.reports import dashboard
from listenlake.storage.scratch import materialize

_GROUP_KEY = ["listener_id"]
_PANEL_COLUMNS = [
    "listener_id",
    "played_at",
    "played_at_local",
    "played_date_local",
    "hour_local",
    "track_id",
    "track_name",
    "artist_ids",
    "artist_names",
    "album_name",
]
_SUMMARY_METRICS = ["total_plays", "unique_tracks", "unique_artists"]
_TOP_LIST_NAMES = {
    "top_tracks": "track_name",
    "top_artists": "artist_name",
    "top_genres": "genre",
}


def write_dashboards(
    plays: DataFrame,
    zones: str | DataFrame,
    artist_genres: DataFrame,
    period: Period | None,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Write the panels for all listeners to a new directory and return them keyed by name.

    ``zones`` is a time zone name or the listeners table. Plays are filtered to ``period`` once and
    reused by every panel except the date bounds. If ``period`` is None, the full history is used.
    """
    period_plays = materialize(
        with_local_time(plays, zones, period).select(*_PANEL_COLUMNS)
    )
    panels = {
        "date_bounds": dashboard.date_bounds(with_local_time(plays, zones), _GROUP_KEY),
        "summary": dashboard.period_summary(period_plays, _GROUP_KEY),
        "daily": dashboard.period_daily(period_plays, _GROUP_KEY),
        "hourly": dashboard.period_hourly(period_plays, _GROUP_KEY),
        "top_tracks": dashboard.top_tracks(period_plays, by=_GROUP_KEY),
        "top_artists": dashboard.top_artists(period_plays, by=_GROUP_KEY),
        "top_genres": dashboard.top_genres(period_plays, artist_genres, by=_GROUP_KEY),
        "recent_plays": dashboard.recent_plays(
            period_plays, artist_genres, by=_GROUP_KEY
        ),
    }
    writes = (
        partial(materialize, df, f"{output_dir}/{name}") for name, df in panels.items()
    )
    return dict(zip(panels, run_concurrently(plays.sparkSession, *writes), strict=True))


def build_overview(panels: dict[str, DataFrame]) -> DataFrame:
    """Return one row per listener with date bounds, summary metrics and top-N name lists."""
    df = panels["date_bounds"].join(
        panels["summary"].select(*_GROUP_KEY, *_SUMMARY_METRICS), _GROUP_KEY, "left"
    )
    df = df.fillna(0, _SUMMARY_METRICS)
    for panel, name_column in _TOP_LIST_NAMES.items():
        ranked_names = F.sort_array(F.collect_list(F.struct("position", name_column)))[
            name_column
        ]
        top_lists = panels[panel].groupBy(*_GROUP_KEY).agg(ranked_names.alias(panel))
        df = df.join(top_lists, _GROUP_KEY, "left").withColumn(
            panel, F.coalesce(panel, F.array())
        )
    return df


def flatten_panels(panels: dict[str, DataFrame]) -> DataFrame:
    """Return chart metrics in long format: ``panel``, ``position``, ``label`` and ``value``.

    Each row also includes the listener's first and last play dates.
    """

    def to_long(
        panel: str, df: DataFrame, label: str, value: str = "play_count"
    ) -> DataFrame:
        columns = (
            f"'{panel}' AS panel",
            "position",
            f"{label} AS label",
            f"{value} AS value",
        )
        return df.selectExpr(*_GROUP_KEY, *columns)

    def with_position(df: DataFrame, order_by: str) -> DataFrame:
        # Window partitions stay small: each listener has at most one row per date or hour.
        window = Window.partitionBy(*_GROUP_KEY).orderBy(order_by)
        return df.withColumn("position", F.row_number().over(window))

    bounds = panels["date_bounds"].toDF(*_GROUP_KEY, "period_start", "period_end")
    metrics = (
        bounds.join(panels["summary"], _GROUP_KEY, "left")
        .unpivot(_GROUP_KEY, _SUMMARY_METRICS, "figure", "amount")
        .withColumn(
            "position",
            F.array_position(F.lit(_SUMMARY_METRICS), F.col("figure")).cast("int"),
        )
    )
    panel_dfs = [
        to_long("summary", metrics, "figure", "zeroifnull(amount)"),
        to_long(
            "day",
            with_position(panels["daily"], "played_date_local"),
            "string(played_date_local)",
        ),
        to_long(
            "hour",
            with_position(panels["hourly"], "hour_local"),
            "lpad(hour_local, 2, '0')",
        ),
        to_long("track", panels["top_tracks"], "track_name"),
        to_long("artist", panels["top_artists"], "artist_name"),
        to_long("genre", panels["top_genres"], "genre"),
    ]
    return bounds.join(reduce(DataFrame.union, panel_dfs), _GROUP_KEY)
