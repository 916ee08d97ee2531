"""Play counts per listener and genre, updated incrementally as plays and tags arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listenlake.execution import run_concurrently
from listenlake.operators.genres import with_genres
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import explode_artist_ids, flatten_plays
from listenlake.storage.scratch import cached, materialize, workspace
from listenlake.storage.warehouse import Warehouse
from listenlake.streaming import runner
from listenlake.streaming.artist_tags import ARTIST_TAGS, apply_lookups
from listenlake.streaming.results import ResultTable
from listenlake.tables import ARTIST_GENRES, ARTIST_LOOKUPS, Table

_METRIC_FIELDS = {"play_count": "bigint", "last_played_at": "timestamp"}

LISTENER_GENRES = Table(
    "listener_genres",
    {"listener_id": "bigint", "genre": "string", **_METRIC_FIELDS},
    key=("listener_id", "genre"),
)
# Per-batch play totals by artist lineup. Tags are not stored, so rows stay valid when tags change.
LINEUP_PLAYS = Table(
    "lineup_plays",
    {
        "listener_id": "bigint",
        "artist_ids": "array<string>",
        "batch_id": "bigint",
        **_METRIC_FIELDS,
    },
)
_EFFECTIVE_LOOKUPS = replace(ARTIST_TAGS, name="listener_genres_lookups")


def follow_listener_genres(
    raw_plays: DataFrame, lookups: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``LISTENER_GENRES`` and the warehouse tag table in ``folder``.

    Plays usually arrive before the artist's tags. Each batch therefore recomputes counts from the
    lineup totals for listeners with plays in the batch and for listeners who have ever played an
    artist looked up in the batch.
    """
    warehouse = Warehouse(raw_plays.sparkSession, folder)
    result_table = ResultTable(warehouse.spark, folder, LISTENER_GENRES)
    cache = ResultTable(warehouse.spark, folder, _EFFECTIVE_LOOKUPS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_plays = batch.where("lookup_id IS NULL").withColumn("play_count", F.lit(1))
        lineup_totals = _aggregate_play_metrics(new_plays, "artist_ids").withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        new_lookups = batch.where("lookup_id IS NOT NULL").select(
            *ARTIST_LOOKUPS.columns
        )
        with cached(batch), workspace(warehouse.spark) as scratch_dir:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.append(LINEUP_PLAYS, lineup_totals),
                lambda: apply_lookups(warehouse, cache, new_lookups, batch_id),
            )
            history = warehouse.read(LINEUP_PLAYS)
            listener_artists = history.select("listener_id", explode_artist_ids())
            retagged = join_dimension(
                listener_artists, new_lookups.select("artist_id"), "artist_id", "semi"
            )
            affected_listeners = retagged.select("listener_id").union(
                new_plays.select("listener_id")
            )
            affected_listeners = materialize(
                affected_listeners.distinct(), f"{scratch_dir}/listeners"
            )

            # Deduplicate, because a replayed batch appends the same rows again.
            affected_history = join_dimension(
                history, affected_listeners, "listener_id", "left_semi"
            ).distinct()
            tagged = with_genres(
                _aggregate_play_metrics(affected_history, "artist_ids"),
                warehouse.read(ARTIST_GENRES),
            )
            counts = _aggregate_play_metrics(
                tagged.withColumn("genre", F.explode("genres")), "genre"
            )
            result_table.upsert(
                batch_id,
                counts,
                removed=result_table.read(batch_id, among=affected_listeners),
            )

    plays = flatten_plays(raw_plays).selectExpr(
        "listener_id", "artist_ids", "played_at AS last_played_at"
    )
    events = plays.unionByName(lookups, allowMissingColumns=True)
    return runner.start(
        events, process_batch, f"{folder}/checkpoints/{LISTENER_GENRES.name}", every
    )


def _aggregate_play_metrics(df: DataFrame, group_column: str) -> DataFrame:
    return df.groupBy("listener_id", group_column).agg(
        F.sum("play_count").alias("play_count"),
        F.max("last_played_at").alias("last_played_at"),
    )
