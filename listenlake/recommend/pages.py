"""Per-listener recommendation pages: all shelves (sections), with item names and explanations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.execution import run_concurrently
from listenlake.operators.joins import join_dimension
from listenlake.operators.plays import read_plays
from listenlake.operators.ranking import first_per_key
from listenlake.recommend import history, tags
from listenlake.storage.scratch import materialize, workspace
from listenlake.storage.warehouse import Warehouse, read_table
from listenlake.tables import ARTIST_GENRES, ARTISTS, RAW_PLAYS, Table

PAGES = Table(
    "recommendation_pages",
    {
        "listener_id": "bigint",
        "shelf": "string",
        "kind": "string",
        "position": "int",
        "item_id": "string",
        "item_name": "string",
        "reason": "string",
        "explanation": "string",
    },
    key=("listener_id", "shelf", "kind", "position"),
    versioned=True,
)

# Explanation shown under each item, keyed by shelf; %s is replaced with the reason.
EXPLANATION_TEMPLATES = {
    "listen_again": "A favourite that you have not played for %s days.",
    "unheard_albums": "You often play %s, but have not heard this album yet.",
    "recommend_artists_by_tags": "Its genres resemble those of %s, whom you often play.",
    "recommend_albums_by_tags": "A popular album in %s, your main genre.",
}


def publish_pages(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write all listeners' pages as a new table version in ``output_dir`` and return the table."""
    warehouse = Warehouse(spark, output_dir)
    recommendations = _union_recommendations(
        read_plays(spark, data_dir), read_table(spark, data_dir, ARTIST_GENRES)
    )
    names = item_names(
        read_table(spark, data_dir, RAW_PLAYS), read_table(spark, data_dir, ARTISTS)
    )
    with workspace(spark) as work_dir:
        warehouse.replace(
            PAGES,
            _with_explanations(
                recommendations, materialize(names, f"{work_dir}/names")
            ),
        )
    return warehouse.read(PAGES)


def item_names(raw_plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the last played ``item_name`` per ``kind`` and ``item_id``, else the cached name."""
    items_sql = """inline(concat(
        array(struct('track' AS kind, track_id AS item_id, track.name AS item_name),
              struct('album' AS kind, track.album.id AS item_id, track.album.name AS item_name)),
        transform(coalesce(track.artists, array()),
                  one -> struct('artist' AS kind, one.id AS item_id, one.name AS item_name))))"""
    played = raw_plays.selectExpr(
        items_sql, "false AS is_cached", "-unix_micros(played_at) AS age"
    )
    cached = artists.selectExpr("'artist'", "artist_id", "artist_name", "true", "0L")
    order = ["is_cached", "age", "item_name"]
    latest = first_per_key(played.union(cached).dropna(), ["kind", "item_id"], order)
    return latest.select("kind", "item_id", "item_name")


def _union_recommendations(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Union all recommendations into a common schema with ``cause`` and ``cause_kind`` columns."""

    def align_schema(shelf_name: str, df: DataFrame, *expressions: str) -> DataFrame:
        projected = df.selectExpr(
            "listener_id", f"'{shelf_name}'", "position", *expressions
        )
        return projected.toDF(
            *PAGES.key[:2], "position", "kind", "item_id", "cause_kind", "cause"
        )

    listen_again, unheard_albums, similar_artists, genre_albums = run_concurrently(
        plays.sparkSession,
        lambda: history.listen_again(plays),
        lambda: history.unheard_albums(plays),
        lambda: tags.recommend_artists_by_tags(plays, artist_genres),
        lambda: tags.recommend_albums_by_tags(plays, artist_genres),
    )
    shelf_specs = [
        (listen_again, "kind", "item_id", "'days'", "string(days_since)"),
        (unheard_albums, "'album'", "album_id", "'artist'", "artist_id"),
        (similar_artists, "'artist'", "artist_id", "'artist'", "because_artist_id"),
        (genre_albums, "'album'", "album_id", "'genre'", "genre"),
    ]
    shelf_dfs = (
        align_schema(name, *spec)
        for name, spec in zip(EXPLANATION_TEMPLATES, shelf_specs, strict=True)
    )
    return reduce(DataFrame.union, shelf_dfs)


def _with_explanations(recommendations: DataFrame, names: DataFrame) -> DataFrame:
    with_names = join_dimension(recommendations, names, ["kind", "item_id"], "left")
    cause_names = names.toDF("cause_kind", "cause", "cause_name")
    templates = F.map_from_arrays(
        F.lit(list(EXPLANATION_TEMPLATES)), F.lit(list(EXPLANATION_TEMPLATES.values()))
    )
    reason_text = F.coalesce("reason", F.lit("an artist"))
    return (
        join_dimension(with_names, cause_names, ["cause_kind", "cause"], "left")
        .withColumn("reason", F.expr("if(cause_kind = 'artist', cause_name, cause)"))
        .withColumn(
            "explanation",
            F.replace(templates[F.col("shelf")], F.lit("%s"), reason_text),
        )
    )
