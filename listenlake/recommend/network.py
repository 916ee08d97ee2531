"""Graph analysis of artist collaborations and listening transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions.sets import set_digest
from listenlake.functions.text import distinct_values
from listenlake.operators import graph
from listenlake.operators.genres import tag_sets
from listenlake.operators.joins import join_dimension
from listenlake.operators.page_rank import page_rank
from listenlake.operators.plays import primary_artist
from listenlake.operators.ranking import last_per_key
from listenlake.operators.timeline import with_previous
from listenlake.reports.trends import SESSION_GAP
from listenlake.storage.scratch import materialize


def collaboration_groups(plays: DataFrame) -> DataFrame:
    """Return each artist's connected component and number of direct collaborators.

    A component is identified by its smallest artist id.
    """
    members = _lineup_members(plays)
    star_edges = members.selectExpr("artist_id AS src", "first_artist_id AS dst")
    components = graph.connected_components(star_edges).toDF("artist_id", "group_id")
    sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = _collaborator_counts(members)
    return degrees.join(
        join_dimension(components, sizes, "group_id"), "artist_id", "left"
    ).select(
        "artist_id",
        F.coalesce("group_id", "artist_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "collaborators",
    )


def inherit_genres(plays: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """Assign each untagged artist the tags of the nearest tagged artist by collaboration hops."""
    members = _lineup_members(plays)
    tagged_ids = artist_genres.select("artist_id").distinct()
    untagged = materialize(
        join_dimension(members, tagged_ids, "artist_id", "left_anti")
    )

    # A bipartite graph of artists and line-ups avoids generating pairs; one collaboration is two
    # edges. The search starts at line-ups with a tagged artist and traverses only untagged artists.
    artist_node = F.concat(F.lit("artist "), "artist_id")
    seeds = (
        join_dimension(members.where("size > 1"), tagged_ids, "artist_id", "left_semi")
        .join(untagged, "lineup_id", "left_semi")
        .groupBy(F.col("lineup_id").alias("node"))
        .agg(F.lit(1).alias("distance"), F.min("artist_id").alias("label"))
    )
    edges = (
        untagged.where("size > 1").select(artist_node, "lineup_id").toDF("src", "dst")
    )
    nearest = (
        untagged.select("artist_id", artist_node.alias("node"))
        .distinct()
        .join(graph.propagate_labels(edges, seeds), "node", "left")
        .selectExpr(
            "artist_id", "int(distance div 2) AS hops", "label AS source_artist_id"
        )
    )
    source_tags = tag_sets(artist_genres).withColumnRenamed(
        "artist_id", "source_artist_id"
    )
    return join_dimension(nearest, source_tags, "source_artist_id", "left").select(
        *nearest.columns, F.coalesce("genres", F.array()).alias("genres")
    )


def artist_flow_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over the transitions between primary artists within sessions."""
    artist_plays = plays.select(
        "listener_id", "played_at", primary_artist("artist_ids").alias("dst")
    ).dropna()
    previous_artist = F.col("previous")[0]
    # Keep non-transition plays with a null src so that every artist appears as a node.
    edges = materialize(
        with_previous(artist_plays, ["listener_id"], "played_at", "dst", SESSION_GAP)
        .groupBy(
            F.when(previous_artist != F.col("dst"), previous_artist).alias("src"), "dst"
        )
        .agg(F.count("*").alias("weight"))
    )
    is_transition = F.col("src").isNotNull()
    nodes = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.when(is_transition, F.col("weight")).otherwise(0)).alias(
            "transitions_in"
        )
    )
    scores = page_rank(nodes, edges.where(is_transition), iterations)
    return nodes.join(scores, "node").withColumnRenamed("node", "artist_id")


def _lineup_members(plays: DataFrame) -> DataFrame:
    """Explode each line-up (a distinct set of co-credited artists) into one row per artist."""
    return materialize(
        plays.select(F.sort_array(distinct_values("artist_ids")).alias("lineup"))
        .distinct()
        .withColumn("lineup_id", F.sha2(F.to_json("lineup"), 256))
        .selectExpr(
            "lineup_id",
            "size(lineup) AS size",
            "get(lineup, 0) first_artist_id",
            "lineup",
        )
        .withColumn("artist_id", F.explode("lineup"))
        .drop("lineup")
    )


def _collaborator_counts(members: DataFrame) -> DataFrame:
    """Count the distinct other artists that share a line-up with each artist.

    An artist's largest line-up is counted by size, which avoids expanding thousands of credits into
    pairs. Only the smaller line-ups are joined to find additional collaborators. Artists with
    identical line-up sets (``career``) have the same count, so it is computed for one of them.
    """
    signatures = members.groupBy("artist_id").agg(
        set_digest("lineup_id").alias("career")
    )
    representatives = materialize(
        signatures.groupBy("career").agg(F.min("artist_id").alias("artist_id"))
    )
    representative_lineups = join_dimension(
        members, representatives, "artist_id", "left_semi"
    )
    largest = last_per_key(
        representative_lineups.selectExpr(
            "artist_id", "lineup_id AS largest_id", "size AS largest_size"
        ),
        ["artist_id"],
        ["largest_size", "largest_id"],
    )
    co_credits = members.where("size > 1").select("lineup_id", "artist_id")
    smaller = join_dimension(co_credits, largest, "artist_id").where(
        "lineup_id != largest_id"
    )
    additional_counts = (
        join_dimension(smaller, co_credits.toDF("lineup_id", "partner"), "lineup_id")
        .join(
            co_credits.toDF("largest_id", "partner"),
            ["largest_id", "partner"],
            "left_anti",
        )
        .groupBy("artist_id")
        .agg(F.count_distinct("partner").alias("further"))
    )
    collaborators = F.col("largest_size") - 1 + F.zeroifnull("further")
    counts = representatives.join(largest, "artist_id").join(
        additional_counts, "artist_id", "left"
    )
    counts = counts.select("career", collaborators.alias("collaborators"))
    return join_dimension(signatures, counts, "career")
