"""Score listeners against pages of artists using tiled matrix multiplication in bounded memory."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.execution import task_code

# Limit on the number of scores a task holds in memory at once.
_MAX_SCORES_PER_BATCH = 2**19


def top_k_per_page(
    queries: DataFrame,
    known_artists: DataFrame,
    artist_pages: DataFrame,
    k: int,
    group_size: int,
) -> DataFrame:
    """Return ``artist_id`` and ``score`` for the top ``k`` unknown artists per listener and page.

    Args:
        queries: One row per ``listener_id`` and ``page``, with the listener's factor vector
            (``taste``) and the minimum score to return (``floor``).
        known_artists: The list of ``known`` artists to exclude, per ``listener_id`` and ``page``.
        artist_pages: Each ``artist_id`` with its factor vector (``appeal``) and ``page``.
        k: Maximum number of artists to return per query. Ties go to the smaller id.
        group_size: Target number of listeners that share one replica of a page.
    """
    query_counts = dict(queries.groupBy("page").count().collect())
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    group_size = min(group_size, sum(query_counts.values()) // parallelism + 1)
    pages = range(max(query_counts, default=0) + 1)
    num_groups = F.get(
        F.lit([-(-query_counts.get(page, 0) // group_size) for page in pages]), "page"
    )

    listeners = queries.join(known_artists, ["listener_id", "page"], "left").select(
        *("listener_id", "taste", "floor", "known", "page"),
        F.pmod(F.xxhash64("listener_id"), num_groups).cast("int").alias("group"),
    )
    artists = artist_pages.where(num_groups > 0).select(
        "artist_id",
        "appeal",
        "page",
        F.explode(F.sequence(F.lit(0), num_groups - 1)).alias("group"),
    )
    types = dict(listeners.dtypes + artists.dtypes)
    return (
        listeners.groupBy("page", "group")
        .cogroup(artists.groupBy("page", "group"))
        .applyInArrow(
            lambda listener_group, artist_page: _score_tile(
                listener_group, artist_page, k
            ),
            f"listener_id {types['listener_id']}, artist_id {types['artist_id']}, score double",
        )
    )


@task_code
def _score_tile(listeners: pa.Table, artists: pa.Table, k: int) -> pa.Table:
    artists = artists.sort_by("artist_id")
    top_indices = np.zeros((len(listeners), k), np.intp)
    scores = np.full(top_indices.shape, -np.inf)
    min_scores = listeners["floor"].to_numpy()
    if len(listeners) and len(artists):
        listener_factors = _to_matrix(listeners["taste"])
        artist_factors = _to_matrix(artists["appeal"]).T.copy()
        known_artists = listeners["known"].combine_chunks()
        known_rows = pc.list_parent_indices(known_artists).to_numpy()
        known_cols = pc.index_in(
            known_artists.flatten(), artists["artist_id"]
        ).to_numpy()
        batch_size = max(_MAX_SCORES_PER_BATCH // len(artists), 1)
        for start in range(0, len(listeners), batch_size):
            products = listener_factors[start : start + batch_size] @ artist_factors
            batch_slice = slice(
                *np.searchsorted(known_rows, [start, start + batch_size])
            )
            products[known_rows[batch_slice] - start, known_cols[batch_slice]] = -np.inf
            eligible = np.flatnonzero(
                products.max(axis=1) >= min_scores[start : start + batch_size]
            )
            top_indices[start + eligible], scores[start + eligible] = _top_k_per_row(
                products[eligible], k
            )
    is_valid = (scores >= min_scores[:, None]) & (scores > -np.inf)
    return pa.table(
        {
            "listener_id": listeners["listener_id"].take(is_valid.nonzero()[0]),
            "artist_id": artists["artist_id"].take(top_indices[is_valid]),
            "score": scores[is_valid],
        }
    )


def _top_k_per_row(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` largest entries in each row.

    Ties go to the leftmost column. Selected entries are overwritten in place with ``-inf``.
    """
    rows = np.arange(len(values))
    top_columns = []
    top_values = []
    for _ in range(k):
        top_columns.append(values.argmax(axis=1))
        top_values.append(values[rows, top_columns[-1]])
        values[rows, top_columns[-1]] = -np.inf
    return np.column_stack(top_columns), np.column_stack(top_values)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
