"""Select a listener's top unheard items from ranked lists, such as an artist's albums.

Joining every listener to a full list would cause a large fan-out for popular lists. If a listener
has heard ``n`` items of a list, its top ``k`` unheard items are among the first ``n + k``, so the
work stays proportional to the listening history and the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.operators.joins import join_dimension


def join_unheard_candidates(
    requests: DataFrame,
    ranked_items: DataFrame,
    history: DataFrame,
    list_col: str,
    item_col: str,
    k: int,
) -> DataFrame:
    """Join each request to unheard candidates from its ranked list, including the top ``k``.

    Args:
        requests: One row per ``listener_id`` and list to select candidates from.
        ranked_items: One row per list and item, with a consecutive 1-based ``rank`` in the list.
        history: One row per ``listener_id`` and item already heard.
        list_col: The column that identifies a list.
        item_col: The column that identifies an item.
        k: The number of unheard items to guarantee per request.
    """
    request_keys = ["listener_id", list_col]
    history = history.select("listener_id", item_col)
    heard_counts = (
        join_dimension(history, ranked_items.select(list_col, item_col), item_col)
        .groupBy(*request_keys)
        .agg(F.count("*").alias("_known"))
    )
    required_pages = (
        requests.join(heard_counts, request_keys, "left")
        .withColumn("_depth", F.zeroifnull("_known") + k)
        .withColumn("_page", F.explode(F.sequence(F.lit(1), _page_number("_depth"))))
    )
    return (
        join_dimension(
            required_pages,
            ranked_items.withColumn("_page", _page_number("rank")),
            [list_col, "_page"],
        )
        .where("rank <= _depth")
        .drop("_known", "_depth", "_page")
        .join(history, ["listener_id", item_col], "left_anti")
    )


def _page_number(rank_col: str) -> Column:
    """Return the 1-based page number for a rank.

    Page size grows with rank. A typical request needs a few small pages, while a request for a
    listener who has heard millions of items is spread over thousands of pages and as many tasks.
    """
    return F.floor(F.sqrt(rank_col))
