"""End-to-end refresh jobs: one for plays and their tags, one for listens from all sources."""

from dataclasses import dataclass
from datetime import UTC, datetime

from listenlake.execution import run_concurrently
from listenlake.plans import feeds
from listenlake.plans.enrich import EnrichmentReport, enrich_artists
from listenlake.plans.ingest import LoadReport, ingest_plays, load_landed
from listenlake.plans.listens import build_canonical_listens, stage_listens
from listenlake.plans.mart import MartReport, refresh_mart
from listenlake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshReport:
    """Reports from each step of a refresh."""

    load: LoadReport
    mart: MartReport
    enrichment: EnrichmentReport


def refresh(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime | None = None,
    *,
    strict: bool = False
) -> RefreshReport:
    """Ingest landed plays, refresh the mart and enrich artists. The job is idempotent."""
    run_time = run_time or datetime.now(UTC)
    return RefreshReport(
        ingest_plays(warehouse, landing, run_time=run_time, strict=strict),
        refresh_mart(warehouse, run_time, strict=strict),
        enrich_artists(warehouse, landing, run_time, strict=strict),
    )


def refresh_all_sources(
    warehouse: Warehouse, landing: str, run_time: datetime | None = None
) -> dict[str, LoadReport]:
    """Load landed documents from all sources, then refresh the mart and the canonical listens.

    Sources write to separate tables, so they load concurrently. Standalone export files load
    before export archives. The job is idempotent. Returns the load reports keyed by feed name.
    """
    run_time = run_time or datetime.now(UTC)

    def load_sequentially(*source_feeds: feeds.Feed) -> dict[str, LoadReport]:
        return {
            feed.name: load_landed(warehouse, landing, feed, run_time)
            for feed in source_feeds
        }

    play_reports, scrobble_reports, export_reports = run_concurrently(
        warehouse.spark,
        lambda: load_sequentially(feeds.PLAY_FEED),
        lambda: load_sequentially(feeds.SCROBBLE_FEED),
        lambda: load_sequentially(feeds.EXPORT_FILE_FEED, feeds.EXPORT_ARCHIVE_FEED),
    )
    run_concurrently(
        warehouse.spark,
        lambda: refresh_mart(warehouse, run_time),
        lambda: stage_listens(warehouse),
        lambda: build_canonical_listens(warehouse),
    )
    return play_reports | scrobble_reports | export_reports
