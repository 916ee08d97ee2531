"""Field names and URI prefixes derived from the streaming service's name."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

SERVICE_SETTING = "spark.listenlake.service"


@dataclass(frozen=True)
class ServiceNames:
    """Service-specific names for parsing track URLs and URIs. Defaults are service-neutral.

    Attributes:
        link: The key of the track URL in a play's ``external_urls``.
        uri_prefix: The prefix before the track ID in an export record's URI.
    """

    link: str = "web"
    uri_prefix: str = "music:track:"


def service_names(spark: SparkSession) -> ServiceNames:
    """Return the names for the service set in ``SERVICE_SETTING``, or the defaults if unset."""
    service = spark.conf.get(SERVICE_SETTING, None)
    if not service:
        return ServiceNames()
    return ServiceNames(service, f"{service}:track:")
