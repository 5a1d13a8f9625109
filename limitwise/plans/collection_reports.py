"""Landing of feeds that arrive as single large GeoJSON collections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limitwise.operators import landing
from limitwise.sources import feeds, geojson
from limitwise.sources.handoff import HandoffStore

log = logging.getLogger(__name__)


def land_collections(store: HandoffStore, paths: dict[str, str]) -> DataFrame:
    """Current segments of the collections, given by feed name, with the ends of their lines.

    Parses each collection once into the store. Refused features are stored
    apart, with the reason, and counted by file in the log.
    """
    kept = {}
    for feed, path in paths.items():
        features = store.get_or_build(f"features-{feed}", lambda path=path, feed=feed: geojson.read_collections(store.spark, path, feed))
        if not store.is_complete(f"refused-{feed}"):
            store.write(f"refused-{feed}", features.filter("refused is not null").select("file", "refused", "text"))
        for row in geojson.features_by_file(features).toLocalIterator():
            log.warning("%s: %d features kept, %d refused", row["file"], row["kept"], row["refused"])
        kept[feed] = features.filter("refused is null").select("row.*")
    landed = landing.land_feeds(kept[feeds.INDIA_FEED], kept[feeds.THAILAND_FEED])
    first, last = F.get("geometry", F.lit(0)), F.get("geometry", F.size("geometry") - 1)
    return landed.select(
        "country", "segment_id", "road_class", "speed_limit", "f85", "delivered_at",
        F.when(F.col("geometry").isNotNull(), F.size("geometry")).alias("vertices"),
        first["lon"].alias("first_lon"), first["lat"].alias("first_lat"), last["lon"].alias("last_lon"), last["lat"].alias("last_lat"),
    )
