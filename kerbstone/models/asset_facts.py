"""Asset attributes from the asset and site registers, used as model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.parsing import matches_any_word

ASSET_LABELS = ("asset_type", "criticality", "flood_level")
TYPICAL_LIFE_YEARS = 45.0

_FLOOD_LEVELS = ("Low", "Moderate", "High")


def from_registers(assets: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per asset, with ``flood_level`` set to the highest risk among its sites."""
    zone = F.col("flood_risk_zone")
    ranks = [
        F.when(matches_any_word(zone, [level]), rank)
        for rank, level in enumerate(_FLOOD_LEVELS)
    ]
    max_flood_level = F.get(F.lit(list(_FLOOD_LEVELS)), F.max(F.coalesce(*ranks)))
    flood_exposure = locations.groupBy("asset_id").agg(
        max_flood_level.alias("flood_level")
    )
    return assets.join(flood_exposure, "asset_id", "left").select(
        "asset_id", "install_date", "expected_life_years", *ASSET_LABELS
    )
