"""Broad groups of incident types."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

# The incident types of each group, matched exactly.
INCIDENT_GROUPS = {
    "Storm": ("Severe Storm", "Hurricane", "Flood", "Coastal Storm", "Tropical Storm"),
    "Fire": ("Fire",),
    "Biological": ("Biological",),
    "Winter": ("Snowstorm", "Winter Storm", "Severe Ice Storm", "Freezing"),
    "Tornado": ("Tornado",),
    "Tsunami": ("Tsunami",),
    "Earthquake": ("Earthquake", "Mud/Landslide"),
    "Chemical": ("Chemical", "Toxic Substances"),
}
OTHER_GROUP = "Other"


def incident_group(incident_type: str) -> Column:
    """Map an incident type to its group. Unlisted and null types map to ``Other``."""
    value = expr(incident_type)
    groups = [when(value.isin(*types), name) for name, types in INCIDENT_GROUPS.items()]
    return coalesce(*groups, lit(OTHER_GROUP))
