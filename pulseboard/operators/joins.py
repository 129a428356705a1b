"""Attaching risk tiers to user rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulseboard.schemas import TIER_COLUMN


def attach_risk(users: DataFrame, tiers: DataFrame, key: str = "user_id", tier: str = TIER_COLUMN) -> DataFrame:
    """Left equi-join of user rows to every tier row with the same id.

    Any earlier tier column on ``users`` is replaced. A NULL or unmatched id
    keeps its row with a NULL tier; a user with k rows on both sides yields
    k * k rows (a plain join on the id alone). Both sides grow with
    the user count, so no broadcast is forced; a heavily repeated id is split
    by adaptive skew-join handling.
    """
    return users.drop(tier).join(tiers.select(key, tier), key, "left")
