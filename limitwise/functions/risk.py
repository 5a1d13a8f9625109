"""Row-level risk features as Spark Column expressions.

Every function maps input Columns to one output Column, so the whole feature
chain stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from limitwise import config
from limitwise.functions.numeric import DECIMAL_PATTERN, clip, round_half_even

# Four decimal numbers between commas, blanks around each allowed.
FOUR_NUMBERS = "^" + ",".join([rf"\s*{DECIMAL_PATTERN.strip('^$')}\s*"] * 4) + "$"


def _range_map(index: int) -> Column:
    pairs = []
    for name, bounds in config.SAFE_SYSTEM_RANGES.items():
        pairs += [F.lit(name), F.lit(float(bounds[index]))]
    return F.create_map(*pairs)


def class_min(road_class: Column) -> Column:
    """Lower end of the class's Safe System range; NULL for unknown classes."""
    return F.try_element_at(_range_map(0), road_class)


def class_max(road_class: Column) -> Column:
    """Upper end of the class's Safe System range; NULL for unknown classes."""
    return F.try_element_at(_range_map(1), road_class)


def speed_gap(f85: Column, limit: Column) -> Column:
    """F85 above the limit, 0 when at or below it, NULL when either is missing."""
    diff = f85 - limit
    return F.when(diff < 0, F.lit(0.0)).otherwise(diff)


def road_mismatch(limit: Column, road_class: Column) -> Column:
    """Share by which the limit exceeds the class maximum, capped at 1."""
    cmax = class_max(road_class)
    over = limit - cmax
    over = F.when(over < 0, F.lit(0.0)).otherwise(over)
    share = over / cmax
    return F.when(share > 1.0, F.lit(1.0)).otherwise(share)


def urban_flag(urban_pc: Column) -> Column:
    """1.0 when more than half the length is urban, else 0.0 (NULL gives 0.0)."""
    return F.when(urban_pc > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))


def fatality_band(limit: Column) -> Column:
    """Fatality probability of the first band whose ceiling is not below the limit."""
    expr = None
    for ceiling, prob in config.FATALITY_BANDS:
        cond = limit <= ceiling
        expr = F.when(cond, F.lit(prob)) if expr is None else expr.when(cond, F.lit(prob))
    last = config.FATALITY_BANDS[-1][0]
    return expr.when(limit > last, F.lit(config.FATALITY_ABOVE_LAST))


def confidence_weight(length_km: Column) -> Column:
    """Half weight for segments longer than the long-segment threshold."""
    return F.when(length_km > config.LONG_SEGMENT_KM, F.lit(config.LONG_SEGMENT_CONFIDENCE)).otherwise(F.lit(1.0))


def weighted_blend(components: Sequence[tuple[Column, float]]) -> Column:
    """Per-row weighted mean over the components that are present.

    sum(w*x)/sum(w) over non-NULL components, summed in the given order;
    NULL when no component is present on the row. Raises when no component
    is supplied at all, which is a wiring error rather than missing data.
    """
    if not components:
        raise ValueError("weighted_blend needs at least one component")
    num = None
    den = None
    for col, w in components:
        term = F.when(col.isNotNull(), col * F.lit(w)).otherwise(F.lit(0.0))
        wt = F.when(col.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
        num = term if num is None else num + term
        den = wt if den is None else den + wt
    return F.when(den > 0, num / den)


def vru_exposure(components: Sequence[tuple[Column, float]]) -> Column:
    """Exposure: the null-aware blend of its components, clipped to [0, 1]."""
    return clip(weighted_blend(components), 0.0, 1.0)


def recommended_limit(road_class: Column, vru: Column) -> Column:
    """Limit inside the class range, lower with more exposure, to 10 km/h (halves to even)."""
    lo = class_min(road_class)
    hi = class_max(road_class)
    raw = lo + (hi - lo) * (F.lit(1.0) - vru)
    return F.rint(raw / 10.0) * 10.0


def score(components: Mapping[str, Column], weights: Mapping[str, float], confidence: Column) -> Column:
    """0-100 score: weighted sum in weight order, times confidence, one decimal half-even.

    NULL when any weighted term is NULL.
    """
    total = None
    for name, w in weights.items():
        term = components[name] * F.lit(float(w))
        total = term if total is None else total + term
    return round_half_even(total * confidence * F.lit(100.0), 1)


def risk_tier(score_col: Column) -> Column:
    """High / Medium / Low by threshold; a NULL score is Low."""
    expr = None
    for threshold, name in config.TIER_THRESHOLDS:
        cond = score_col >= threshold
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.TIER_LOW))


def imagery_url(link_text: Column) -> Column:
    """Imagery link at the midpoint of the 'lon,lat,lon,lat' end points, else NULL.

    Exactly four parts, each a decimal number after trimming; numbers print
    as the shortest text that reads back to the same double.
    """

    def url(ends: Column) -> Column:
        lon, lat = (ends[0] + ends[2]) / 2.0, (ends[1] + ends[3]) / 2.0
        return F.concat(
            F.lit(config.IMAGERY_URL_PREFIX),
            lat.cast("string"),
            F.lit("&lng="),
            lon.cast("string"),
            F.lit(f"&z={config.IMAGERY_ZOOM}"),
        )

    # The lambda's argument holds the numbers, which are thus read once however often they are used.
    ends = F.transform(F.split(link_text, ",", -1), lambda part: part.try_cast("double"))
    return F.when(link_text.rlike(FOUR_NUMBERS), F.get(F.transform(F.array(ends), url), 0))


def popup_html(url: Column) -> Column:
    """Anchor text for the map popup, '' when there is no link."""
    return F.coalesce(
        F.concat(F.lit('<a href="'), url, F.lit(f'" target="_blank" rel="noopener">{config.POPUP_TEXT}</a>')),
        F.lit(""),
    )


def tier_colour(tier: Column) -> Column:
    """Map colour of a tier, the default colour for any other tier."""
    pairs = []
    for name, colour in config.TIER_COLOURS.items():
        pairs += [F.lit(name), F.lit(colour)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), tier), F.lit(config.DEFAULT_COLOUR))


def tier_weight(tier: Column) -> Column:
    """Map line weight of a tier."""
    return F.when(tier == config.TIER_HIGH, F.lit(config.HIGH_WEIGHT)).otherwise(F.lit(config.OTHER_WEIGHT))
