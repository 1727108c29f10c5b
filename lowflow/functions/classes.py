"""Flow classes, their three- and four-class recodings and map colours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lowflow.functions.text import tidy_label, wrap_words

# The flow classes an observer can report, as the survey service spells them.
VISIBLE = "Ecoulement visible"
VISIBLE_ACCEPTABLE = "Ecoulement visible acceptable"
VISIBLE_WEAK = "Ecoulement visible faible"
NOT_VISIBLE = "Ecoulement non visible"
DRY = "Assec"
IMPOSSIBLE = "Observation impossible"
KNOWN_CLASSES = (VISIBLE, VISIBLE_ACCEPTABLE, VISIBLE_WEAK, NOT_VISIBLE, DRY, IMPOSSIBLE)

# Text standing for a missing class in the recoded columns.
MISSING = "NA"

# Campaign type label of routine surveys (monthly, May to September).
ROUTINE = "usuelle"
# Two-digit months of the summer season.
SEASON_MONTHS = ("05", "06", "07", "08", "09")

# Ordered levels of the recoded classes, wettest first.
LEVELS_3 = (VISIBLE, NOT_VISIBLE, DRY)
LEVELS_4 = (VISIBLE_ACCEPTABLE, VISIBLE_WEAK, NOT_VISIBLE, DRY)

# Map colours of the three-class and four-class recodings.
PALETTE_3 = {
    VISIBLE: "#4575b4",
    NOT_VISIBLE: "#fe9929",
    DRY: "#d73027",
    IMPOSSIBLE: "grey50",
    MISSING: "grey90",
}
PALETTE_4 = {
    VISIBLE_ACCEPTABLE: "#4575b4",
    VISIBLE_WEAK: "#bdd7e7",
    NOT_VISIBLE: "#fe9929",
    DRY: "#d73027",
    IMPOSSIBLE: "grey50",
    MISSING: "grey90",
}
# Colour of a mapped station the latest complementary survey did not visit.
UNVISITED_COLOUR = "grey50"


def classify_3(raw: Column | str) -> Column:
    """Merge the visible-flow classes into one; a null class becomes 'NA'."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    merged = F.when(raw.isin(VISIBLE_ACCEPTABLE, VISIBLE_WEAK), F.lit(VISIBLE)).otherwise(raw)
    return F.coalesce(merged, F.lit(MISSING))


def classify_4(raw: Column | str) -> Column:
    """Read plain 'visible' as 'visible acceptable'; a null class becomes 'NA'."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    renamed = F.when(raw == VISIBLE, F.lit(VISIBLE_ACCEPTABLE)).otherwise(raw)
    return F.coalesce(renamed, F.lit(MISSING))


def _in_palette(cls: Column, palette: Mapping[str, str]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in palette.items() for x in kv]), cls)


def lookup_colour(cls: Column | str, palette: Mapping[str, str], width: int = 12) -> Column:
    """Colour of a class; a class outside the palette comes back as its wrapped text."""
    cls = F.col(cls) if isinstance(cls, str) else cls
    return F.coalesce(_in_palette(cls, palette), wrap_words(cls, width))


def map_colour(cls: Column | str) -> Column:
    """Colour of a three-class value on the map, where stray blanks at the ends or between words do not count."""
    cls = F.col(cls) if isinstance(cls, str) else cls
    # Nearly every text is in the palette as it stands; tidying each one first takes several times longer.
    return F.coalesce(_in_palette(cls, PALETTE_3), lookup_colour(tidy_label(cls), PALETTE_3))


def level_rank(value: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of ``value`` in ``levels``; null when absent."""
    value = F.col(value) if isinstance(value, str) else value
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), value)
    return F.when(pos > 0, pos.cast("int"))


def is_dry(cls: Column | str) -> Column:
    """True for a dry bed; null classes count as not dry."""
    cls = F.col(cls) if isinstance(cls, str) else cls
    return F.coalesce(cls == DRY, F.lit(False))
