"""Rendering the report: station history charts as SVG and the page as HTML.

Both are assembled from product tables with Spark string functions.  A
station chart is one row per mapped station; the page is a table of HTML
fragments with an order key, so it can be written as ordered text parts by
any number of tasks and concatenated, rather than built in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowflow.functions.classes import PALETTE_3

CELL = 14  # pixels per month column and per year row of a station chart
MARGIN_LEFT, MARGIN_TOP = 40, 20

# Viewport of the page map, in degrees: metropolitan France and Corsica.
MAP_LON = (-5.5, 10.0)
MAP_LAT = (41.0, 51.5)
MAP_WIDTH, MAP_HEIGHT = 600, 600


def escape(text: Column) -> Column:
    """Text made safe inside XML or HTML."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, safe in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(raw), F.lit(safe))
    return out


def _s(x) -> Column:
    return x.cast("string") if isinstance(x, Column) else F.lit(str(x))


def station_chart_images(timeline: DataFrame) -> DataFrame:
    """One SVG chart per mapped station: a tile per visit by year and month.

    ``timeline`` is a station timeline (three or four classes).  Tiles are
    coloured by class and carry the visit label as a tooltip; visits without
    a date are counted but not drawn.  Columns: code_station, file_name,
    n_obs, svg.
    """
    # One pass over the timeline: per station its span of years, its visit
    # count and its dated visits (a station's visits, a bounded list).
    visit = F.struct("date_campagne", "obs_seq", "mois_num", "Annee", "Couleur", "label_p")
    charts = timeline.groupBy("code_station").agg(
        F.first("label_png", ignorenulls=True).alias("label_png"),
        F.min("Annee").alias("lo"),
        F.max("Annee").alias("hi"),
        F.count(F.lit(1)).alias("n_obs"),
        F.sort_array(F.collect_list(F.when(F.col("date_campagne").isNotNull(), visit))).alias("visits"),
    )

    def tile(v: Column) -> Column:
        return F.concat(
            F.lit('<rect x="'), _s(MARGIN_LEFT + (v["mois_num"] - 1) * CELL),
            F.lit('" y="'), _s(MARGIN_TOP + (v["Annee"] - F.col("lo")) * CELL),
            F.lit(f'" width="{CELL - 1}" height="{CELL - 1}" fill="'),
            escape(F.regexp_replace(v["Couleur"], "\n", " ")),
            F.lit('"><title>'), escape(v["label_p"]), F.lit("</title></rect>"),
        )

    years = F.sequence(F.col("lo"), F.col("hi"))
    year_labels = F.array_join(
        F.transform(
            years,
            lambda y: F.concat(
                F.lit('<text x="2" y="'), _s(MARGIN_TOP + (y - F.col("lo")) * CELL + CELL - 3),
                F.lit('" font-size="10">'), y.cast("string"), F.lit("</text>"),
            ),
        ),
        "",
    )
    month_labels = "".join(
        f'<text x="{MARGIN_LEFT + (m - 1) * CELL + 2}" y="{MARGIN_TOP - 6}" font-size="9">{m}</text>' for m in range(1, 13)
    )
    height = F.coalesce(MARGIN_TOP + (F.col("hi") - F.col("lo") + 1) * CELL, F.lit(MARGIN_TOP))
    svg = F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{MARGIN_LEFT + 12 * CELL}" height="'), _s(height), F.lit('">'),
        F.lit(month_labels),
        F.coalesce(year_labels, F.lit("")),
        F.coalesce(F.array_join(F.transform("visits", tile), ""), F.lit("")),
        F.lit("</svg>"),
    )
    return charts.select(
        "code_station",
        F.concat(F.regexp_replace("label_png", r"[/\\:*?\"<>|]", "_"), F.lit(".svg")).alias("file_name"),
        "n_obs",
        svg.alias("svg"),
    )


def _fragments(section: int, df: DataFrame, position: Column, html: Column) -> DataFrame:
    return df.select(F.lit(section).alias("section"), position.cast("string").alias("position"), html.alias("html"))


def _fixed(section: int, spark, html: str) -> DataFrame:
    return spark.range(1).select(F.lit(section).alias("section"), F.lit("").alias("position"), F.lit(html).alias("html"))


def _share_rows(section: int, shares: DataFrame) -> DataFrame:
    """Table rows of class shares, in three or four classes."""
    department = F.coalesce("code_departement", F.lit(""))
    rank = F.lpad(F.coalesce("class_rank", F.lit(9)).cast("string"), 2, "0")
    return _fragments(section, shares, F.concat_ws("|", "Mois", department, rank, F.coalesce("class_raw", F.lit(""))),
                      F.concat(F.lit("<tr><td>"), F.col("Mois"), F.lit("</td><td>"), escape(F.coalesce("code_departement", F.lit("NA"))),
                               F.lit("</td><td>"), escape(F.col("class_raw")), F.lit("</td><td>"), F.col("Label"),
                               F.lit("</td><td>"), F.col("Label_p"), F.lit("</td></tr>")))


def drought_map_page(status: DataFrame, periods: DataFrame, shares_3: DataFrame, shares_4: DataFrame, grid: DataFrame, spells: DataFrame) -> DataFrame:
    """The report page as ordered HTML fragments (section, position, html).

    Sections: title with the periods, the station map (an SVG circle per
    mapped station, coloured by latest class, sized by summer dry share),
    the class shares of the latest year in three and in four classes, the monthly dryness grid and the
    dry-spell distribution.  Concatenating ``html`` in (section, position)
    order gives the page; ``write_page`` does that with a distributed sort.
    """
    spark = status.sparkSession
    lon0, lon1 = MAP_LON
    lat0, lat1 = MAP_LAT
    x = (F.col("lon") - lon0) / (lon1 - lon0) * MAP_WIDTH
    y = (F.lit(lat1) - F.col("lat")) / (lat1 - lat0) * MAP_HEIGHT
    radius = F.lit(2.0) + F.sqrt(F.coalesce("pourcentage_assecs", F.lit(0.0))) / 2
    points = status.where(F.col("lon").between(lon0, lon1) & F.col("lat").between(lat0, lat1))
    number = lambda value: F.format_string("%.1f", value)
    legend = "".join(f'<span style="color:{c}">&#9679; {escape_text(k)}</span> ' for k, c in PALETTE_3.items())
    head = "<table><tr><th>month</th><th>department</th><th>class</th><th>visits</th><th>share</th></tr>"
    parts = [
        _fixed(0, spark, "<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Low-flow report</title></head><body><h1>Low-flow report</h1><ul>"),
        _fragments(1, periods, F.concat_ws("|", "product", "period"),
                   F.concat(F.lit("<li>"), escape(F.col("product")), F.lit(": "), escape(F.col("period")), F.lit("</li>"))),
        _fixed(2, spark, f'</ul><h2>Latest routine state</h2><p>{legend}</p><svg xmlns="http://www.w3.org/2000/svg" width="{MAP_WIDTH}" height="{MAP_HEIGHT}">'),
        _fragments(3, points, F.col("code_station"), F.concat(
            F.lit('<circle cx="'), number(x), F.lit('" cy="'), number(y),
            F.lit('" r="'), number(radius), F.lit('" fill="'), escape(F.regexp_replace("Couleur", "\n", " ")),
            F.lit('"><title>'), escape(F.coalesce("label_point", F.lit(""))), F.lit("</title></circle>"))),
        _fixed(4, spark, f"</svg><h2>Flow classes of the latest year</h2>{head}"),
        _share_rows(5, shares_3),
        _fixed(6, spark, f"</table><h2>The same in four classes</h2>{head}"),
        _share_rows(7, shares_4),
        _fixed(8, spark, "</table><h2>Share of routine summer visits found dry</h2><table><tr><th>year</th><th>month</th><th>dry/visits</th><th>share</th></tr>"),
        _fragments(9, grid, F.concat_ws("|", F.coalesce(F.col("Annee").cast("string"), F.lit("")), "Mois"),
                   F.concat(F.lit("<tr><td>"), F.coalesce(F.col("Annee").cast("string"), F.lit("NA")), F.lit("</td><td>"), F.col("Mois"),
                            F.lit("</td><td>"), F.col("Label"), F.lit("</td><td>"), F.col("Label_p"), F.lit("</td></tr>"))),
        _fixed(10, spark, "</table><h2>Longest dry spell per station</h2><table><tr><th>year</th><th>longest run</th><th>stations</th><th>share</th></tr>"),
        _fragments(11, spells, F.concat_ws("|", F.col("Annee").cast("string"), F.lpad(F.col("max_nb_mois_assec").cast("string"), 4, "0")),
                   F.concat(F.lit("<tr><td>"), F.col("Annee").cast("string"), F.lit("</td><td>"), escape(F.col("label")),
                            F.lit("</td><td>"), F.col("nb_station").cast("string"), F.lit("</td><td>"),
                            F.format_number(F.col("pct") * 100, 1), F.lit("%</td></tr>"))),
        _fixed(12, spark, "</table></body></html>"),
    ]
    return reduce(DataFrame.unionByName, parts)


def escape_text(text: str) -> str:
    """Python counterpart of ``escape`` for fixed text."""
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;")


def write_page(fragments: DataFrame, path: str) -> None:
    """Write the page as text parts whose concatenation, in name order, is the page."""
    fragments.orderBy("section", "position").select("html").write.mode("errorifexists").text(path)

