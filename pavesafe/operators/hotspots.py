"""Hotspot detection: grid cells, thresholds, danger scores and their reports.

Clean reports are grouped into 0.001-degree cells keyed by integer index.  A
cell is a hotspot when it holds at least ``min_count`` reports with a mean
severity of at least ``min_severity``.  Its score mixes the count, scaled by the
largest hotspot count, with the mean severity scaled by the severity maximum.

The largest count is a one-row global aggregate joined back to every cell, so
the whole computation is a single lazy plan; no scalar goes through the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.formatting import fixed_decimals
from pavesafe.functions.grid import cell_corner, cell_index
from pavesafe.functions.parsing import parse_report_time
from pavesafe.operators import cleaning

CELL_COLUMNS = ["lat_idx", "lon_idx", "lat_cell", "lon_cell", "report_count", "avg_severity", "pothole_count"]
HOTSPOT_COLUMNS = CELL_COLUMNS + ["norm_count", "norm_severity", "cell_danger_score"]


def grid_keys(config: HazardConfig = DEFAULT, lat: str = "lat", lon: str = "lon") -> list:
    return [
        cell_index(lat, config.grid_precision).alias("lat_idx"),
        cell_index(lon, config.grid_precision).alias("lon_idx"),
    ]


def grid_rollup(valid: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Count and mean severity of valid reports per hotspot cell; near-duplicates
    stay in.  Rows are combined before the shuffle."""
    return (
        valid.select(
            cell_index("lat", config.grid_precision).alias("lat_idx"),
            cell_index("lon", config.grid_precision).alias("lon_idx"),
            "severity",
        )
        .groupBy("lat_idx", "lon_idx")
        .agg(F.count(F.lit(1)).alias("report_count"), F.avg("severity").alias("avg_severity"))
    )


def cell_stats(clean: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Per occupied cell: report count, mean severity and pothole count (null
    when every row's pothole flag is null)."""
    agg = (
        clean.select(*grid_keys(config), "severity", "is_pothole")
        .groupBy("lat_idx", "lon_idx")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.avg("severity").alias("avg_severity"),
            F.sum(F.col("is_pothole").cast("int")).cast("bigint").alias("pothole_count"),
        )
    )
    return agg.select(
        "lat_idx",
        "lon_idx",
        cell_corner("lat_idx", config.grid_precision).alias("lat_cell"),
        cell_corner("lon_idx", config.grid_precision).alias("lon_cell"),
        "report_count",
        "avg_severity",
        "pothole_count",
    )


def hotspot_cells(cells: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Cells meeting both thresholds (inclusive)."""
    return cells.where(
        (F.col("report_count") >= config.min_count) & (F.col("avg_severity") >= config.min_severity)
    )


def score_hotspots(hot: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Normalised count and severity and the rounded danger score.  The count
    scale is the largest count among the hotspots themselves, so a busy but
    mild cell never sets it.  No hotspots gives no rows."""
    max_count = hot.agg(F.max("report_count")).scalar()
    norm_count = F.col("report_count") / F.col("_max_count")
    norm_severity = F.col("avg_severity") / F.lit(config.max_severity)
    # The subquery is bound to one column, so it runs once for both uses.
    return hot.withColumn("_max_count", max_count.cast("double")).select(
        *CELL_COLUMNS,
        norm_count.alias("norm_count"),
        norm_severity.alias("norm_severity"),
        F.round(
            F.lit(config.weight_count) * norm_count + F.lit(config.weight_severity) * norm_severity,
            config.score_decimals,
        ).alias("cell_danger_score"),
    )


def hotspots(clean: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Clean reports -> scored hotspot cells."""
    return score_hotspots(hotspot_cells(cell_stats(clean, config), config), config)


def hotspots_from_reports(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Parsed reports -> cleaning -> scored hotspot cells."""
    return hotspots(cleaning.clean_reports(reports, config), config)


def hotspots_as_of(reports: DataFrame, as_of, config: HazardConfig = DEFAULT) -> DataFrame:
    """Hotspots from the reports stamped at or before ``as_of`` alone; the
    dedup and the count scale see only those rows."""
    stamped = reports.where(parse_report_time("timestamp") <= F.lit(as_of).cast("timestamp_ntz"))
    return hotspots_from_reports(stamped, config)


def hotspots_by_year(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Hotspots computed separately per calendar year of report time.

    One plan for all years: the year is a leading key of the dedup and cell
    aggregates, and the count scale is a per-year aggregate joined back."""
    valid = cleaning.valid_reports(
        reports.withColumn("year", F.year(parse_report_time("timestamp"))).where(F.col("year").isNotNull()),
        config,
    )
    survivors = (
        valid.select("year", *cleaning.dedup_cell(config), cleaning.survivor_order().alias("s"))
        .groupBy("year", "lat_idx5", "lon_idx5")
        .agg(F.min("s").alias("s"))
        .select("year", "s.lat", "s.lon", "s.severity", (F.col("s.damage_type") == F.lit("D40")).alias("is_pothole"))
    )
    cells = (
        survivors.select("year", *grid_keys(config), "severity", "is_pothole")
        .groupBy("year", "lat_idx", "lon_idx")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.avg("severity").alias("avg_severity"),
            F.sum(F.col("is_pothole").cast("int")).cast("bigint").alias("pothole_count"),
        )
    )
    hot = hotspot_cells(cells, config)
    scale = hot.groupBy("year").agg(F.max("report_count").alias("_max_count"))
    norm_count = F.col("report_count") / F.col("_max_count").cast("double")
    norm_severity = F.col("avg_severity") / F.lit(config.max_severity)
    return hot.join(scale, "year").select(
        F.col("year").cast("int").alias("year"),
        "lat_idx",
        "lon_idx",
        "report_count",
        "avg_severity",
        "pothole_count",
        F.round(
            F.lit(config.weight_count) * norm_count + F.lit(config.weight_severity) * norm_severity,
            config.score_decimals,
        ).alias("cell_danger_score"),
    )


def hotspot_summary(cells: DataFrame, hot: DataFrame) -> DataFrame:
    """One row: active cells, hotspot cells, coverage percent, max and mean score."""
    active = cells.agg(F.count(F.lit(1))).scalar()
    scored = hot.agg(
        F.count(F.lit(1)).alias("hotspot_cells"),
        F.max("cell_danger_score").alias("max_score"),
        F.avg("cell_danger_score").alias("mean_score"),
    )
    return scored.select(
        active.alias("active_cells"),
        "hotspot_cells",
        F.try_divide(F.col("hotspot_cells") * F.lit(100.0), active.cast("double")).alias("coverage_pct"),
        "max_score",
        "mean_score",
    )


def top_hotspots(hot: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """The ``top_k`` highest scores, ties by cell index, ranked from 1.

    The limit plans as a top-k per partition and a merge of ``k`` rows; the
    rank window then runs over those ``k`` rows only."""
    order = [F.col("cell_danger_score").desc(), F.col("lat_idx").asc(), F.col("lon_idx").asc()]
    top = hot.orderBy(*order).limit(config.top_k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "lat_idx",
        "lon_idx",
        "lat_cell",
        "lon_cell",
        "report_count",
        "avg_severity",
        "cell_danger_score",
    )


def hotspot_markers(top: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Marker data: cell centre, radius ``max(3, 14 * score)`` and a label with
    the score (3 places), count and mean severity (2 places), correctly rounded."""
    half = config.grid_precision / 2
    label = F.concat(
        F.lit("Danger: "),
        fixed_decimals(F.col("cell_danger_score"), 3),
        F.lit(" | Reports: "),
        F.col("report_count").cast("string"),
        F.lit(" | Avg sev: "),
        fixed_decimals(F.col("avg_severity"), 2),
    )
    return top.select(
        "lat_idx",
        "lon_idx",
        (F.col("lat_cell") + F.lit(half)).alias("centre_lat"),
        (F.col("lon_cell") + F.lit(half)).alias("centre_lon"),
        F.greatest(F.lit(3.0), F.lit(14.0) * F.col("cell_danger_score")).alias("radius"),
        label.alias("label"),
    )


def danger_histogram(hot: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Scores counted in equal-width bins over their range; always ``bins`` rows.

    Edges are ``lo + (hi - lo) * i / bins``.  A bin is first estimated by
    arithmetic and then corrected against those exact edges, so a score equal
    to an edge lands in the bin that starts there; the last bin also holds the
    maximum.  A constant range widens by 0.5 each way; no scores gives 0 to 1.
    """
    spark = hot.sparkSession
    n = config.histogram_bins
    rng = hot.agg(F.min("cell_danger_score").alias("_lo0"), F.max("cell_danger_score").alias("_hi0")).select(
        F.struct(
            F.when(F.col("_lo0").isNull(), F.lit(0.0))
            .when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5)
            .otherwise(F.col("_lo0"))
            .alias("lo"),
            F.when(F.col("_hi0").isNull(), F.lit(1.0))
            .when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5)
            .otherwise(F.col("_hi0"))
            .alias("hi"),
        )
    ).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")

    def edge(i):
        return lo + (hi - lo) * i / F.lit(n)

    x = F.col("cell_danger_score")
    guess = F.least(F.greatest(F.floor((x - lo) / (hi - lo) * n) + 1, F.lit(1)), F.lit(n))
    scored = hot.select("cell_danger_score").withColumn("_g", guess)
    g = F.col("_g")
    binned = scored.select(
        F.when((g > 1) & (x < edge(g - 1)), g - 1).when((g < n) & (x >= edge(g)), g + 1).otherwise(g).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("cell_count"))
    bins = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        bins.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin") - 1).alias("bin_start"),
            edge(F.col("bin")).alias("bin_end"),
            F.coalesce(F.col("cell_count"), F.lit(0)).cast("bigint").alias("cell_count"),
        )
        .orderBy("bin")
    )


def hotspot_source_breakdown(clean: DataFrame, hot: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """Clean reports per hotspot cell and source."""
    per_source = (
        clean.select(*grid_keys(config), "source", "severity", "is_pothole")
        .groupBy("lat_idx", "lon_idx", "source")
        .agg(
            F.count(F.lit(1)).alias("report_count"),
            F.count_if(F.col("is_pothole")).alias("pothole_count"),
            F.avg("severity").alias("avg_severity"),
        )
    )
    return per_source.join(hot.select("lat_idx", "lon_idx"), ["lat_idx", "lon_idx"], "left_semi").select(
        "lat_idx", "lon_idx", "source", "report_count", "pothole_count", "avg_severity"
    )


def cell_trend(reports: DataFrame, hot: DataFrame, last_month: date | None = None, config: HazardConfig = DEFAULT) -> DataFrame:
    """Distinct report ids per month in each hotspot cell, and whether the cell is ``rising``.

    ``reports`` are valid reports with repeats left in; those without a readable
    time take no part.  A cell rises if its counts over the twelve months up to
    ``last_month`` sum to more than those of the twelve months before.  By default
    that is the latest month with any report.
    """
    dated = reports.select(*grid_keys(config), "report_id", F.trunc(parse_report_time("timestamp").cast("date"), "month").alias("month"))
    dated = dated.where(F.col("month").isNotNull())
    last = F.lit(last_month).cast("date") if last_month else dated.agg(F.max("month")).scalar()
    counts = dated.groupBy("lat_idx", "lon_idx", "month").agg(F.count_distinct("report_id").alias("report_count"))
    counts = counts.join(hot.select("lat_idx", "lon_idx"), ["lat_idx", "lon_idx"], "left_semi").withColumn("last", last)
    within = lambda newest, oldest: (F.col("month") <= F.add_months("last", -newest)) & (F.col("month") > F.add_months("last", -oldest))
    total = lambda span: F.coalesce(F.sum(F.when(span, F.col("report_count"))).over(Window.partitionBy("lat_idx", "lon_idx")), F.lit(0))
    return counts.select("lat_idx", "lon_idx", "month", "report_count", (total(within(0, 12)) > total(within(12, 24))).alias("rising"))


def cell_significance(cells: DataFrame) -> DataFrame:
    """How far the reports in and around each cell stand out from the average cell
    (the Getis-Ord Gi* statistic).

    A cell's block is itself and those of its eight neighbours that are in
    ``cells``.  ``z_score`` is null where nothing can stand out: for a single cell,
    for equal counts everywhere, or for a block that holds all cells.
    """
    whole = "decimal(19,0)"  # products of totals leave 64 bits
    totals = cells.agg(
        F.struct(
            F.count(F.lit(1)).cast(whole).alias("n"),
            F.sum("report_count").cast(whole).alias("x"),
            F.sum(F.col("report_count").cast(whole) * F.col("report_count")).cast("decimal(19,0)").alias("q"),
        )
    ).scalar()
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    # Every cell hands its count to its neighbours; places that get some without being a cell drop out.
    blocks = (
        cells.select("lat_idx", "lon_idx", "report_count", F.explode(around).alias("o"))
        .groupBy((F.col("lat_idx") + F.col("o.i")).alias("lat_idx"), (F.col("lon_idx") + F.col("o.j")).alias("lon_idx"))
        .agg(
            F.count(F.lit(1)).alias("block_cells"),
            F.sum("report_count").alias("block_reports"),
            F.max(F.when((F.col("o.i") == 0) & (F.col("o.j") == 0), F.col("report_count"))).alias("report_count"),
        )
        .where(F.col("report_count").isNotNull())
        .withColumn("all", totals)
    )
    n, x, q = (F.col(f"all.{c}") for c in "nxq")
    w, t = F.col("block_cells").cast(whole), F.col("block_reports").cast(whole)
    spread = (n * q - x * x).cast("double") * (n * w - w * w).cast("double")
    score = (n * t - x * w).cast("double") / F.sqrt(spread / (n - 1).cast("double"))
    return blocks.select(
        "lat_idx", "lon_idx", "report_count", "block_cells", "block_reports",
        F.when((n > 1) & (spread > 0), score).alias("z_score"),
    )


def hotspot_backtest(reports: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """How many of each year's clean reports fall on hotspots known before it began.

    Each year's map is what cleaning and hotspot detection give for all earlier rows;
    each year's test set is its own rows cleaned by themselves.  Rows without a time
    are left out.  The maps are carried on from year to year: a near-duplicate cell
    enters or changes a grid cell only in the year that brings a new survivor.
    """
    place = [c.alias(n) for c, n in zip(cleaning.dedup_cell(config), ("cell_0", "cell_1"))]
    year = F.year(parse_report_time("timestamp"))
    yearly = (
        cleaning.valid_reports(reports, config)
        .select(*place, year.alias("year"), cleaning.survivor_order().alias("s"))
        .where(F.col("year").isNotNull())
        .groupBy("cell_0", "cell_1", "year")
        .agg(F.min("s").alias("s"))
    )
    grid = [c.alias(n) for c, n in zip(grid_keys(config, "s.lat", "s.lon"), ("lat_idx", "lon_idx"))]
    so_far = Window.partitionBy("cell_0", "cell_1").orderBy("year")
    now = F.min("s").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    before = F.min("s").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    changes = (
        yearly.select("year", now.alias("now"), before.alias("before"))
        .where(F.col("before").isNull() | (F.col("now") != F.col("before")))
        .select("year", F.explode(F.array(F.struct(F.col("now").alias("s"), F.lit(1).alias("n")), F.struct(F.col("before").alias("s"), F.lit(-1).alias("n")))).alias("c"))
        .select("year", "c.s", "c.n")
        .where(F.col("s").isNotNull())
        .groupBy(*grid, "year")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("s.severity")).alias("severity"))
    )
    by_year = Window.partitionBy("lat_idx", "lon_idx").orderBy("year")
    known = changes.select(
        "lat_idx", "lon_idx", "year", F.lead("year").over(by_year).alias("until"),
        F.sum("n").over(by_year).alias("report_count"), F.sum("severity").over(by_year).alias("severity"),
    ).withColumn("avg_severity", F.try_divide("severity", "report_count"))
    years = yearly.agg(F.collect_set("year")).scalar()
    later = F.filter("years", lambda y: (y > F.col("year")) & (F.col("until").isNull() | (y <= F.col("until"))))
    maps = hotspot_cells(known, config).withColumn("years", years).select("lat_idx", "lon_idx", F.explode(later).alias("year"), F.lit(1).alias("hot"))
    tests = yearly.groupBy("year", *grid).agg(F.count(F.lit(1)).alias("n"))
    # Cells of the map without reports in the year still count as map cells, hence the outer join.
    return (
        tests.join(maps, ["year", "lat_idx", "lon_idx"], "full")
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(
            F.count("hot").alias("hotspot_cells"),
            F.sum("n").alias("test_reports"),
            F.coalesce(F.sum(F.when(F.col("hot") == 1, F.col("n"))), F.lit(0)).alias("hit_reports"),
            F.count("n").alias("test_cells"),
            F.count_if(F.col("hot").isNotNull() & F.col("n").isNotNull()).alias("hit_cells"),
        )
        .withColumn("hit_pct", F.col("hit_reports") / F.col("test_reports") * 100)
        .orderBy("year")
    )
