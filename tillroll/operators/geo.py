"""Exact nearest neighbour on the sphere without comparing all pairs.

Points are indexed by a hierarchy of latitude/longitude grids. Each point starts at the finest
grid level whose 3x3 block of cells around it holds another point, compares itself only with
the points in that block, and accepts the closest one when it is provably closer than anything
outside the block (a lower bound on the great-circle distance to the block's border). Points
that cannot prove it move one level coarser. The coarsest level's block covers the globe, so
every point ends with the exact answer; in practice almost all finish at their first level.
Points sharing coordinates are settled first by aggregates, so a pile of identical points never
turns into all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0
LEVELS = 20  # cell size 90 / 2**level degrees, from 90 down to about 0.0002
# At this level a cell is 360 degrees, so the 3x3 block around any point holds the whole globe.
GLOBE_LEVEL = -2


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _cell_size(level: Column) -> Column:
    return F.lit(90.0) / F.pow(F.lit(2.0), level)


def _safe_radius(lat: Column, lon: Column, level: Column, radius: float) -> Column:
    """Lower bound (km) on the distance from a point to anything outside its 3x3 block."""
    g = _cell_size(level)
    ci, cj = F.floor(lat / g), F.floor(lon / g)
    lat_lo, lat_hi = (ci - 1) * g, (ci + 2) * g
    lon_lo, lon_hi = F.greatest((cj - 1) * g, F.lit(-180.0)), F.least((cj + 2) * g, F.lit(180.0))
    d_lat = F.least(lat - lat_lo, lat_hi - lat)
    d_lon = F.least(lon - lon_lo, lon_hi - lon)
    phi_max = F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(90.0))
    by_lat = F.radians(d_lat) * radius
    hav = F.cos(F.radians(lat)) * F.cos(F.radians(phi_max)) * F.pow(F.sin(F.radians(d_lon) / 2), 2)
    by_lon = F.lit(2 * radius) * F.asin(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), hav))))
    return F.least(by_lat, by_lon)


def _level_covering(lat: Column, distance_km: Column, level: Column, radius: float) -> Column:
    """The finest level (coarser than ``level``) whose 3x3 block around the point is sure to
    contain every point within ``distance_km``, so the next round can settle it."""
    need = F.degrees(distance_km / F.lit(radius))
    cos_edge = F.cos(F.radians(F.least(F.abs(lat) + 3 * need, F.lit(90.0))))
    cell = F.greatest(need, need / F.greatest(cos_edge, F.lit(1e-12)))
    fits = F.floor(F.log2(F.lit(90.0) / cell)).cast("int")
    return F.greatest(F.lit(GLOBE_LEVEL), F.least(level - 1, fits))


def _with_cells(points: DataFrame) -> DataFrame:
    """One row per point and level with the point's cell at that level."""
    lvl = F.explode(F.sequence(F.lit(GLOBE_LEVEL), F.lit(LEVELS - 1))).alias("level")
    x = points.select("*", lvl)
    g = _cell_size(F.col("level"))
    return x.withColumns({"ci": F.floor(F.col("lat") / g).cast("bigint"),
                          "cj": F.floor(F.col("lon") / g).cast("bigint")})


def _neighbour_cells(df: DataFrame) -> DataFrame:
    offs = F.explode(F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                               for a in (-1, 0, 1) for b in (-1, 0, 1)])).alias("o")
    return df.select("*", offs).withColumns({
        "ni": F.col("ci") + F.col("o.di"), "nj": F.col("cj") + F.col("o.dj")}).drop("o")


def nearest_neighbours(points: DataFrame, id_col: str, lat_col: str, lon_col: str,
                       radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every point, the other point closest to it (ties by smaller id) and the distance.

    Returns ``id_col``, ``nearest_<id_col>`` and ``distance_km``; points alone get no row.
    """
    checkpoint_root(points.sparkSession)
    pts = points.select(F.col(id_col).alias("id"), F.col(lat_col).cast("double").alias("lat"),
                        F.col(lon_col).cast("double").alias("lon"))
    # Points at the same coordinates: nearest is the smallest other id at distance 0.
    loc = pts.groupBy("lat", "lon").agg(F.min("id").alias("m1"), F.count(F.lit(1)).alias("c"))
    second = (pts.join(loc, ["lat", "lon"]).where(F.col("id") != F.col("m1"))
              .groupBy("lat", "lon").agg(F.min("id").alias("m2")))
    shared = (pts.join(loc.where(F.col("c") > 1), ["lat", "lon"]).join(second, ["lat", "lon"])
              .select("id", F.when(F.col("id") == F.col("m1"), F.col("m2"))
                      .otherwise(F.col("m1")).alias("nearest"),
                      F.lit(0.0).alias("distance_km")))
    # Distinct locations, each represented by its smallest id.
    locs = loc.select(F.col("m1").alias("id"), "lat", "lon").checkpoint()
    cells = _with_cells(locs).checkpoint()
    counts = cells.groupBy("level", "ci", "cj").agg(F.count(F.lit(1)).alias("n"))
    block = (_neighbour_cells(cells)
             .join(counts.withColumnsRenamed({"ci": "ni", "cj": "nj"}), ["level", "ni", "nj"])
             .groupBy("id", "level").agg(F.sum("n").alias("block")))
    # Two levels above the finest block holding another point, the cells are four times wider
    # than that point's distance can be, so the first comparison usually proves itself.
    start = block.where(F.col("block") >= 2).groupBy("id").agg(
        F.greatest(F.max("level") - 2, F.lit(GLOBE_LEVEL)).alias("level"))
    todo = locs.join(start, "id")
    found = []
    while True:  # each round is a coarser level for what is left, and the coarsest settles all
        g = _cell_size(F.col("level"))
        q = todo.withColumns({"ci": F.floor(F.col("lat") / g).cast("bigint"),
                              "cj": F.floor(F.col("lon") / g).cast("bigint")})
        q = _neighbour_cells(q)
        cand = cells.select("level", F.col("ci").alias("ni"), F.col("cj").alias("nj"),
                            F.col("id").alias("other"), F.col("lat").alias("olat"),
                            F.col("lon").alias("olon"))
        pairs = q.join(cand, ["level", "ni", "nj"]).where(F.col("other") != F.col("id"))
        pairs = pairs.withColumn("d", haversine_km(F.col("lat"), F.col("lon"), F.col("olat"),
                                                  F.col("olon"), radius))
        best = pairs.groupBy("id", "lat", "lon", "level").agg(
            F.min_by(F.struct("d", "other"), F.struct("d", "other")).alias("b"))
        best = best.withColumn("safe", F.when(F.col("level") == GLOBE_LEVEL, F.lit(float("inf")))
                               .otherwise(_safe_radius(F.col("lat"), F.col("lon"),
                                                       F.col("level"), radius)))
        best = best.checkpoint()
        ok = best.where(F.col("b.d") < F.col("safe"))
        found.append(ok.select("id", F.col("b.other").alias("nearest"),
                               F.col("b.d").alias("distance_km")))
        todo = best.where(F.col("b.d") >= F.col("safe")).select(
            "id", "lat", "lon", _level_covering(F.col("lat"), F.col("b.d"), F.col("level"),
                                                radius).alias("level"))
        if todo.isEmpty():
            break
    located = found[0]
    for f in found[1:]:
        located = located.unionByName(f)
    # Locations with a single point take their location's answer.
    single = pts.join(loc.where(F.col("c") == 1).select("m1"), pts["id"] == F.col("m1")) \
        .select("id").join(located, "id")
    out = single.unionByName(shared)
    return out.select(F.col("id").alias(id_col), F.col("nearest").alias(f"nearest_{id_col}"),
                      "distance_km")


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """3-D unit vector of a point, so clustering distances respect the sphere."""
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


