"""The nearest neighbour on a sphere, for every point of a table.

Points are put into cells of a cubic grid in space, which knows no poles and no
date line. A point is compared with those of its own and the adjoining cells.
If the nearest of them is no farther than a cell is wide, none can be nearer;
otherwise the search goes on with cells four times as wide. Points still
searching lie far apart from each other, so few of them share a wide cell and
the work of each step stays in proportion to the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riverbed.session import scratch_dir

RADIUS_KM = 6371.0
#: Cell widths are 2 / 4**level, in radii: from the whole sphere down to about 3 metres.
FINEST = 11
#: Places that the fullest cell of the first step may hold.
CROWD = 64
AXES = ("x", "y", "z")


def _cell(level: int, at: str = "") -> list[Column]:
    return [F.floor(F.col(at + a) / F.lit(2.0 / 4 ** level)).cast("int").alias(f"c{a}") for a in AXES]


def _first_level(places: DataFrame) -> int:
    """The widest cells of which none is crowded."""
    cells = places.select(F.explode(F.array(*[F.struct(F.lit(n).alias("level"), *_cell(n)) for n in range(FINEST)])).alias("cell"))
    fullest = cells.groupBy("cell").count().groupBy("cell.level").agg(F.max("count")).collect()
    return next((level for level, most in sorted(fullest) if most <= CROWD), FINEST)


def _span(a: str, b: str, sign: int) -> Column:
    return F.sqrt(sum(((F.col(a + c) + sign * F.col(b + c)) * (F.col(a + c) + sign * F.col(b + c)) for c in AXES), F.lit(0.0)))


def _written(df: DataFrame) -> DataFrame:
    path = scratch_dir(df.sparkSession, "nearest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearest_other(points: DataFrame, id_col: str, latitude: str, longitude: str) -> DataFrame:
    """``(id_col, nearest_id, distance_km)``: for each point the other one at the least great-circle distance.

    Ids must be unique, coordinates in degrees and not null. Distances below one
    metre count as 0; of equally near points the smallest id is taken. Both
    columns are null if there is no other point. Points at one place are
    searched for together, however many they are.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    located = points.select(F.col(id_col).alias("id"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                            F.sin(lat).alias("z"))
    rank = F.row_number().over(W.partitionBy(*AXES).orderBy("id"))
    two = located.withColumn("_rank", rank).where("_rank <= 2")  # Spark cuts each task's rows first
    places = _written(two.groupBy(*AXES).agg(F.min("id").alias("first"), F.max("id").alias("last")))

    open_, level, found = places, _first_level(places), None
    while True:
        steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        around = open_.select(*[F.col(a).alias(f"q{a}") for a in AXES], F.col("first").alias("place"), "last", *_cell(level))
        for a in AXES:
            around = around.withColumn("_step", F.explode(steps)).withColumn(f"c{a}", F.col(f"c{a}") + F.col("_step")).drop("_step")
        near = around.join(places.select(*[F.col(a).alias(f"p{a}") for a in AXES], F.col("first").alias("other"), *_cell(level)),
                           [f"c{a}" for a in AXES]).where("place <> other")
        chord = _span("q", "p", -1)
        km = F.round(2 * RADIUS_KM * F.atan2(chord, _span("q", "p", 1)), 9)
        best = near.groupBy("place").agg(F.min(F.struct(F.when(km < 0.001, 0.0).otherwise(km).alias("km"), F.col("other").alias("id"))).alias("best"),
                                         F.min(chord).alias("chord"))
        # where several points share a place, only others within a metre could matter, and these are found by now
        sure = (F.col("first") < F.col("last")) | F.coalesce(F.col("chord") < 2.0 / 4 ** level * 0.999999, F.lit(False)) | F.lit(level == 0)
        state = _written(open_.join(best.withColumnRenamed("place", "first"), "first", "left").withColumn("sure", sure))
        done = state.where("sure").select(*AXES, "first", "last", "best")
        found = done if found is None else found.unionByName(done)
        open_ = state.where("not sure").select(*AXES, "first", "last")
        if level == 0 or open_.isEmpty():
            break
        level -= 1
    # a place's own points are 0 km apart
    here = F.when(F.col("id") != F.col("first"), F.col("first")).when(F.col("last") != F.col("first"), F.col("last"))
    here = F.when(here.isNotNull(), F.struct(F.lit(0.0).alias("km"), here.alias("id")))
    joined = located.join(found, list(AXES)).select("id", F.least("best", here).alias("best"))
    return joined.select(F.col("id").alias(id_col), F.col("best.id").alias("nearest_id"), F.col("best.km").alias("distance_km"))
