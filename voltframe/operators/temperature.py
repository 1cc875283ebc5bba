"""Temperature-response models of daily load: linear, quadratic and degree-day.

Every fit is a closed form over covariance aggregates, so a fleet of series is
fitted with one grouped aggregation (partial per task, final per series); the
grid search for the degree-day balance point sums the days between neighbouring
bases once and fits every base from these sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.operators.merge import fill_gaps, zone_stations
from voltframe.operators.series import join_series

KEYS = ("meter_id",)
BASES = [5.0 + 0.5 * i for i in range(40)]


def _pairs(df: DataFrame, y: str, t: str) -> DataFrame:
    return df.filter(F.col(y).isNotNull() & F.col(t).isNotNull())


def linear_fit(df: DataFrame, y: str = "electricity_total", t: str = "tavg", keys: Sequence[str] = KEYS) -> DataFrame:
    """Least-squares line y = intercept + slope*T per series, with squared correlation as r2."""
    g = _pairs(df, y, t).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(t).alias("_vt"),
        F.regr_intercept(y, t).alias("intercept"), F.regr_slope(y, t).alias("slope"),
        F.covar_pop(y, t).alias("_c"), F.var_pop(y).alias("_vy"))
    r2 = F.when(F.col("_vy") > 0, F.pow(F.col("_c"), 2) / (F.col("_vt") * F.col("_vy"))).otherwise(F.lit(None))
    return (g.filter((F.col("n") >= 2) & (F.col("_vt") > 0))
            .select(*keys, "n", "intercept", "slope", r2.cast("double").alias("r2")))


def _two_regressor(u: str, v: str, y: str):
    """Aggregates for y = a + bu*u + bv*v."""
    return [F.count(F.lit(1)).alias("n"), F.avg(u).alias("_mu"), F.avg(v).alias("_mv"), F.avg(y).alias("_my"),
            F.var_pop(u).alias("_suu"), F.var_pop(v).alias("_svv"), F.covar_pop(u, v).alias("_suv"),
            F.covar_pop(u, y).alias("_suy"), F.covar_pop(v, y).alias("_svy"), F.var_pop(y).alias("_syy")]


def _solve(df: DataFrame) -> DataFrame:
    """Closed-form coefficients; a regressor that is constant, or a multiple of the first up to a
    constant, is left out (coefficient 0)."""
    suu, svv, suv, suy, svy = (F.col(c) for c in ("_suu", "_svv", "_suv", "_suy", "_svy"))
    det = suu * svv - suv * suv
    both = (suu > 0) & (svv > 0) & (det > 1e-12 * suu * svv)
    bu = (F.when(both, (svv * suy - suv * svy) / det)
          .when(suu > 0, suy / suu).otherwise(F.lit(0.0)))
    bv = (F.when(both, (suu * svy - suv * suy) / det)
          .when((svv > 0) & (suu == 0), svy / svv).otherwise(F.lit(0.0)))
    df = df.withColumn("_bu", bu).withColumn("_bv", bv)
    a = F.col("_my") - F.col("_bu") * F.col("_mu") - F.col("_bv") * F.col("_mv")
    r2 = F.when(F.col("_syy") > 0, (F.col("_bu") * suy + F.col("_bv") * svy) / F.col("_syy"))
    return df.withColumn("_a", a).withColumn("_r2", r2)


def quadratic_fit(df: DataFrame, y: str = "electricity_total", t: str = "tavg", keys: Sequence[str] = KEYS) -> DataFrame:
    """Least-squares parabola y = a + b*T + c*T^2 per series, its r2 and vertex -b/2c."""
    d = _pairs(df, y, t).withColumn("_t2", F.pow(F.col(t), 2))
    g = d.groupBy(*keys).agg(*_two_regressor(t, "_t2", y), F.count_distinct(t).alias("_distinct"))
    s = _solve(g.filter(F.col("_distinct") >= 3))
    return s.select(*keys, "n", F.col("_a").alias("a"), F.col("_bu").alias("b"), F.col("_bv").alias("c"),
                    F.col("_r2").alias("r2"),
                    F.when(F.col("_bv") != 0, -F.col("_bu") / (2 * F.col("_bv"))).alias("vertex"))


def balance_point(df: DataFrame, y: str = "electricity_total", t: str = "tavg", bases: Sequence[float] = BASES,
                  keys: Sequence[str] = KEYS, tie: float = 1e-12) -> DataFrame:
    """Degree-day model y = base_load + heating*HDD + cooling*CDD fitted at every base
    of the grid; keeps the best r2 per series (lowest base among near-ties)."""
    keys, bases = list(keys), sorted(float(b) for b in bases)
    d = _pairs(df, y, t)
    usable = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("_syy"), F.var_pop(t).alias("_vt"),
                                  F.avg(y).alias("_my"))
    usable = usable.filter((F.col("n") >= 3) & (F.col("_syy") > 0) & (F.col("_vt") > 0)).drop("_vt")
    grid = F.array(*[F.lit(b) for b in bases])
    # Days between two bases share an edge, the base below them (the first base for colder
    # days).  Five sums of their distances to it hold all that any base needs to know.
    edge = F.element_at(grid, F.greatest(F.size(F.filter(grid, lambda b: b <= F.col(t))), F.lit(1)))
    over, load = F.col(t) - F.col("_edge"), F.col(y) - F.col("_my")
    steps = (join_series(d, usable, keys).withColumn("_edge", edge).withColumn("_cold", F.col(t) < F.lit(bases[0]))
             .groupBy(*keys, "n", "_my", "_syy", "_edge", "_cold")
             .agg(F.count(F.lit(1)).alias("_k"), F.sum(over).alias("_u"), F.sum(over * over).alias("_uu"),
                  F.sum(load).alias("_l"), F.sum(over * load).alias("_ul")))
    gap = F.col("base") - F.col("_edge")
    colder = (gap > 0) | F.col("_cold")
    first = gap * F.col("_k") - F.col("_u")
    second = gap * gap * F.col("_k") - 2 * gap * F.col("_u") + F.col("_uu")
    with_load = gap * F.col("_l") - F.col("_ul")

    def mean(value, side):
        return F.sum(F.when(side, value).otherwise(0.0)) / F.col("n")

    sums = (steps.withColumn("base", F.explode(grid)).groupBy(*keys, "base", "n", "_my", "_syy")
            .agg(mean(first, colder).alias("_mu"), mean(-first, ~colder).alias("_mv"),
                 mean(second, colder).alias("_uu"), mean(second, ~colder).alias("_vv"),
                 mean(with_load, colder).alias("_suy"), mean(-with_load, ~colder).alias("_svy")))
    # No day is both colder and warmer than the base, and the loads are centred.
    fits = _solve(sums.withColumn("_suu", F.col("_uu") - F.col("_mu") * F.col("_mu"))
                  .withColumn("_svv", F.col("_vv") - F.col("_mv") * F.col("_mv"))
                  .withColumn("_suv", -F.col("_mu") * F.col("_mv")))
    w = Window.partitionBy(*keys)
    best = (fits.withColumn("_best", F.max("_r2").over(w))
            .filter(F.col("_r2") >= F.col("_best") - tie)
            .withColumn("_pick", F.min("base").over(w))
            .filter(F.col("base") == F.col("_pick")))
    return best.select(*keys, "n", "base", F.col("_a").alias("base_load"), F.col("_bu").alias("heating_slope"),
                       F.col("_bv").alias("cooling_slope"),
                       F.when(F.col("_bu") != 0, F.col("_bv") / F.col("_bu")).alias("cooling_to_heating"),
                       F.col("_r2").alias("r2"))


# Joins and windows by zone need a value for the zone without a code.
NO_CODE = "\0"


def zone_temperatures(zones: DataFrame, meters: DataFrame, weather: DataFrame) -> DataFrame:
    """Each zone's days with load and with its station's mean temperature, gaps filled over the zone's days.

    Zones with fewer than three different temperatures are left out.  ``NO_CODE`` stands
    for the zone without a code.
    """
    named = F.coalesce("zone_code", F.lit(NO_CODE))
    stations = zone_stations(meters).withColumn("zone_code", named)
    days = (zones.withColumn("zone_code", named).join(stations, "zone_code")
            .join(weather.select("station_id", "date", "tavg"), ["station_id", "date"], "left"))
    days = fill_gaps(days, ["tavg"], ["zone_code"])
    known = _pairs(days, "zone_total", "tavg")
    varied = known.groupBy("zone_code").agg(F.count_distinct("tavg").alias("n")).filter("n >= 3").select("zone_code")
    return known.join(varied, "zone_code", "left_semi")


def zone_balance_point(zones: DataFrame, meters: DataFrame, weather: DataFrame) -> DataFrame:
    """``balance_point`` of each zone's daily total against its station's mean temperature."""
    fits = balance_point(zone_temperatures(zones, meters, weather), "zone_total", keys=["zone_code", "station_id"])
    return fits.withColumn("zone_code", F.nullif("zone_code", F.lit(NO_CODE)))


def _fitted(t: Column) -> Column:
    """Daily load of a degree-day model at a temperature."""
    return (F.col("base_load") + F.col("heating_slope") * F.greatest(F.col("base") - t, F.lit(0.0))
            + F.col("cooling_slope") * F.greatest(t - F.col("base"), F.lit(0.0)))


def scenario_loads(zones: DataFrame, meters: DataFrame, weather: DataFrame, filled: DataFrame, days: int = 365) -> DataFrame:
    """Each zone's load in the ``days`` after its last known day, under the weather of every past year.

    A day gets the temperature that the zone's station had on the same month and day of the
    scenario's year (``filled``: its weather without gaps), the zone's degree-day model gives
    the load, and the mean residual of the weekday is added.  A year is a scenario if the
    station has a temperature on at least half of its days.
    """
    known = zone_temperatures(zones, meters, weather)
    fits = balance_point(known, "zone_total", keys=["zone_code", "station_id"]).select(
        "zone_code", "station_id", "base", "base_load", "heating_slope", "cooling_slope")
    t = F.col("tavg")
    habits = (known.drop("station_id").join(fits, "zone_code")
              .groupBy("zone_code", F.dayofweek("date").alias("_weekday"))
              .agg(F.avg(F.col("zone_total") - _fitted(t)).alias("_habit")))
    year = F.year("date")
    length = F.datediff(F.make_date(year + 1, F.lit(1), F.lit(1)), F.make_date(year, F.lit(1), F.lit(1)))
    years = (weather.filter(t.isNotNull()).groupBy("station_id", year.alias("weather_year"), length.alias("_length"))
             .agg(F.count_distinct("date").alias("_known")).filter("2 * _known >= _length").select("station_id", "weather_year"))
    spans = filled.groupBy("station_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    ends = (zones.filter(F.col("zone_total").isNotNull()).groupBy(F.coalesce("zone_code", F.lit(NO_CODE)).alias("zone_code"))
            .agg(F.max("date").alias("_end")))
    ahead = (fits.join(ends, "zone_code").join(years, "station_id").join(spans, "station_id")
             .withColumn("_day", F.explode(F.sequence(F.date_add("_end", 1), F.date_add("_end", days)))))
    month_start = F.make_date("weather_year", F.month("_day"), F.lit(1))
    same_day = F.date_add(month_start, F.least(F.day("_day"), F.day(F.last_day(month_start))) - 1)
    loads = (ahead.withColumn("date", F.greatest(F.least(same_day, "_last"), "_first"))
             .withColumn("_weekday", F.dayofweek("_day"))
             .join(filled.select("station_id", "date", "tavg"), ["station_id", "date"])
             .join(habits, ["zone_code", "_weekday"], "left")
             .withColumn("_load", _fitted(t) + F.coalesce("_habit", F.lit(0.0))))
    return (loads.groupBy("zone_code", "weather_year")
            .agg(F.sum("_load").alias("total_load"), F.max("_load").alias("peak_load"),
                 F.min_by("_day", F.struct(-F.col("_load"), F.col("_day"))).alias("peak_date"))
            .withColumn("zone_code", F.nullif("zone_code", F.lit(NO_CODE))))


def match_stations(daily: DataFrame, weather: DataFrame, meters: DataFrame, tie: float = 1e-12) -> DataFrame:
    """The station whose temperatures explain each meter's daily load best, beside the one it is assigned.

    Every station is tried with the degree-day model of ``balance_point``; it counts if it has a
    temperature on at least half of the meter's days.  ``status`` is ``missing`` for a meter without
    a station, ``confirmed`` if its own is the best, else ``different``.  Among near-ties the lowest id wins.
    """
    load = daily.filter(F.col("electricity_total").isNotNull()).select("meter_id", "date", "electricity_total")
    temperatures = weather.filter(F.col("tavg").isNotNull()).select("station_id", "date", "tavg")
    lengths = load.groupBy("meter_id").agg(F.count_distinct("date").alias("_days"))
    fits = (balance_point(load.join(temperatures, "date"), keys=["meter_id", "station_id"])
            .select("meter_id", "station_id", "n", "r2").join(lengths, "meter_id")
            .filter((2 * F.col("n") >= F.col("_days")) & F.col("r2").isNotNull()))
    assigned = meters.select("meter_id", F.col("station_id").alias("assigned_station_id"))
    w, own = Window.partitionBy("meter_id"), F.col("station_id") == F.col("assigned_station_id")
    best = (fits.join(assigned, "meter_id", "left").withColumn("_top", F.max("r2").over(w))
            .groupBy("meter_id", "assigned_station_id")
            .agg(F.max(F.when(own, F.col("r2"))).alias("assigned_r2"),
                 F.min(F.when(F.col("r2") >= F.col("_top") - tie, F.struct("station_id", "r2", "n"))).alias("_best")))
    status = (F.when(F.col("assigned_station_id").isNull(), "missing")
              .when(F.col("assigned_station_id") == F.col("best_station_id"), "confirmed").otherwise("different"))
    return best.select("meter_id", "assigned_station_id", "assigned_r2", F.col("_best.station_id").alias("best_station_id"),
                       F.col("_best.r2").alias("best_r2"), F.col("_best.n").alias("n")).withColumn("status", status)


def weather_normalized(df: DataFrame, fits: DataFrame, meters: DataFrame, weather: DataFrame,
                       y: str = "electricity_total", t: str = "tavg") -> DataFrame:
    """Monthly load per meter, as it was and as it would have been in normal weather.

    A day's load changes by the difference between the fitted effect of its own
    temperature and the mean effect of the station's temperatures on the same month
    and day in all years.  Days without any such temperature are left out.
    """
    def effect(temp):
        return (F.col("heating_slope") * F.greatest(F.col("base") - temp, F.lit(0.0))
                + F.col("cooling_slope") * F.greatest(temp - F.col("base"), F.lit(0.0)))

    same_day = ["station_id", "_month", "_day"]
    in_all_years = (weather.filter("tavg IS NOT NULL")
                    .groupBy("station_id", F.month("date").alias("_month"), F.dayofmonth("date").alias("_day"))
                    .agg(F.collect_list("tavg").alias("_temps")))
    days = (_pairs(df, y, t).select("meter_id", "date", F.col(y).alias("_y"), F.col(t).alias("_t"))
            .join(fits.select("meter_id", "base", "heating_slope", "cooling_slope"), "meter_id")
            .join(meters.select("meter_id", "station_id"), "meter_id")
            .withColumn("_month", F.month("date")).withColumn("_day", F.dayofmonth("date"))
            .join(in_all_years, same_day))
    usual = F.aggregate("_temps", F.lit(0.0), lambda total, temp: total + effect(temp)) / F.size("_temps")
    return (days.withColumn("_normal", F.col("_y") - effect(F.col("_t")) + usual)
            .groupBy("meter_id", F.year("date").alias("year"), F.col("_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.sum("_y").alias("actual_total"),
                 F.sum("_normal").alias("normalized_total")))


def temperature_curves(df: DataFrame, linear: DataFrame, quadratic: DataFrame, degree_day: DataFrame,
                       points: int = 100, y: str = "electricity_total", t: str = "tavg",
                       keys: Sequence[str] = KEYS) -> DataFrame:
    """Fitted load of each model on ``points`` evenly spaced temperatures between the
    series' observed minimum and maximum."""
    keys = list(keys)
    rng = _pairs(df, y, t).groupBy(*keys).agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    grid = rng.select(*keys, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("t", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(points - 1))
    tt = F.col("t")
    lin = join_series(grid, linear, keys).select(*keys, F.lit("linear").alias("model"), "point", "t",
                                         (F.col("intercept") + F.col("slope") * tt).alias("fitted"))
    quad = join_series(grid, quadratic, keys).select(*keys, F.lit("quadratic").alias("model"), "point", "t",
                                             (F.col("a") + F.col("b") * tt + F.col("c") * tt * tt).alias("fitted"))
    dd = join_series(grid, degree_day, keys).select(
        *keys, F.lit("degree_day").alias("model"), "point", "t",
        (F.col("base_load") + F.col("heating_slope") * F.greatest(F.col("base") - tt, F.lit(0.0))
         + F.col("cooling_slope") * F.greatest(tt - F.col("base"), F.lit(0.0))).alias("fitted"))
    return lin.unionByName(quad).unionByName(dd).withColumn("point", F.col("point").cast("int"))


def temperature_report(linear: DataFrame, quadratic: DataFrame, degree_day: DataFrame,
                       keys: Sequence[str] = KEYS) -> DataFrame:
    """One comparison row per series and fitted model."""
    keys = list(keys)
    null = F.lit(None).cast("double")
    lin = linear.select(*keys, F.lit("linear").alias("model"), "r2", null.alias("vertex_or_base"),
                        null.alias("heating_slope"), null.alias("cooling_slope"), F.lit(2).alias("n_params"))
    quad = quadratic.select(*keys, F.lit("quadratic").alias("model"), "r2", F.col("vertex").alias("vertex_or_base"),
                            null.alias("heating_slope"), null.alias("cooling_slope"), F.lit(3).alias("n_params"))
    dd = degree_day.select(*keys, F.lit("degree_day").alias("model"), "r2", F.col("base").alias("vertex_or_base"),
                           "heating_slope", "cooling_slope", F.lit(3).alias("n_params"))
    return lin.unionByName(quad).unionByName(dd)
