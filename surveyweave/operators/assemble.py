"""Decode raw sections and roll them up to one row per household and wave.

Every roll-up groups by ``(household_id, wave)`` in that order, so all the
section outputs come out hash-partitioned on the same key and the left-join
chain in :func:`household_frame` reuses that partitioning instead of
re-shuffling.  Person- and shock-level rows are pre-aggregated map-side
(partial aggregation), which also keeps a hot enumeration area or household
from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import by_wave, clip, code_flag, indicator, row_mean, text_flag, trimmed
from ..functions.frames import bounded_broadcast

KEY = ["household_id", "wave"]
WAVES = (1, 2, 3, 4, 5)
EARLY = (1, 2, 3)     # first panel: numeric codes
LATE = (4, 5)         # second panel: coded text answers


def _keyed(df: DataFrame) -> DataFrame:
    """Trim household ids (some carry a trailing blank) before keying."""
    return df.withColumn("household_id", trimmed("household_id"))


def one_row_per_key(df: DataFrame, value_cols: list[str], key: list[str] = KEY) -> DataFrame:
    """Keep one whole row per key when a key has several (repeated submissions).

    The smallest struct of the value columns is taken: a deterministic choice
    that is always one of the key's rows as a whole, computed with partial
    aggregation (no window over possibly huge groups).
    """
    packed = df.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in value_cols])).alias("__r"))
    return packed.select(*key, *[F.col(f"__r.{c}").alias(c) for c in value_cols])


# --------------------------------------------------------------------------- cover record

def latest_submissions(consumption: DataFrame) -> DataFrame:
    """One current cover record per (trimmed household_id, wave): the latest upload wins.

    Rows with a wave outside 1..5 are dropped.  Among rows with the same
    greatest ``upload_ts`` the struct order decides, so re-running on the
    output or on input plus already-seen rows gives the same table.
    """
    cols = consumption.columns
    others = [c for c in cols if c not in ("household_id", "wave", "upload_ts")]
    df = _keyed(consumption).filter(F.col("wave").isin(*WAVES))
    best = df.groupBy(*KEY).agg(F.max(F.struct("upload_ts", *others)).alias("__r"))
    return best.select(*[F.col(c) if c in KEY else F.col(f"__r.{c}").alias(c) for c in cols])


COVER_DECODE_COLUMNS = ["saq01", "rural", "saq14", "ea_id", "hh_size", "adulteq", "pw", "pw_w3", "pw_w4", "pw_w5",
                        "cons_quint", "household_id_w1"]


def region_lookup(region_codes: DataFrame) -> DataFrame:
    """Region attributes by upper-case name: capital, remote and conflict start wave."""
    return (region_codes.groupBy(F.col("region_name").alias("__rname"))
            .agg(F.max("is_capital").alias("__is_capital"),
                 F.max("is_remote").alias("__is_remote"),
                 F.min("conflict_from_wave").alias("__conflict_from")))


def geography_decode(cover: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Decode region, settlement, zone, weight and target from the current cover record."""
    w = F.col("wave")
    codes = bounded_broadcast(region_codes.select(F.col("region_code").alias("__rc"),
                                                  F.col("region_name").alias("__rcname")))
    df = cover.withColumn("__code", F.when(w.isin(*EARLY), F.trim("saq01").try_cast("int")))
    df = df.join(codes, df["__code"] == codes["__rc"], "left")
    region = by_wave(w, {EARLY: F.col("__rcname"), LATE: F.upper(F.trim("saq01"))})
    settlement = by_wave(w, {
        EARLY: F.coalesce(F.col("rural"), F.lit(1)),
        LATE: F.when(F.upper(F.trim("saq14")) == "RURAL", 1).otherwise(0),
    }).cast("int")
    e = F.trim("ea_id")
    zone = (F.when(e.isNull() | (e == ""), F.substring("household_id", 1, 4))
            .when(F.length(e) <= 11, F.substring(e, 1, 4))
            .otherwise(F.substring(e, 1, 5)))
    weight = by_wave(w, {(1, 2): F.col("pw"), 3: F.col("pw_w3"), 4: F.col("pw_w4"), 5: F.col("pw_w5")})
    hid1 = F.trim("household_id_w1")
    return df.select(
        "household_id", "wave",
        region.alias("region"), settlement.alias("settlement"), zone.alias("zone_id"),
        F.col("hh_size").cast("double").alias("hh_size"), F.col("adulteq").cast("double").alias("adulteq"),
        weight.cast("double").alias("survey_weight"), F.col("cons_quint").cast("int").alias("cons_quint"),
        F.when(hid1 != "", hid1).alias("household_id_w1"))


# --------------------------------------------------------------------------- roster

def head_characteristics(roster: DataFrame) -> DataFrame:
    """Household head (smallest individual id among head rows) and decoded traits."""
    w = F.col("wave")
    df = _keyed(roster)
    is_head = by_wave(w, {EARLY: F.col("hh_s1q02") == 1,
                          LATE: F.trim("s1q01").startswith("1.")})
    df = df.filter(F.coalesce(is_head, F.lit(False)))
    sex = by_wave(w, {EARLY: code_flag("hh_s1q03"), LATE: text_flag("s1q02")})
    age = by_wave(w, {1: F.col("hh_s1q04_a"), 2: F.col("hh_s1q04"), 3: F.col("hh_s1q04a"),
                      LATE: F.col("s1q03a")})
    edu = by_wave(w, {EARLY: F.col("hh_s1q07").cast("double"), LATE: text_flag("s1q07")})
    df = df.select(*KEY, "individual_id", sex.cast("double").alias("head_sex"),
                   age.cast("double").alias("head_age"), edu.cast("double").alias("head_edu_level"))
    head = df.groupBy(*KEY).agg(F.min(F.struct("individual_id", "head_sex", "head_age",
                                               "head_edu_level")).alias("__h"))
    edu_c = F.col("__h.head_edu_level")
    literate = F.when(w.isin(*EARLY),
                      F.when(edu_c.isNull(), F.lit(None).cast("double")).otherwise((edu_c >= 2).cast("double"))
                      ).otherwise(edu_c)
    return head.select(
        *KEY,
        F.col("__h.head_sex").alias("head_sex"),
        F.col("__h.head_age").alias("head_age"),
        (F.col("__h.head_age") * F.col("__h.head_age")).alias("head_age_sq"),
        F.when(F.col("__h.head_sex") == 0.0, 1.0).otherwise(0.0).alias("is_female_headed"),
        edu_c.alias("head_edu_level"),
        literate.cast("double").alias("head_literate"))


# --------------------------------------------------------------------------- labour

def labour_rollup(labour: DataFrame) -> DataFrame:
    """Any wage earner, number of workers and mean weeks worked per household (all rows count)."""
    w = F.col("wave")
    worked = by_wave(w, {EARLY: code_flag("hh_s3q18"), LATE: text_flag("s3q14")})
    weeks = by_wave(w, {(1, 3): F.col("hh_s3q21_a"), 2: F.col("hh_s3q21"), LATE: F.col("s3q18")})
    df = _keyed(labour).select(*KEY, worked.alias("worked"), weeks.cast("double").alias("weeks"))
    return df.groupBy(*KEY).agg(
        F.max("worked").cast("double").alias("hh_any_wage_earner"),
        F.coalesce(F.sum("worked"), F.lit(0.0)).cast("double").alias("hh_n_workers"),
        F.avg("weeks").alias("hh_avg_weeks_worked"))


# --------------------------------------------------------------------------- enterprise

ENTERPRISE_ASSETS = [f"hh_s7q02_{x}" for x in "abcdefgh"]


def enterprise_rollup(enterprise: DataFrame) -> DataFrame:
    """Whether the household runs a non-farm enterprise and how many asset kinds it holds."""
    df = _keyed(enterprise).filter(F.col("wave").isin(*EARLY))
    count = sum((indicator(F.col(c) > 0) for c in ENTERPRISE_ASSETS), F.lit(0))
    df = df.select(*KEY, code_flag("hh_s7q01").alias("has_nonfarm_enterprise"),
                   count.cast("int").alias("enterprise_asset_count"))
    return one_row_per_key(df, ["has_nonfarm_enterprise", "enterprise_asset_count"])


# --------------------------------------------------------------------------- housing

HOUSING_COLS = ["rooms", "roof", "wall", "floor", "water", "toilet", "fuel", "has_electricity",
                "owns_phone", "owns_tv", "owns_fridge", "asset_count"]
ORDINALS = ["roof", "wall", "floor", "water", "toilet", "fuel"]


def d(c: str) -> Column:
    return F.col(c).cast("double")


def housing_rows(housing: DataFrame) -> DataFrame:
    """Decode every housing row (repeated rows kept) into the common wave-independent columns."""
    w = F.col("wave")
    early = w.isin(*EARLY)
    rooms = by_wave(w, {EARLY: d("hh_s9q02_a"), LATE: d("s8q02a")})
    floor = by_wave(w, {EARLY: d("hh_s9q06"), LATE: d("s8q03a")})
    toilet = by_wave(w, {(1, 2): d("hh_s9q08"), 3: d("hh_s9q10"), LATE: d("s8q04")})
    fuel = by_wave(w, {(1, 2): d("hh_s9q10"), 3: d("hh_s9q13")})
    elec = by_wave(w, {(1, 2): F.coalesce(code_flag("hh_s9q11"), F.lit(0.0)),
                       3: F.lit(None).cast("double"),
                       LATE: text_flag("s8q06")})
    phone = code_flag("hh_s9q15")
    tv = F.when(w == 3, code_flag("hh_s9q16_a")).otherwise(code_flag("hh_s9q16"))
    fridge = code_flag("hh_s9q17")
    assets = indicator(phone == 1.0) + indicator(tv == 1.0) + indicator(fridge == 1.0)
    return _keyed(housing).select(
        *KEY, rooms.alias("rooms"),
        F.when(early, d("hh_s9q04")).alias("roof"), F.when(early, d("hh_s9q05")).alias("wall"),
        floor.alias("floor"), F.when(early, d("hh_s9q07")).alias("water"),
        toilet.alias("toilet"), fuel.cast("double").alias("fuel"), elec.cast("double").alias("has_electricity"),
        phone.alias("owns_phone"), tv.alias("owns_tv"), fridge.alias("owns_fridge"),
        assets.cast("double").alias("asset_count"))


def housing_decode(housing: DataFrame) -> DataFrame:
    """Harmonised dwelling ordinals, electricity and owned assets, one row per household and wave."""
    return one_row_per_key(housing_rows(housing), HOUSING_COLS)


def housing_score(housing: DataFrame) -> DataFrame:
    """Composite dwelling score: wave-normalised ordinals, electricity, rooms and assets averaged.

    Wave statistics (min, max, non-null counts) come from one small aggregate
    over all decoded rows, broadcast back; no window over the rows.
    """
    rows = housing_rows(housing)
    aggs = []
    for c in ORDINALS:
        aggs += [F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"), F.count(c).alias(f"__n_{c}")]
    aggs += [F.count("has_electricity").alias("__n_elec"), F.count("rooms").alias("__n_rooms")]
    stats = bounded_broadcast(rows.groupBy("wave").agg(*aggs).withColumnRenamed("wave", "__wave"))
    df = rows.join(stats, rows["wave"] == stats["__wave"], "left")
    parts: list[Column] = []
    for c in ORDINALS:
        lo, hi, n = F.col(f"__min_{c}"), F.col(f"__max_{c}"), F.col(f"__n_{c}")
        part = (F.col(c) - lo) / (hi - lo)
        if c != "floor":
            part = 1 - part
        parts.append(F.when((n > 10) & (hi > lo), part))
    parts.append(F.when(F.col("__n_elec") > 0, F.col("has_electricity")))
    parts.append(F.when(F.col("__n_rooms") > 0, clip(F.col("rooms"), 1, 10) / 10))
    parts.append(F.least(F.col("asset_count") / 3, F.lit(1.0)))
    scored = df.select(*KEY, row_mean(parts).alias("housing_score"))
    return scored.groupBy(*KEY).agg(F.min("housing_score").alias("housing_score"))


# --------------------------------------------------------------------------- shocks

# Substrings (after upper-casing) that mark each shock kind, numeric codes of
# the first panel and labels of the second.
SHOCK_PATTERNS = {
    "experienced_drought": ["106", "DROUGHT"],
    "experienced_illness": ["104", "ILLNESS"],
    "experienced_death": ["101", "DEATH"],
    "experienced_crop_loss": ["108", "109", "CROP", "HARVEST", "LIVESTOCK DISEASE"],
}


def shock_rollup(shocks: DataFrame) -> DataFrame:
    """Number of shocks that affected each household and four shock-kind flags."""
    w = F.col("wave")
    affected = F.coalesce(by_wave(w, {EARLY: F.col("hh_s8q01") == 1,
                                      LATE: F.trim("s9q01").startswith("1")}), F.lit(False))
    code = by_wave(w, {EARLY: F.col("hh_s8q00").cast("string"), LATE: F.upper("shock_type")})
    df = _keyed(shocks).select(*KEY, affected.alias("affected"), code.alias("code"))
    aggs = [F.count_if("affected").alias("n_shocks")]
    for name, pats in SHOCK_PATTERNS.items():
        hit = None
        for p in pats:
            h = F.col("code").contains(p)
            hit = h if hit is None else (hit | h)
        aggs.append(F.max(indicator(F.col("affected") & hit)).alias(name))
    return df.groupBy(*KEY).agg(*aggs)


# --------------------------------------------------------------------------- derived columns

def derived_household_columns(geo: DataFrame, housing_dec: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Log size, dependency ratio, assets per member, period/conflict flags and coverage flags."""
    return with_derived_columns(geo.join(housing_dec.select(*KEY, "asset_count"), KEY, "left"), region_codes).select(*KEY, *DERIVED)


DERIVED = ["log_hh_size", "dependency_ratio", "assets_per_member", "post_covid", "is_conflict", "has_full_housing", "has_enterprise_data"]


def with_derived_columns(df: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Add the derived columns to rows that have the cover record's columns and ``asset_count``."""
    columns, regions = df.columns, bounded_broadcast(region_lookup(region_codes))
    df = df.join(regions, df["region"] == regions["__rname"], "left")
    size = F.col("hh_size")
    bad_size = size.isNull() | (size == 0)
    dep = F.greatest(size - F.col("adulteq"), F.lit(0.0)) / size
    return df.select(
        *columns,
        F.log1p(size).alias("log_hh_size"),
        F.when(bad_size | dep.isNull() | F.col("adulteq").isNull(), 0.0).otherwise(dep).alias("dependency_ratio"),
        F.when(bad_size, 0.0).otherwise(F.coalesce(F.col("asset_count"), F.lit(0.0)) / size).alias("assets_per_member"),
        indicator(F.col("wave") == 5).alias("post_covid"),
        indicator(F.col("__conflict_from").isNotNull() & (F.col("wave") >= F.col("__conflict_from"))).alias("is_conflict"),
        indicator(F.col("wave") <= 3).alias("has_full_housing"),
        indicator(F.col("wave") <= 3).alias("has_enterprise_data"))


# --------------------------------------------------------------------------- the household frame

class Household:
    """Lazily built household-level frames of one set of raw sections.

    Each property is a DataFrame; building one does not run a job.  The
    frames share their roll-ups so one plan reads each section once.
    """

    def __init__(self, src):
        self.src = src
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, fn):
        if name not in self._memo:
            self._memo[name] = fn()
        return self._memo[name]

    # Only the columns decoding needs ride in the latest-row struct, so the scan prunes the rest.
    cover = property(lambda s: s._get("cover", lambda: latest_submissions(
        s.src.consumption.select(*KEY, "upload_ts", *COVER_DECODE_COLUMNS))))
    geo = property(lambda s: s._get("geo", lambda: geography_decode(s.cover, s.src.region_codes)))
    head = property(lambda s: s._get("head", lambda: head_characteristics(s.src.roster)))
    labour = property(lambda s: s._get("labour", lambda: labour_rollup(s.src.labour)))
    enterprise = property(lambda s: s._get("enterprise", lambda: enterprise_rollup(s.src.enterprise)))
    housing = property(lambda s: s._get("housing", lambda: housing_decode(s.src.housing)))
    score = property(lambda s: s._get("score", lambda: housing_score(s.src.housing)))
    shocks = property(lambda s: s._get("shocks", lambda: shock_rollup(s.src.shocks)))
    derived = property(lambda s: s._get("derived", lambda: derived_household_columns(
        s.geo, s.housing, s.src.region_codes)))

    def frame(self, *parts: str, how: str = "left") -> DataFrame:
        """geography_decode joined on (household_id, wave) to the named parts.

        ``parts`` names properties (housing, score, head, labour, enterprise,
        shocks, derived).  Every right side has one row per key, so the joins
        never fan out.
        """
        df = self.geo
        for p in parts:
            df = df.join(getattr(self, p), KEY, how)
        return df

    def full(self) -> DataFrame:
        """The whole assembled household table (all sections and derived columns)."""
        # derived from the joined row itself, so that the cover records are shuffled once; a row without an id has no roll-ups
        full = with_derived_columns(self.frame("head", "labour", "enterprise", "housing", "score", "shocks"), self.src.region_codes)
        return full.withColumns({c: F.when(F.col("household_id").isNotNull(), F.col(c)) for c in DERIVED})
