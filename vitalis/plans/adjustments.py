"""Deaths adjusted for vague causes, and changes in deaths split into what drives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.operators.lookup import bounded_broadcast
from vitalis.plans import views, who
from vitalis.plans.records import Decoder, counted, with_cause_group, with_year

ILL_DEFINED = "Mal definidas"
BASE_YEAR = 2019


def reassign_ill_defined(raw: DataFrame, dictionary: DataFrame, rules: DataFrame) -> DataFrame:
    """Recorded deaths per year and cause group, plus a share of the deaths whose cause says nothing.

    Those are deaths without a valid cause code, and symptoms (ICD-10 chapter R) outside all groups. Within a year, age category and sex they go to
    the other deaths' groups in proportion; deaths outside all groups are such a group too.
    """
    dec = Decoder(dictionary)
    df = with_cause_group(with_year(counted(raw, "anoocu", "caudef", "edadif", "perdif", "sexo"), "anio"), rules)
    df = dec.with_age(dec.with_sex(df, out="sexo_nombre"))
    vague = F.col("cause_code").isNull() | (F.col("cause_code").startswith("R") & F.col("gbd_nombre").isNull())
    stratum = ("anio", "categoria_etaria", "sexo_nombre")
    cells = df.groupBy(*stratum, "gbd_nombre", vague.alias("vague")).agg(F.count("*").alias("n"))
    return reassigned(cells, stratum)


def reassigned(cells: DataFrame, stratum: tuple[str, ...] = ("anio", "categoria_etaria", "sexo_nombre")) -> DataFrame:
    """The same from deaths `n` per stratum, gbd_nombre and whether the cause is `vague`."""
    per = Window.partitionBy(*stratum)
    named, unnamed = (F.sum(F.when(F.col("vague") == v, F.col("n")).otherwise(0)).over(per) for v in (False, True))
    cells = cells.withColumns({"named": named, "unnamed": unnamed})
    lost = F.col("vague") & (F.col("named") == 0)  # nobody to share with
    rows = cells.filter(~F.col("vague") | lost).select(
        "anio", F.when(lost, ILL_DEFINED).otherwise(F.col("gbd_nombre")).alias("gbd_nombre"), F.when(lost, 0).otherwise(F.col("n")).alias("own"),
        F.when(lost, F.col("n").cast("double")).otherwise(F.col("unnamed") * F.col("n") / F.col("named")).alias("more"))
    out = rows.groupBy("anio", "gbd_nombre").agg(F.sum("own").alias("recorded"), F.sum("more").alias("reassigned"))
    return out.withColumn("adjusted", F.col("recorded") + F.col("reassigned"))


def change_drivers(lines: DataFrame) -> DataFrame:
    """Each country's change in deaths since 2019 by year and sex, split into population size, ageing and risk of dying."""
    codes = who.indicator_rows(lines).filter(F.lower(F.trim("indicator_name")) == views.ALL_CAUSES).select("indicator_code").distinct()
    rates = who.mortality_rate_per_100k(lines).join(bounded_broadcast(codes), "indicator_code", "left_semi")
    return split_change(rates.groupBy("country_code", "anio", "sex", "age_group_code").agg(F.max("deaths").alias("deaths"), F.max("population").alias("population")))


def split_change(bands: DataFrame) -> DataFrame:
    """The same from `deaths` and `population` per country, year, sex and age band.

    A year's deaths are residents x share of the band x deaths per resident, summed over bands. A factor's effect is the mean of what it changes when
    the three go from their values of 2019 to the year's, one after another, in all six orders. Any band without deaths or residents leaves all NULL.
    """
    codes = [*(b for b, _ in views.LIFE_BANDS), views.OPEN_BAND]
    own = bands.filter(F.col("anio").isNotNull() & F.col("age_group_code").isin(codes))
    band = F.struct("age_group_code", "deaths", "population")
    years = own.groupBy("country_code", "sex", "anio").agg(F.array_sort(F.collect_list(band)).alias("bands"))  # one entry a band
    people = F.aggregate("bands", F.lit(0.0), lambda total, b: total + b["population"])
    years = years.withColumn("usable", (F.size("bands") == len(codes)) & F.forall("bands", lambda b: F.coalesce(b["deaths"].isNotNull() & (b["population"] > 0), F.lit(False))))
    factors = years.withColumn("size", people).select("country_code", "sex", "anio", "usable", F.struct(
        "size", F.transform("bands", lambda b: F.try_divide(b["population"], F.col("size"))).alias("shares"),
        F.transform("bands", lambda b: F.try_divide(b["deaths"], b["population"])).alias("risks")).alias("now"))
    base = F.max(F.when((F.col("anio") == BASE_YEAR) & F.col("usable"), F.col("now"))).over(Window.partitionBy("country_code", "sex"))
    both = factors.withColumn("base", base).filter(F.col("anio") != BASE_YEAR)
    per_resident = lambda s, r: F.aggregate(F.zip_with(F.col(s)["shares"], F.col(r)["risks"], lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    when = ("base", "now")
    both = both.select("*", *[per_resident(s, r).alias(f"{s}_{r}") for s in when for r in when])
    at = lambda p, s, r: F.col(p)["size"] * F.col(f"{s}_{r}")
    mean = lambda f: (2 * f("base", "base") + f("base", "now") + f("now", "base") + 2 * f("now", "now")) / 6
    effects = {
        "change": at("now", "now", "now") - at("base", "base", "base"),
        "size_effect": mean(lambda s, r: at("now", s, r) - at("base", s, r)),
        "ageing_effect": mean(lambda p, r: at(p, "now", r) - at(p, "base", r)),
        "risk_effect": mean(lambda p, s: at(p, s, "now") - at(p, s, "base")),
    }
    known = F.col("usable") & F.col("base").isNotNull()
    return both.select("country_code", "anio", "sex", *[F.when(known, F.round(v, 6)).alias(n) for n, v in effects.items()])
