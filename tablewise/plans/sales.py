"""Queries over staff sales (normalised sales: ticker upper-cased, seller trimmed)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.collections import map_put, prepend, sorted_keys, step_range
from ..functions.text import slice_text, zero_padded
from ..sources.sales import normalise_sales
from ..sources.tables import read_table


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return normalise_sales(read_table(spark, folder, "staff_sales"))


def sales_record_load(spark: SparkSession, folder: str) -> DataFrame:
    return sales(spark, folder)


def amount_profile(amount: str = "amount", order: str = "sale_id") -> list[Column]:
    """Aggregates of a full descriptive profile, for one ``agg`` (one scan, partial aggregation).

    Moments follow Mk = sum((x - mean)^k): var_pop = M2/n, var_samp = M2/(n-1),
    skewness = sqrt(n) M3 / M2^1.5, kurtosis = n M4 / M2^2 - 3; NULL where undefined."""
    x = F.col(amount)
    return [
        F.count(x).alias("n_amounts"),
        F.sum(x).alias("sum_amount"),
        F.sum_distinct(x).alias("sum_distinct_amount"),
        F.avg(x).alias("mean_amount"),
        F.min(x).alias("min_amount"),
        F.max(x).alias("max_amount"),
        F.var_pop(x).alias("var_pop"),
        F.var_samp(x).alias("var_samp"),
        F.stddev_pop(x).alias("stddev_pop"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
        F.min_by(x, F.col(order)).alias("first_amount"),
        F.max_by(x, F.col(order)).alias("last_amount"),
    ]


def sales_statistics_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per company, the full profile of sale amounts."""
    return sales(spark, folder).groupBy("company").agg(
        F.count("*").alias("n_rows"), *amount_profile()) \
        .select("company", "n_rows", "n_amounts", "sum_amount", "sum_distinct_amount",
                "mean_amount", "min_amount", "max_amount", "var_pop", "var_samp", "stddev_pop",
                "skewness", "kurtosis", "first_amount", "last_amount")


def sales_whole_table_profile(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """One-row profile of all sale amounts as delivered, plus an approximate distinct count."""
    raw = read_table(spark, folder, "staff_sales")
    return raw.agg(*amount_profile(),
                   F.approx_count_distinct("amount", rsd).alias("approx_distinct_amounts"))


def seller_amount_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and seller: amounts in booking order and the sorted distinct amounts.

    The list is built from (sale_id, amount) pairs sorted once per group, so the order never
    depends on how rows arrive."""
    named = sales(spark, folder).filter(F.col("person").isNotNull())
    pairs = F.collect_list(F.when(F.col("amount").isNotNull(), F.struct("sale_id", "amount")))
    return (named.groupBy("company", "person").agg(
        F.count("*").alias("n_sales"), pairs.alias("_pairs"),
        F.collect_set("amount").alias("_set"))
        .select("company", "person", "n_sales",
                F.transform(F.array_sort("_pairs"), lambda p: p["amount"]).alias("amounts"),
                F.array_sort("_set").alias("distinct_amounts")))


def company_approx_sellers(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Per company: exact rows and HyperLogLog++ estimates of distinct sellers and amounts."""
    return sales(spark, folder).groupBy("company").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("person", rsd).alias("approx_sellers"),
        F.approx_count_distinct("amount", rsd).alias("approx_amounts"))


def sale_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A printable receipt line and the seller's initials for every sale."""
    unknown = F.lit("unknown")
    receipt = F.concat_ws(" / ", F.col("company"), F.coalesce("person", unknown),
                          F.coalesce(zero_padded("amount", 6), unknown))
    return sales(spark, folder).select("sale_id", receipt.alias("receipt"),
                                       slice_text("person", 0, 2).alias("initials"))


def company_seller_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: seller -> total sales map, sorted seller list and top seller.

    Totals are summed per (company, seller) first, so the per-company step sees one row per
    seller however many sales a company books."""
    totals = (sales(spark, folder).filter(F.col("person").isNotNull())
              .groupBy("company", "person")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total")))
    entries = F.array_sort(F.collect_list(F.struct("person", "total")))
    return (totals.groupBy("company").agg(
        entries.alias("_entries"),
        F.min_by("person", F.struct((-F.col("total")).alias("t"), F.col("person"))).alias("top_seller"))
        .select("company", F.map_from_entries("_entries").alias("seller_totals"), "top_seller")
        .select("company", "seller_totals", sorted_keys("seller_totals").alias("sellers"),
                "top_seller"))


def sales_amount_bands(spark: SparkSession, folder: str, width: int = 100, top: int = 1000) -> DataFrame:
    """Per company and band of sale amounts: sales, their total, and the sales of each seller.

    Bands are ``width`` wide from 0 to ``top``, with an open one at either end; a company has a row for
    every band. ``seller_sales`` always has an entry '' for sales without a seller's name, and ``sellers``
    lists it first, then the others by falling number of sales."""
    booked = sales(spark, folder)
    starts = step_range(0, top, width)
    last = top // width + 1
    amount = F.col("amount")
    band = (F.when(amount < 0, 0).when(amount >= top, last)
            .otherwise(F.floor(amount / width) + 1).cast("int"))
    per_seller = (booked.filter(amount.isNotNull())
                  .groupBy("company", band.alias("band"), F.coalesce("person", F.lit("")).alias("seller"))
                  .agg(F.count("*").alias("n"), F.sum("amount").alias("total")))
    per_band = per_seller.groupBy("company", "band").agg(
        F.sum("n").alias("sales"), F.sum("total").alias("total_amount"),
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "seller"))).alias("_ranked"))
    bounds = prepend(F.transform(starts, lambda s: F.struct(s.alias("low"), (s + width).alias("high"))),
                     F.struct(F.lit(None).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high")))
    bounds = F.array_append(bounds, F.struct(F.lit(top).cast("bigint").alias("low"), F.lit(None).cast("bigint").alias("high")))
    grid = booked.select("company").distinct().select("company", F.posexplode(bounds).alias("band", "_bound"))
    ranked = F.coalesce("_ranked", F.array().cast("array<struct<rank:bigint,seller:string>>"))
    named = F.filter(ranked, lambda s: s["seller"] != "")
    unnamed = F.coalesce(F.get(F.filter(ranked, lambda s: s["seller"] == ""), F.lit(0))["rank"], F.lit(0))
    counts = F.map_from_entries(F.transform(named, lambda s: F.struct(s["seller"], -s["rank"])))
    return grid.join(per_band, ["company", "band"], "left").select(
        "company", "band", F.col("_bound.low").alias("band_start"), F.col("_bound.high").alias("band_end"),
        F.coalesce("sales", F.lit(0)).alias("sales"), F.coalesce("total_amount", F.lit(0)).alias("total_amount"),
        map_put(counts, "", -unnamed).alias("seller_sales"),
        prepend(F.transform(named, lambda s: s["seller"]), F.lit("")).alias("sellers"))


# Reference SQL (DuckDB) for the queries above, over a view named staff_sales.

NORMALISED_SALES_SQL = r"""
SELECT sale_id, upper(regexp_replace(company, '^\s+|\s+$', '', 'g')) AS company,
       nullif(regexp_replace(person, '^\s+|\s+$', '', 'g'), '') AS person, amount
FROM staff_sales
"""

SALES_RECORD_LOAD_SQL = NORMALISED_SALES_SQL


def _profile_sql(source: str, group: str | None) -> str:
    key = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    join = f"USING ({group})" if group else "ON TRUE"
    return f"""
WITH s AS ({source}),
     m AS (SELECT {key}avg(amount) AS mu FROM s {by}),
     c AS (SELECT {key}count(amount) AS n, sum(power(amount - mu, 2)) AS m2,
                  sum(power(amount - mu, 3)) AS m3, sum(power(amount - mu, 4)) AS m4
           FROM s JOIN m {join} {by})
SELECT {key}{'count(*) AS n_rows, ' if group else ''}count(amount) AS n_amounts,
       CAST(sum(amount) AS BIGINT) AS sum_amount,
       CAST(sum(DISTINCT amount) AS BIGINT) AS sum_distinct_amount, avg(amount) AS mean_amount,
       min(amount) AS min_amount, max(amount) AS max_amount,
       any_value(c.m2 / c.n) AS var_pop,
       any_value(CASE WHEN c.n >= 2 THEN c.m2 / (c.n - 1) END) AS var_samp,
       any_value(sqrt(c.m2 / c.n)) AS stddev_pop,
       any_value(CASE WHEN c.m2 <> 0 THEN sqrt(c.n) * c.m3 / power(c.m2, 1.5) END) AS skewness,
       any_value(CASE WHEN c.m2 <> 0 THEN c.n * c.m4 / (c.m2 * c.m2) - 3 END) AS kurtosis,
       arg_min_null(amount, sale_id) AS first_amount, arg_max_null(amount, sale_id) AS last_amount
FROM s JOIN c {join} {by}
"""


SALES_STATISTICS_PROFILE_SQL = _profile_sql(NORMALISED_SALES_SQL, "company")

SELLER_AMOUNT_LISTS_SQL = f"""
SELECT company, person, count(*) AS n_sales,
       coalesce(list(amount ORDER BY sale_id) FILTER (WHERE amount IS NOT NULL), []) AS amounts,
       coalesce(list(DISTINCT amount ORDER BY amount) FILTER (WHERE amount IS NOT NULL), [])
         AS distinct_amounts
FROM ({NORMALISED_SALES_SQL}) s WHERE person IS NOT NULL GROUP BY company, person
"""

SALE_RECEIPT_LINES_SQL = f"""
SELECT sale_id,
       company || ' / ' || coalesce(person, 'unknown') || ' / '
         || coalesce(printf('%06d', amount), 'unknown') AS receipt,
       substring(person, 1, 2) AS initials
FROM ({NORMALISED_SALES_SQL}) s
"""

COMPANY_SELLER_MAPS_SQL = f"""
WITH t AS (SELECT company, person, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
           FROM ({NORMALISED_SALES_SQL}) s WHERE person IS NOT NULL GROUP BY company, person)
SELECT company, map_from_entries(list(struct_pack(k := person, v := total) ORDER BY person))
         AS seller_totals,
       list(person ORDER BY person) AS sellers,
       arg_min(person, (-total, person)) AS top_seller
FROM t GROUP BY company
"""
