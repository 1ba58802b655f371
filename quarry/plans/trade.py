"""Shipping and trade ledger of fish products: bills of lading and the deals against them.

A bill of lading ships ``places`` packages of ``package_kg`` kilograms; deals
sell or store those packages. One vessel carries a large share of all bills,
so every per-vessel figure is a map-side combined aggregation, and deals are
reduced to one row per bill number before they meet the bills.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import net_weight, norm_lower
from quarry.operators.quality import ColumnRule, check_columns, duplicate_keys
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

# Operation of a bill (exact text) → holder table that records its shipments.
HOLDER_BY_OPERATION = {
    "экспорт": "export",
    "внутренний рынок": "domestic",
    "хранение": "storage",
}
# Operation name of sample shipments.
SAMPLE_OPERATION = "образец"
# Vessel category map: the trawlers; every other vessel is a seiner.
TRAWLERS = ["Северный Ветер", "Капитан Орлов", "Морской Лев", "Полярная Звезда"]
# A bill number: vessel code, transport code, '-', invoice digits, company letter.
BILL_NUMBER_PATTERN = r"^([A-Z]{2})([A-Z]{2})-([0-9]+)([A-Z])\z"

LEDGER_NOT_NULL = ["bill_id", "route_number", "conosament", "vessel", "transport", "production",
                   "package_kg", "places", "operation_type"]


def with_net_weight(bills: DataFrame) -> DataFrame:
    """Bills with the generated ``total_net_kg`` = package_kg * places, exact in decimals."""
    return bills.withColumn("total_net_kg", net_weight().cast("decimal(19,2)"))


def route_by_operation(bills: DataFrame) -> DataFrame:
    """Distinct (holder, bill number, product, package) triples by the bill's exact operation."""
    holder = F.lit(None).cast("string")
    for op, name in HOLDER_BY_OPERATION.items():
        holder = F.when(F.col("operation_type") == op, F.lit(name)).otherwise(holder)
    return (bills.select(holder.alias("holder"), "conosament", "production", "package_kg")
                 .where(F.col("holder").isNotNull()).distinct())


def route_stream(bills: DataFrame, holders: str, checkpoint: str) -> None:
    """Route newly arriving bills to the holders, each triple once, then stop.

    Each micro-batch writes the triples no earlier batch holds to its own
    ``batch=<id>`` slice, so a replayed batch rewrites the same slice and
    never adds a triple twice.
    """
    spark = bills.sparkSession
    cols = ["holder", "conosament", "production", "package_kg"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = route_by_operation(batch)
        try:
            held = (spark.read.option("basePath", holders).parquet(f"{holders}/batch=*")
                         .where(F.col("batch") != batch_id).select(*cols))
            new = new.join(held, cols, "left_anti")
        except AnalysisException:  # nothing routed yet
            pass
        new.write.mode("overwrite").parquet(f"{holders}/batch={batch_id}")

    query = (bills.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    query.awaitTermination()


def holder_conflicts(routed: DataFrame) -> DataFrame:
    """Bill numbers that sit in one holder with more than one product or package."""
    return (routed.groupBy("holder", "conosament").agg(F.count(F.lit(1)).alias("triples"))
                  .where(F.col("triples") > 1))


def total_products(bills: DataFrame) -> DataFrame:
    """Per product: total packages (int) and total net weight (double)."""
    return bills.groupBy("production").agg(
        F.sum("places").cast("int").alias("total_places"),
        F.sum(net_weight()).cast("double").alias("total_products"))


def output_by_vessel(bills: DataFrame) -> DataFrame:
    """Report A: bills, packages and net weight per vessel and company."""
    return bills.groupBy("vessel", "company").agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("places").cast("bigint").alias("packages"),
        F.sum(net_weight()).cast("decimal(29,2)").alias("net_weight_kg"))


def _deal_amount() -> F.Column:
    return F.when(F.col("price").isNotNull(), net_weight() * F.col("price"))


def _buyers(deals: DataFrame, kind: str) -> DataFrame:
    return (deals.where(F.col("deal_kind") == kind)
                 .withColumn("buyer", norm_lower("counterparty"))
                 .where(F.col("buyer").isNotNull())
                 .groupBy("buyer")
                 .agg(F.count(F.lit(1)).alias("deals"),
                      F.sum(_deal_amount()).cast("decimal(38,2)").alias("amount")))


def top_export_clients(deals: DataFrame, n: int = 10) -> DataFrame:
    """Report B: the ``n`` export buyers with most revenue, buyer name breaking ties."""
    order = [F.col("revenue").desc(), F.col("buyer").asc()]
    top = _buyers(deals, "export").withColumnRenamed("amount", "revenue").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
                      "buyer", "deals", "revenue")


def top_domestic_buyer(deals: DataFrame) -> DataFrame:
    """Report C: the domestic buyer with the largest amount (buyer name breaking ties)."""
    return (_buyers(deals, "domestic").orderBy(F.col("amount").desc(), F.col("buyer").asc())
                                      .limit(1).select("buyer", "deals", "amount"))


def samples_by_package(bills: DataFrame) -> DataFrame:
    """Report D: sample shipments per product and package weight."""
    return (bills.where(norm_lower("operation_type") == SAMPLE_OPERATION)
                 .groupBy("production", "package_kg")
                 .agg(F.count(F.lit(1)).alias("bills"),
                      F.sum("places").cast("bigint").alias("places"),
                      F.sum(net_weight()).cast("decimal(29,2)").alias("net_weight_kg")))


def counterparty_summary(deals: DataFrame) -> DataFrame:
    """Report E: deals, net weight, amount and first/last deal per counterparty and deal kind."""
    return (deals.withColumn("counterparty", norm_lower("counterparty"))
                 .where(F.col("counterparty").isNotNull())
                 .groupBy("counterparty", "deal_kind")
                 .agg(F.count(F.lit(1)).alias("deals"),
                      F.sum(net_weight()).cast("decimal(29,2)").alias("net_weight_kg"),
                      F.sum(_deal_amount()).cast("decimal(38,2)").alias("amount"),
                      F.min("deal_date").alias("first_deal"),
                      F.max("deal_date").alias("last_deal")))


def stock_balance(bills: DataFrame, deals: DataFrame) -> DataFrame:
    """Packages shipped minus packages disposed by deals, per vessel, company and operation."""
    disposed = (deals.where(F.col("bl_num").isNotNull()).groupBy("bl_num")
                     .agg(F.sum("places").alias("_disposed")))
    per_bill = bills.join(disposed, bills["conosament"] == disposed["bl_num"], "left")
    return (per_bill.groupBy("vessel", "company", norm_lower("operation_type").alias("operation"))
                    .agg(F.sum("places").cast("bigint").alias("shipped_places"),
                         F.coalesce(F.sum("_disposed"), F.lit(0)).cast("bigint")
                         .alias("disposed_places"))
                    .withColumn("balance_places",
                                F.col("shipped_places") - F.col("disposed_places")))


def vessel_comparison(bills: DataFrame, trawlers: list[str] | None = None) -> DataFrame:
    """Each vessel's net weight against the mean of its category, with its rank there.

    Bills are reduced to one row per vessel first; the category windows only
    see that small table.
    """
    names = trawlers if trawlers is not None else TRAWLERS
    per_vessel = (bills.groupBy("vessel").agg(F.sum(net_weight()).cast("double")
                                              .alias("net_weight_kg"))
                       .withColumn("category", F.when(F.col("vessel").isin(names), "trawler")
                                   .otherwise("seiner")))
    by_cat = Window.partitionBy("category")
    return per_vessel.select(
        "vessel", "category", "net_weight_kg",
        F.avg("net_weight_kg").over(by_cat).alias("category_mean"),
        (F.col("net_weight_kg") - F.avg("net_weight_kg").over(by_cat)).alias("diff"),
        F.rank().over(by_cat.orderBy(F.col("net_weight_kg").desc())).cast("int")
        .alias("rank_in_category"))


def bill_number_parts(bills: DataFrame) -> DataFrame:
    """Split each bill number into its parts; NULL parts and valid = false when malformed."""
    c = F.col("conosament")
    valid = F.coalesce(c.rlike(BILL_NUMBER_PATTERN), F.lit(False))

    def part(i):
        return F.when(valid, F.regexp_extract(c, BILL_NUMBER_PATTERN, i))

    return bills.select(
        "bill_id", "conosament", valid.alias("valid"),
        part(1).alias("vessel_code"), part(2).alias("transport_code"),
        part(3).try_cast("bigint").alias("invoice_number"), part(4).alias("company_letter"))


def register_total_products_function(spark: SparkSession, bills: DataFrame,
                                    view: str = "bills_of_lading") -> None:
    """Expose ``total_products()`` as a SQL table function over ``bills`` for SQL users.

    ``SELECT * FROM total_products()`` returns the same rows as
    ``total_products(bills)``; Catalyst inlines the function body like a view.
    """
    bills.createOrReplaceTempView(view)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION total_products()
        RETURNS TABLE (production STRING, total_places INT, total_products DOUBLE)
        RETURN SELECT production, CAST(sum(places) AS INT),
                      CAST(sum(package_kg * places) AS DOUBLE)
               FROM {view} GROUP BY production""")


_NET = "package_kg * places"
_AMT = "CASE WHEN price IS NOT NULL THEN package_kg * places * price END"

LOAD_BILLS_OF_LADING_SQL = f"""
SELECT *, CAST({_NET} AS DECIMAL(19,2)) AS total_net_kg FROM bills_of_lading
"""

ROUTE_BY_OPERATION_SQL = """
SELECT DISTINCT CASE operation_type WHEN 'экспорт' THEN 'export'
                WHEN 'внутренний рынок' THEN 'domestic' WHEN 'хранение' THEN 'storage' END AS holder,
       conosament, production, package_kg
FROM bills_of_lading WHERE operation_type IN ('экспорт', 'внутренний рынок', 'хранение')
"""

TOTAL_PRODUCTS_SQL = f"""
SELECT production, CAST(sum(places) AS INTEGER) AS total_places,
       CAST(sum({_NET}) AS DOUBLE) AS total_products
FROM bills_of_lading GROUP BY production
"""

OUTPUT_BY_VESSEL_SQL = f"""
SELECT vessel, company, count(*) AS bills, sum(places) AS packages,
       CAST(sum({_NET}) AS DECIMAL(29,2)) AS net_weight_kg
FROM bills_of_lading GROUP BY vessel, company
"""

TOP_EXPORT_CLIENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY sum({_AMT}) DESC NULLS LAST, lower(trim(counterparty))) AS rank_no,
       lower(trim(counterparty)) AS buyer, count(*) AS deals,
       CAST(sum({_AMT}) AS DECIMAL(38,2)) AS revenue
FROM trade_deals WHERE deal_kind = 'export' AND counterparty IS NOT NULL
GROUP BY 2 ORDER BY rank_no LIMIT 10
"""

TOP_DOMESTIC_BUYER_SQL = f"""
SELECT lower(trim(counterparty)) AS buyer, count(*) AS deals,
       CAST(sum({_AMT}) AS DECIMAL(38,2)) AS amount
FROM trade_deals WHERE deal_kind = 'domestic' AND counterparty IS NOT NULL
GROUP BY 1 ORDER BY sum({_AMT}) DESC NULLS LAST, buyer LIMIT 1
"""

SAMPLES_BY_PACKAGE_SQL = f"""
SELECT production, package_kg, count(*) AS bills, sum(places) AS places,
       CAST(sum({_NET}) AS DECIMAL(29,2)) AS net_weight_kg
FROM bills_of_lading WHERE lower(trim(operation_type)) = 'образец'
GROUP BY production, package_kg
"""

COUNTERPARTY_SUMMARY_SQL = f"""
SELECT lower(trim(counterparty)) AS counterparty, deal_kind, count(*) AS deals,
       CAST(sum({_NET}) AS DECIMAL(29,2)) AS net_weight_kg,
       CAST(sum({_AMT}) AS DECIMAL(38,2)) AS amount,
       min(deal_date) AS first_deal, max(deal_date) AS last_deal
FROM trade_deals WHERE counterparty IS NOT NULL GROUP BY 1, 2
"""

STOCK_BALANCE_SQL = """
WITH d AS (SELECT bl_num, sum(places) AS disposed FROM trade_deals
           WHERE bl_num IS NOT NULL GROUP BY bl_num)
SELECT b.vessel, b.company, lower(trim(b.operation_type)) AS operation,
       sum(b.places) AS shipped_places, coalesce(sum(d.disposed), 0) AS disposed_places,
       sum(b.places) - coalesce(sum(d.disposed), 0) AS balance_places
FROM bills_of_lading b LEFT JOIN d ON d.bl_num = b.conosament
GROUP BY 1, 2, 3
"""

VESSEL_COMPARISON_SQL = f"""
WITH v AS (SELECT vessel, CAST(sum({_NET}) AS DOUBLE) AS net_weight_kg,
                  CASE WHEN vessel IN ('Северный Ветер', 'Капитан Орлов', 'Морской Лев',
                                       'Полярная Звезда') THEN 'trawler' ELSE 'seiner' END AS category
           FROM bills_of_lading GROUP BY vessel)
SELECT vessel, category, net_weight_kg,
       avg(net_weight_kg) OVER (PARTITION BY category) AS category_mean,
       net_weight_kg - avg(net_weight_kg) OVER (PARTITION BY category) AS diff,
       CAST(rank() OVER (PARTITION BY category ORDER BY net_weight_kg DESC) AS INTEGER)
         AS rank_in_category
FROM v
"""

BILL_NUMBER_PARTS_SQL = """
SELECT bill_id, conosament,
       coalesce(regexp_full_match(conosament, '([A-Z]{2})([A-Z]{2})-([0-9]+)([A-Z])'), false) AS valid,
       CASE WHEN regexp_full_match(conosament, '([A-Z]{2})([A-Z]{2})-([0-9]+)([A-Z])')
            THEN substr(conosament, 1, 2) END AS vessel_code,
       CASE WHEN regexp_full_match(conosament, '([A-Z]{2})([A-Z]{2})-([0-9]+)([A-Z])')
            THEN substr(conosament, 3, 2) END AS transport_code,
       CASE WHEN regexp_full_match(conosament, '([A-Z]{2})([A-Z]{2})-([0-9]+)([A-Z])')
            THEN TRY_CAST(substr(conosament, 6, length(conosament) - 6) AS BIGINT) END
         AS invoice_number,
       CASE WHEN regexp_full_match(conosament, '([A-Z]{2})([A-Z]{2})-([0-9]+)([A-Z])')
            THEN right(conosament, 1) END AS company_letter
FROM bills_of_lading
"""


# ---------------------------------------------------------------- jobs

def _bills(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "bills_of_lading")


def _deals(spark: SparkSession, src: str) -> DataFrame:
    return read_table(spark, src, "trade_deals")


def run_load_bills_of_lading(spark: SparkSession, src: str) -> DataFrame:
    """Write the ledger with net weight, plus NOT NULL and duplicate-number reports."""
    out = run_folder(spark, "load_bills_of_lading")
    bills = _bills(spark, src)
    check_columns(bills, [ColumnRule(c, "not_null") for c in LEDGER_NOT_NULL]) \
        .write.mode("overwrite").parquet(f"{out}/not_null_report")
    duplicate_keys(bills, ["conosament"]).write.mode("overwrite").parquet(f"{out}/duplicate_bills")
    return persist(with_net_weight(bills), f"{out}/bills_of_lading")


def run_route_by_operation(spark: SparkSession, src: str) -> DataFrame:
    """Write each holder as its own partition and report bill numbers with conflicting triples."""
    out = run_folder(spark, "route_by_operation")
    routed = persist(route_by_operation(_bills(spark, src)), f"{out}/holders",
                     partition_by=["holder"])
    holder_conflicts(routed).write.mode("overwrite").parquet(f"{out}/conflicts")
    return routed.select("holder", "conosament", "production", "package_kg")


def run_total_products(spark: SparkSession, src: str) -> DataFrame:
    return total_products(_bills(spark, src))


def run_output_by_vessel(spark: SparkSession, src: str) -> DataFrame:
    return output_by_vessel(_bills(spark, src))


def run_top_export_clients(spark: SparkSession, src: str) -> DataFrame:
    return top_export_clients(_deals(spark, src))


def run_top_domestic_buyer(spark: SparkSession, src: str) -> DataFrame:
    return top_domestic_buyer(_deals(spark, src))


def run_samples_by_package(spark: SparkSession, src: str) -> DataFrame:
    return samples_by_package(_bills(spark, src))


def run_counterparty_summary(spark: SparkSession, src: str) -> DataFrame:
    return counterparty_summary(_deals(spark, src))


def run_stock_balance(spark: SparkSession, src: str) -> DataFrame:
    return stock_balance(_bills(spark, src), _deals(spark, src))


def run_vessel_comparison(spark: SparkSession, src: str) -> DataFrame:
    return vessel_comparison(_bills(spark, src))


def run_bill_number_parts(spark: SparkSession, src: str) -> DataFrame:
    return bill_number_parts(_bills(spark, src))
