"""Trade deals against bills of lading: bill numbers, their repair, and the deal ledgers.

A deal that names no known bill would never count against stock. Its invoice, product and
package size often still point at one bill; such deals are mended before they are checked
and split over the ledgers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import net_weight
from quarry.plans.trade import BILL_NUMBER_PATTERN, route_by_operation, stock_balance, with_net_weight
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table

# Codes that make up a bill number.
VESSEL_CODES = {"Северный Ветер": "SV", "Капитан Орлов": "KO", "Морской Лев": "ML", "Полярная Звезда": "PZ",
                "Бора": "BR", "Альбатрос": "AL", "Тихий Берег": "TB", "Ледокол-7": "LK"}
TRANSPORT_CODES = {"Восток-1": "VS", "Пассат": "PS", "Нордвик": "NR", "Сахалин Трейдер": "ST", "Рейд": "RD"}
COMPANY_LETTERS = {"Рыбфлот": "A", "Океан-Тех": "B", "Бухта Северная": "C", "Дальпромрыба": "D", "Акватория": "E"}
INVOICE_PATTERN = r"^INV([0-9]+)\z"
DEAL_KINDS = ["export", "domestic", "storage"]

# Tables of the whole ledger: name → (stored table, its partition).
LEDGER_TABLES = {
    "export_holder": ("holders", "export"), "inner_holder": ("holders", "domestic"), "storage_holder": ("holders", "storage"),
    "export": ("deals", "export"), "inner_market": ("deals", "domestic"), "storage": ("deals", "storage"),
    "quarantine": ("deals", "quarantine"),
}


def build_bill_numbers(bills: DataFrame) -> DataFrame:
    """The number each bill should carry, and whether the stored one equals it.

    A missing or unknown name, or a stored number without invoice digits, leaves both NULL.
    """
    def code(column: str, codes: dict[str, str]):
        return F.try_element_at(F.create_map(*(F.lit(x) for pair in codes.items() for x in pair)), F.col(column))

    stored = F.col("conosament")
    digits = F.when(stored.rlike(BILL_NUMBER_PATTERN), F.regexp_extract(stored, BILL_NUMBER_PATTERN, 3))
    built = F.concat(code("vessel", VESSEL_CODES), code("transport", TRANSPORT_CODES), F.lit("-"), digits, code("company", COMPANY_LETTERS))
    return (bills.select("bill_id", "conosament", built.alias("built_number"))
                 .withColumn("matches", F.col("built_number") == stored))


def _invoice_number(column: str, pattern: str, group: int) -> F.Column:
    """Invoice digits without leading zeros; NULL where the text has another form."""
    text = F.col(column)
    return F.when(text.rlike(pattern), F.regexp_replace(F.regexp_extract(text, pattern, group), "^0+(?=.)", ""))


def _known_numbers(bills: DataFrame) -> DataFrame:
    return bills.select(F.col("conosament").alias("bl_num"), F.lit(True).alias("known")).where("bl_num is not null").distinct()


def with_repaired_bills(deals: DataFrame, bills: DataFrame) -> DataFrame:
    """Deals with ``new_bl_num`` and ``status``: known, repaired, ambiguous or unmatched.

    Bills are first reduced to one row per invoice, product and package size, so no deal
    is multiplied however many bills it could belong to.
    """
    candidates = (bills.select(_invoice_number("conosament", BILL_NUMBER_PATTERN, 3).alias("invoice_number"),
                               F.col("production").alias("product"), "package_kg", "conosament")
                       .where("invoice_number is not null")
                       .groupBy("invoice_number", "product", "package_kg")
                       .agg(F.min("conosament").alias("first_number"), F.max("conosament").alias("last_number")))
    one = F.col("first_number") == F.col("last_number")
    status = (F.when(F.col("known"), "known").when(one, "repaired")
               .when(F.col("first_number").isNotNull(), "ambiguous").otherwise("unmatched"))
    return (deals.withColumn("invoice_number", _invoice_number("invoice", INVOICE_PATTERN, 1))
                 .join(_known_numbers(bills), "bl_num", "left")
                 .join(candidates, ["invoice_number", "product", "package_kg"], "left")
                 .withColumn("status", status)
                 .withColumn("new_bl_num", F.when(F.col("status") == "repaired", F.col("first_number")).otherwise(F.col("bl_num")))
                 .select(*deals.columns, "new_bl_num", "status"))


def check_deals(deals: DataFrame, bills: DataFrame) -> DataFrame:
    """Deals with net weight, amount and the names of the ledger constraints they break."""
    kind = F.col("deal_kind")
    broken = {
        "unknown_kind": ~F.coalesce(kind.isin(DEAL_KINDS), F.lit(False)),
        "null_agreement": kind.isin("export", "storage") & F.col("agreement_num").isNull(),
        "null_client": (kind == "domestic") & F.col("counterparty").isNull(),
        "null_bill": F.col("bl_num").isNull(),
        "unknown_bill": F.col("bl_num").isNotNull() & F.col("known").isNull(),
        "null_price": F.col("price").isNull(),
    }
    return (deals.join(_known_numbers(bills), "bl_num", "left")
                 .select(*deals.columns, net_weight().cast("decimal(19,2)").alias("net_weight_kg"),
                         F.round(F.col("package_kg") * F.col("places") * F.col("price"), 2).cast("decimal(38,2)").alias("amount"),
                         F.array_compact(F.array(*(F.when(c, name) for name, c in broken.items()))).alias("problems")))


def write_deals(checked: DataFrame, path: str, on_problem: str = "quarantine") -> DataFrame:
    """Write checked deals to ``path``, one partition per ledger, replacing what it held.

    Deals with problems go to the ``quarantine`` partition; with ``on_problem="fail"`` any
    such deal raises ValueError and nothing is written.
    """
    if on_problem not in ("quarantine", "fail"):
        raise ValueError(f"on_problem must be 'quarantine' or 'fail', not {on_problem!r}")
    bad = F.size("problems") > 0
    if on_problem == "fail":
        count = checked.where(bad).count()
        if count:
            raise ValueError(f"{count} deals break the ledgers' constraints")
    return _write_parts(checked.withColumn("ledger", F.when(bad, "quarantine").otherwise(F.col("deal_kind"))), path, "ledger")


def _write_parts(rows: DataFrame, path: str, part: str) -> DataFrame:
    """Write by partition and read back; the given schema also reads a table without rows."""
    rows.write.mode("overwrite").partitionBy(part).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def build_trade_ledger(bills: DataFrame, deals: DataFrame, target: str) -> DataFrame:
    """Write the whole ledger below ``target`` and report rows, weight and amount per table.

    A second run on the same inputs replaces every table by an equal one.
    """
    loaded = persist(with_net_weight(bills), f"{target}/conosaments")
    holders = _write_parts(route_by_operation(loaded), f"{target}/holders", "holder")
    mended = with_repaired_bills(deals, loaded).withColumn("bl_num", F.col("new_bl_num")).select(*deals.columns)
    ledger = write_deals(check_deals(mended, loaded), f"{target}/deals")
    stock_balance(loaded, ledger.where("ledger <> 'quarantine'")).write.mode("overwrite").parquet(f"{target}/stock_balance")

    nothing = F.lit(None).cast("decimal(38,2)")
    rows = F.count(F.lit(1)).alias("row_count")
    parts = (holders.groupBy(F.lit("holders").alias("stored"), F.col("holder").alias("part"))
                    .agg(rows, nothing.alias("weight"), nothing.alias("amount"))
                    .union(ledger.groupBy(F.lit("deals"), "ledger").agg(rows, F.sum("net_weight_kg"), F.sum("amount"))))
    names = loaded.sparkSession.createDataFrame([(name, *place) for name, place in LEDGER_TABLES.items()],
                                                "table_name string, stored string, part string")

    def total(column: str):
        return F.when(F.col("stored") == "deals", F.coalesce(column, F.lit(0))).cast("decimal(38,2)").alias(column)

    split = names.join(parts, ["stored", "part"], "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"), total("weight").alias("net_weight_kg"), total("amount"))
    whole = loaded.agg(rows, F.coalesce(F.sum("total_net_kg"), F.lit(0)).cast("decimal(38,2)").alias("net_weight_kg"))
    return whole.select(F.lit("conosaments").alias("table_name"), "row_count", "net_weight_kg", nothing.alias("amount")).union(split)


BUILD_BILL_NUMBERS_SQL = """
WITH codes(kind, name, code) AS (VALUES
  ('v', 'Северный Ветер', 'SV'), ('v', 'Капитан Орлов', 'KO'), ('v', 'Морской Лев', 'ML'), ('v', 'Полярная Звезда', 'PZ'),
  ('v', 'Бора', 'BR'), ('v', 'Альбатрос', 'AL'), ('v', 'Тихий Берег', 'TB'), ('v', 'Ледокол-7', 'LK'),
  ('t', 'Восток-1', 'VS'), ('t', 'Пассат', 'PS'), ('t', 'Нордвик', 'NR'), ('t', 'Сахалин Трейдер', 'ST'), ('t', 'Рейд', 'RD'),
  ('c', 'Рыбфлот', 'A'), ('c', 'Океан-Тех', 'B'), ('c', 'Бухта Северная', 'C'), ('c', 'Дальпромрыба', 'D'), ('c', 'Акватория', 'E')),
built AS (
  SELECT b.bill_id, b.conosament, v.code || t.code || '-' ||
         CASE WHEN regexp_full_match(b.conosament, '[A-Z]{4}-[0-9]+[A-Z]') THEN regexp_extract(b.conosament, '[0-9]+') END
         || c.code AS built_number
  FROM bills_of_lading b
  LEFT JOIN codes v ON v.kind = 'v' AND v.name = b.vessel
  LEFT JOIN codes t ON t.kind = 't' AND t.name = b.transport
  LEFT JOIN codes c ON c.kind = 'c' AND c.name = b.company)
SELECT *, built_number = conosament AS matches FROM built
"""

REPAIR_DEAL_BILLS_SQL = """
WITH options AS (
  SELECT d.deal_id, count(DISTINCT b.conosament) AS n, min(b.conosament) AS number
  FROM trade_deals d JOIN bills_of_lading b
    ON regexp_full_match(d.invoice, 'INV[0-9]+') AND regexp_full_match(b.conosament, '[A-Z]{4}-[0-9]+[A-Z]')
   AND TRY_CAST(substr(d.invoice, 4) AS HUGEINT) = TRY_CAST(regexp_extract(b.conosament, '[0-9]+') AS HUGEINT)
   AND b.production = d.product AND b.package_kg = d.package_kg
  GROUP BY 1),
judged AS (
  SELECT d.deal_id, d.bl_num, o.number,
         CASE WHEN d.bl_num IN (SELECT conosament FROM bills_of_lading WHERE conosament IS NOT NULL) THEN 'known'
              WHEN o.n = 1 THEN 'repaired' WHEN o.n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
  FROM trade_deals d LEFT JOIN options o USING (deal_id))
SELECT deal_id, bl_num, CASE WHEN status = 'repaired' THEN number ELSE bl_num END AS new_bl_num, status FROM judged
"""

LOAD_TRADE_DEALS_SQL = """
SELECT d.*, CAST(package_kg * places AS DECIMAL(19,2)) AS net_weight_kg,
       CAST(round(CAST(package_kg * places AS DECIMAL(16,2)) * CAST(price AS DECIMAL(19,2)), 2) AS DECIMAL(38,2)) AS amount,
       [x FOR x IN [
         CASE WHEN deal_kind IS NULL OR deal_kind NOT IN ('export', 'domestic', 'storage') THEN 'unknown_kind' END,
         CASE WHEN deal_kind IN ('export', 'storage') AND agreement_num IS NULL THEN 'null_agreement' END,
         CASE WHEN deal_kind = 'domestic' AND counterparty IS NULL THEN 'null_client' END,
         CASE WHEN bl_num IS NULL THEN 'null_bill' END,
         CASE WHEN bl_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bills_of_lading b WHERE b.conosament = d.bl_num)
              THEN 'unknown_bill' END,
         CASE WHEN price IS NULL THEN 'null_price' END] IF x IS NOT NULL] AS problems
FROM trade_deals d
"""


def _tables(spark: SparkSession, src: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, src, "trade_deals"), read_table(spark, src, "bills_of_lading")


def run_build_bill_numbers(spark: SparkSession, src: str) -> DataFrame:
    """Built and stored number of every bill."""
    return build_bill_numbers(read_table(spark, src, "bills_of_lading"))


def run_repair_deal_bills(spark: SparkSession, src: str) -> DataFrame:
    """Write every deal's mended bill number and the number of deals per status."""
    out = run_folder(spark, "repair_deal_bills")
    repaired = persist(with_repaired_bills(*_tables(spark, src)).select("deal_id", "bl_num", "new_bl_num", "status"), f"{out}/deals")
    repaired.groupBy("status").count().write.mode("overwrite").parquet(f"{out}/status_counts")
    return repaired


def run_load_trade_deals(spark: SparkSession, src: str) -> DataFrame:
    """Write the deal ledgers and the quarantine; returns all deals."""
    return write_deals(check_deals(*_tables(spark, src)), f"{run_folder(spark, 'load_trade_deals')}/deals").drop("ledger")


def run_build_trade_ledger(spark: SparkSession, src: str) -> DataFrame:
    """Build the whole trade ledger in a fresh folder."""
    deals, bills = _tables(spark, src)
    return build_trade_ledger(bills, deals, run_folder(spark, "build_trade_ledger"))
