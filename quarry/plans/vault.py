"""Data Vault over staged retail order lines: hubs, a sales link and satellites.

Business keys are trimmed and upper-cased, joined with ``'||'`` and hashed
with MD5. Hubs and the link keep the first load that saw a key; satellites
add a version only when a key's attributes change from its previous version
(NULL equal to NULL). Loads are append-only: an existing vault is passed in
and only new keys and changed versions are returned for appending, so
re-applying a load adds nothing. The stored tables are distributed by hash key,
so that a load, a report or a key check joins them without a shuffle.

Every step reduces the staged rows to one row per key (and load) with a
map-side combined aggregation before any window or join runs, so a hot
business key never holds more rows in a task than it has loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import count_if, norm_upper
from quarry.operators.joins import broadcast_if_small
from quarry.operators.quality import QualityError, raise_on_violations, with_problems
from quarry.plans.checks import sales_rules
from quarry.session import persist, read_stored, run_folder, shared_root
from quarry.sources.catalog import BucketedTables
from quarry.sources.tables import read_table

SEP = "||"
# Business-key parts of each hub, in key order.
HUB_PARTS = {
    "order": ["order_id"],
    "product": ["category", "sub_category"],
    "geography": ["country", "state", "city"],
    "segment": ["segment"],
}
LINK_KEYS = ["hk_order", "hk_product", "hk_geography", "hk_segment"]
# Parent key and attributes of each satellite.
SATELLITES = {
    "s_geography": ("hk_geography", ["postal_code", "region"]),
    "s_order_shipping": ("hk_order", ["ship_mode"]),
    "s_sales_metrics": ("link_hash", ["sales", "quantity", "discount", "profit"]),
}
# Hash buckets of each stored table; one bucket of the largest table must fit a task.
BUCKETS = 16
SAT_TYPES = {"postal_code": "string", "region": "string", "ship_mode": "string",
             "sales": "decimal(25,4)", "quantity": "bigint", "discount": "decimal(5,3)",
             "profit": "decimal(25,3)"}


def _joined(parts: list[str]) -> Column:
    return F.concat_ws(SEP, *[F.col(p) for p in parts])


def stage(rows: DataFrame) -> DataFrame:
    """Staged lines with normalised key parts and the four hub hash keys and link hash."""
    parts = [p for ps in HUB_PARTS.values() for p in ps]
    staged = rows.select("row_id", "load_ts", "record_source",
                         *[norm_upper(p).alias(p) for p in parts],
                         "ship_mode", "postal_code", "region", "sales", "quantity", "discount",
                         "profit")
    for hub, ps in HUB_PARTS.items():
        staged = staged.withColumn(f"hk_{hub}", F.md5(_joined(ps)))
    return staged.withColumn("link_hash", F.md5(_joined(LINK_KEYS)))


def _first_seen(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key: the payload of the earliest load's smallest row_id, with that load time."""
    first = F.min_by(F.struct(*[F.col(c) for c in payload + ["load_ts", "record_source"]]),
                     F.struct("load_ts", "row_id"))
    return (df.groupBy(*keys).agg(first.alias("_f"))
              .select(*keys, *[F.col(f"_f.{c}").alias(c) for c in payload],
                      F.col("_f.load_ts").alias("load_date_ts"),
                      F.col("_f.record_source").alias("record_source")))


def load_hub(staged: DataFrame, hub: str, existing: DataFrame | None = None) -> DataFrame:
    """New rows of one hub (hash_key, business_key, load_date_ts, record_source)."""
    keyed = staged.select(F.col(f"hk_{hub}").alias("hash_key"), _joined(HUB_PARTS[hub]).alias("business_key"),
                          "load_ts", "row_id", "record_source")
    rows = _first_seen(keyed, ["hash_key"], ["business_key"])
    return rows if existing is None else rows.join(existing.select("hash_key"), "hash_key", "left_anti")


def load_hubs(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New rows of all hubs, with the hub's name in ``hub``."""
    return reduce(DataFrame.unionByName, [
        load_hub(staged, hub, None if existing is None else existing.where(F.col("hub") == hub))
        .select(F.lit(hub).alias("hub"), "*") for hub in HUB_PARTS])


def load_sales_link(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New link rows, one per distinct combination of the four hub keys."""
    link = _first_seen(staged, ["link_hash"], LINK_KEYS)
    if existing is not None:
        link = link.join(existing.select("link_hash"), "link_hash", "left_anti")
    return link.select("link_hash", *LINK_KEYS, "load_date_ts", "record_source")


def _sat_frame(df: DataFrame, name: str) -> DataFrame:
    cols = [F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c)
            for c, t in SAT_TYPES.items()]
    return df.select(F.lit(name).alias("satellite"), "hash_key", "load_date_ts",
                     "record_source", *cols)


def attribute_sets(staged: DataFrame, satellite: str) -> DataFrame:
    """One attribute set per key of the satellite and load: hash_key, load_date_ts, record_source, attributes."""
    parent, attrs = SATELLITES[satellite]
    groups = staged.groupBy(F.col(parent).alias("hash_key"), F.col("load_ts").alias("load_date_ts"))
    if satellite == "s_sales_metrics":
        sets = groups.agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"), F.max("discount").alias("discount"),
                          F.sum("profit").alias("profit"), F.min_by("record_source", "row_id").alias("record_source"))
    else:
        sets = (groups.agg(F.max_by(F.struct(*attrs, "record_source"), "row_id").alias("_r"))
                .select("hash_key", "load_date_ts", "_r.*"))
    return sets.select("hash_key", "load_date_ts", "record_source", *[F.col(a).cast(SAT_TYPES[a]).alias(a) for a in attrs])


def load_satellite(staged: DataFrame, satellite: str, existing: DataFrame | None = None) -> DataFrame:
    """New versions of one satellite: the first of a key, or one whose attributes changed.

    With ``existing``, the stored versions of the staged keys take part in the comparison but are not
    returned again, so a load can be applied once more at any time.
    """
    new = attribute_sets(staged, satellite)
    rows = new.withColumn("_new", F.lit(True))
    if existing is not None:
        stored = existing.select(*new.columns).join(new.select("hash_key").distinct(), "hash_key", "left_semi")
        rows = (rows.join(stored.select("hash_key", "load_date_ts"), ["hash_key", "load_date_ts"], "left_anti")
                .unionByName(stored.withColumn("_new", F.lit(False))))
    w = Window.partitionBy("hash_key").orderBy("load_date_ts")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in SATELLITES[satellite][1]])
    changed = F.lag("load_date_ts").over(w).isNull() | ~same
    return rows.withColumn("_keep", changed).where(F.col("_new") & F.col("_keep")).drop("_new", "_keep")


def load_satellites(staged: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """New versions of all satellites, with the satellite's name in ``satellite`` and NULL for the others' attributes."""
    return reduce(DataFrame.unionByName, [
        _sat_frame(load_satellite(staged, name, None if existing is None else existing.where(F.col("satellite") == name)), name)
        for name in SATELLITES])


def satellite_as_of(versions: DataFrame, hubs: DataFrame, at, satellite: str = "s_geography",
                    hub: str = "geography") -> DataFrame:
    """Per key, the version in force at ``at`` with its validity range [valid_from, valid_to)."""
    sat = versions.where(F.col("satellite") == satellite)
    w = Window.partitionBy("hash_key").orderBy("load_date_ts")
    ranged = sat.withColumn("valid_to", F.lead("load_date_ts").over(w))
    current = (ranged.where(F.col("load_date_ts") <= F.lit(at).cast("timestamp_ntz"))
                     .groupBy("hash_key")
                     .agg(F.max_by(F.struct("load_date_ts", "valid_to", "postal_code", "region"),
                                   "load_date_ts").alias("_v")))
    keys = hubs.where(F.col("hub") == hub).select("hash_key", "business_key")
    return current.join(keys, "hash_key", "left").select(
        "hash_key", "business_key", F.col("_v.postal_code").alias("postal_code"),
        F.col("_v.region").alias("region"), F.col("_v.load_date_ts").alias("valid_from"),
        F.col("_v.valid_to").alias("valid_to"))


def _in_force(versions: DataFrame, attrs: list[str], times: list[Column]) -> DataFrame:
    """Per key, the version in force at each of the times, as an array."""
    version = F.struct(*attrs, F.col("load_date_ts").alias("since"))
    picks = [F.max_by(version, F.when(F.col("load_date_ts") <= at, F.col("load_date_ts"))) for at in times]
    return versions.groupBy("hash_key").agg(F.array(*picks).alias("versions"))


def vault_sales_as_of(hubs: DataFrame, link: DataFrame, versions: DataFrame, times: Sequence) -> DataFrame:
    """The flat sales view as it stood at each of ``times``.

    One row per time (as_of) and link known by then: hub business-key parts, the satellite attributes in
    force, and since when each version was. Later loads never change the rows of an earlier time. All
    times are answered by one aggregation per satellite; the link is joined to its metrics first, as
    both are stored by the same key.
    """
    moments = [F.lit(at).cast("timestamp_ntz") for at in times]
    out = link.select("link_hash", *LINK_KEYS, F.col("load_date_ts").alias("_known"))
    for name in ("s_sales_metrics", "s_order_shipping", "s_geography"):
        key, attrs = SATELLITES[name]
        known = _in_force(versions.where(F.col("satellite") == name), attrs, moments).toDF(key, name)
        # Few places cover all links, so those are sent to the links and not the links to them.
        out = out.join(broadcast_if_small(known) if name == "s_geography" else known, key, "left")
    for hub, parts in HUB_PARTS.items():
        h = (hubs.where(F.col("hub") == hub)
                 .select(F.col("hash_key").alias(f"hk_{hub}"),
                         F.split("business_key", r"\|\|").alias("_p")))
        h = h.select(f"hk_{hub}", *[F.col("_p")[i].alias(p) for i, p in enumerate(parts)])
        # Small hubs (segments, products) hold few keys that each cover many
        # links; broadcasting them keeps those keys out of a shuffle join.
        out = out.join(broadcast_if_small(h), f"hk_{hub}", "left")
    at_times = out.select("*", F.posexplode(F.array(*moments)).alias("_i", "as_of")).where(F.col("_known") <= F.col("as_of"))

    def version(name: str, attr: str) -> Column:
        return F.get(name, F.col("_i"))[attr]

    return at_times.select(
        "as_of", "link_hash", "order_id", "category", "sub_category", "country", "state", "city", "segment",
        version("s_order_shipping", "ship_mode").alias("ship_mode"),
        *[version("s_geography", a).alias(a) for a in SATELLITES["s_geography"][1]],
        *[version("s_sales_metrics", a).alias(a) for a in SATELLITES["s_sales_metrics"][1]],
        version("s_order_shipping", "since").alias("shipping_since"), version("s_geography", "since").alias("geography_since"),
        version("s_sales_metrics", "since").alias("metrics_since"))


def vault_sales_view(hubs: DataFrame, link: DataFrame, versions: DataFrame) -> DataFrame:
    """One flat row per link: hub business-key parts and the latest satellite attributes."""
    return vault_sales_as_of(hubs, link, versions, ["9999-12-31 00:00:00"]).drop(
        "as_of", "shipping_since", "geography_since", "metrics_since")


def sales_by_segment_region(view: DataFrame) -> DataFrame:
    """Current sales, profit and quantity per segment, region and category."""
    return view.groupBy("segment", "region", "category").agg(
        F.sum("sales").cast("decimal(35,4)").alias("sales"),
        F.sum("profit").cast("decimal(35,3)").alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("order_id").alias("orders"))


def sales_history(versions: DataFrame) -> DataFrame:
    """Per load time: sales-metric versions written and the sales, quantity and profit they carry.

    Shows how much each load changed: the first load writes every link, later
    loads only links whose resent lines changed their totals.
    """
    metrics = versions.where(F.col("satellite") == "s_sales_metrics")
    return metrics.groupBy("load_date_ts").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("sales").cast("decimal(35,4)").alias("sales"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("profit").cast("decimal(35,3)").alias("profit"))


def link_churn(hubs: DataFrame, link: DataFrame, versions: DataFrame) -> DataFrame:
    """Per load time and customer segment: links first seen, and known links whose metrics changed.

    Metric versions are matched to their link on the link hash (one row per
    link and load), so the count never multiplies rows.
    """
    segments = (hubs.where(F.col("hub") == "segment")
                    .select(F.col("hash_key").alias("hk_segment"), F.col("business_key")
                            .alias("segment")))
    links = link.select("link_hash", "hk_segment", F.col("load_date_ts").alias("_first"))
    links = links.join(broadcast_if_small(segments), "hk_segment", "left")
    metrics = (versions.where(F.col("satellite") == "s_sales_metrics")
                       .select(F.col("hash_key").alias("link_hash"), "load_date_ts"))
    events = metrics.join(links, "link_hash")
    return (events.groupBy("load_date_ts", "segment")
                  .agg(count_if(F.col("load_date_ts") == F.col("_first")).alias("new_links"),
                       count_if(F.col("load_date_ts") > F.col("_first")).alias("changed_links")))


def shipping_changes(versions: DataFrame) -> DataFrame:
    """Per load time: orders whose ship mode changed, by previous and new mode.

    The previous mode is the order's version just before, found with a window
    per order key (a handful of versions each).
    """
    ship = versions.where(F.col("satellite") == "s_order_shipping")
    w = Window.partitionBy("hash_key").orderBy("load_date_ts")
    steps = ship.select("load_date_ts", F.lag("ship_mode").over(w).alias("from_mode"),
                        F.col("ship_mode").alias("to_mode"),
                        F.lag("load_date_ts").over(w).alias("_prev"))
    return (steps.where(F.col("_prev").isNotNull())
                 .groupBy("load_date_ts", "from_mode", "to_mode")
                 .agg(F.count(F.lit(1)).alias("orders")))


def _parents() -> dict[str, list[tuple[str, str]]]:
    """For the link and each satellite, its key columns and the table that must hold them."""
    hub_of = {f"hk_{hub}": f"h_{hub}" for hub in HUB_PARTS}
    return {"l_sales": list(hub_of.items())} | {
        name: [("hash_key", hub_of.get(key, "l_sales"))] for name, (key, _) in SATELLITES.items()}


def _key_of(table: str) -> str:
    return {"l_sales": "link_hash", "quarantine": "row_key"}.get(table, "hash_key")


def load_vault(lines: DataFrame, tables: BucketedTables) -> None:
    """Append what staged lines add to the eight vault tables.

    All loads present are applied in one pass, which gives exactly the tables that applying them one by
    one gives: first sightings and change-only versions do not depend on batching. A table that an
    interrupted run has already written gets nothing twice.
    """
    staged = persist(stage(lines), f"{run_folder(lines.sparkSession, 'vault-staging')}/lines")

    loads = {**{f"h_{hub}": partial(load_hub, staged, hub) for hub in HUB_PARTS}, "l_sales": partial(load_sales_link, staged),
             **{name: partial(load_satellite, staged, name) for name in SATELLITES}}

    def append(name: str) -> None:
        rows = loads[name](tables.read(name))
        tables.append(name, rows.withColumn("load_date", F.to_date("load_date_ts")), _key_of(name))

    with ThreadPoolExecutor(len(loads)) as pool:  # the tables depend on the staged lines only, so they load side by side
        list(pool.map(append, loads))


def open_vault(tables: BucketedTables) -> dict[str, DataFrame]:
    """The stored vault: all hubs in one frame, the link, and all satellites in one frame."""
    return {"hubs": reduce(DataFrame.unionByName, [tables.read(f"h_{hub}").drop("load_date").select(F.lit(hub).alias("hub"), "*")
                                                   for hub in HUB_PARTS]),
            "link": tables.read("l_sales").drop("load_date"),
            "satellites": reduce(DataFrame.unionByName, [_sat_frame(tables.read(name), name) for name in SATELLITES])}


def build_vault(rows: DataFrame, out: str, per_load: bool = False, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Load staged lines into the vault under ``out`` and return it; with ``per_load``, one load at a time."""
    tables = BucketedTables(rows.sparkSession, out, buckets, "load_date")
    loads = [r.load_ts for r in rows.select("load_ts").distinct().orderBy("load_ts").collect()] if per_load else []
    for batch in [rows.where(F.col("load_ts") == F.lit(ts)) for ts in loads] or [rows]:
        load_vault(batch, tables)
    return open_vault(tables)


def missing_parents(tables: BucketedTables, since=None) -> DataFrame:
    """Per key column of the link and the satellites: keys that their parent table lacks (child, parent, missing).

    ``since`` limits the check to rows loaded from that date on. Satellites and their parents are stored
    by the same key, so those checks move no rows.
    """
    counts = []
    for child, keys in _parents().items():
        rows = tables.read(child)
        rows = rows if since is None else rows.where(F.col("load_date") >= F.lit(since))
        for key, parent in keys:
            found = tables.read(parent).select(F.col(_key_of(parent)).alias(key))
            lost = rows.select(key).distinct().join(found, key, "left_anti").agg(F.count("*").alias("missing"))
            counts.append(lost.select(F.lit(f"{child}.{key}").alias("child"), F.lit(parent).alias("parent"), "missing"))
    return reduce(DataFrame.unionByName, counts)


def build_sales_vault(lines: DataFrame, root: str, strict: bool = False, buckets: int = BUCKETS) -> DataFrame:
    """Check staged lines, set bad ones aside, load the others into the vault at ``root`` and report each table.

    A line that breaks a rule of ``sales_rules`` goes to the table ``quarantine`` with the rules it
    breaks; with ``strict`` the job fails before it writes anything. Every key of the link and the
    satellites must exist in its parent, or the job fails. ``root`` keeps the vault, so that the next
    loads continue it and a repeated load adds nothing. Returns, per table and load of the input, the
    rows that the load added (rows_added) and the table's rows after it (total_rows).
    """
    spark = lines.sparkSession
    tables = BucketedTables(spark, root, buckets, "load_date")
    checked = with_problems(lines, sales_rules(), "failed_rules")
    if strict and not checked.where(F.size("failed_rules") > 0).isEmpty():
        raise QualityError("staged lines break the sales rules")
    names = [*(f"h_{hub}" for hub in HUB_PARTS), "l_sales", *SATELLITES, "quarantine"]

    def row_counts() -> DataFrame:
        stored = [(name, tables.read(name)) for name in names]
        counts = [t.groupBy("load_date_ts").agg(F.count("*").alias("n")).select(F.lit(name).alias("table_name"), "*")
                  for name, t in stored if t is not None]
        empty = spark.createDataFrame([], "table_name string, load_date_ts timestamp_ntz, n bigint")
        return persist(reduce(DataFrame.unionByName, counts, empty), f"{run_folder(spark, 'vault-counts')}/rows")

    before = row_counts()
    # A line is known by all its values, as a row id may be used again by a later load.
    bad = (checked.where(F.size("failed_rules") > 0).withColumnRenamed("load_ts", "load_date_ts")
           .withColumn("row_key", F.sha2(F.to_json(F.struct(*[F.col("load_date_ts" if c == "load_ts" else c) for c in lines.columns]),
                                                   {"ignoreNullFields": "false"}), 256)))
    stored = tables.read("quarantine")
    bad = bad if stored is None else bad.join(stored.select("row_key"), "row_key", "left_anti")
    tables.append("quarantine", bad.withColumn("load_date", F.to_date("load_date_ts")), "row_key")
    load_vault(checked.where(F.size("failed_rules") == 0).drop("failed_rules"), tables)
    first = lines.agg(F.to_date(F.min("load_ts"))).first()[0]
    raise_on_violations(missing_parents(tables, first), "missing")
    loads = (lines.select(F.col("load_ts").alias("load_date_ts")).distinct()
             .select(F.explode(F.array(*map(F.lit, names))).alias("table_name"), "load_date_ts"))
    added = row_counts().join(before.withColumnRenamed("n", "_old"), ["table_name", "load_date_ts"], "left").select(
        "table_name", "load_date_ts", (F.col("n") - F.coalesce("_old", F.lit(0))).alias("rows_added"))
    already = before.groupBy("table_name").agg(F.sum("n").alias("_before"))
    so_far = Window.partitionBy("table_name").orderBy("load_date_ts")
    return (loads.join(added, ["table_name", "load_date_ts"], "left").join(F.broadcast(already), "table_name", "left")
            .withColumn("rows_added", F.coalesce("rows_added", F.lit(0)))
            .withColumn("total_rows", F.coalesce("_before", F.lit(0)) + F.sum("rows_added").over(so_far)).drop("_before"))


_STAGE_SQL = """
WITH s AS (SELECT row_id, load_ts, record_source, upper(trim(order_id)) AS order_id,
                  upper(trim(category)) AS category, upper(trim(sub_category)) AS sub_category,
                  upper(trim(country)) AS country, upper(trim(state)) AS state,
                  upper(trim(city)) AS city, upper(trim(segment)) AS segment,
                  ship_mode, postal_code, region, sales, quantity, discount, profit
           FROM superstore_rows),
k AS (SELECT *, md5(order_id) AS hk_order, md5(category || '||' || sub_category) AS hk_product,
             md5(country || '||' || state || '||' || city) AS hk_geography,
             md5(segment) AS hk_segment FROM s),
st AS (SELECT *, md5(hk_order || '||' || hk_product || '||' || hk_geography || '||' || hk_segment)
              AS link_hash FROM k)
"""

LOAD_HUBS_SQL = _STAGE_SQL + """
, h AS (SELECT 'order' AS hub, hk_order AS hash_key, order_id AS business_key, load_ts, row_id,
               record_source FROM st
        UNION ALL SELECT 'product', hk_product, category || '||' || sub_category, load_ts, row_id,
               record_source FROM st
        UNION ALL SELECT 'geography', hk_geography, country || '||' || state || '||' || city,
               load_ts, row_id, record_source FROM st
        UNION ALL SELECT 'segment', hk_segment, segment, load_ts, row_id, record_source FROM st)
SELECT hub, hash_key, business_key, load_ts AS load_date_ts, record_source FROM h
QUALIFY row_number() OVER (PARTITION BY hub, hash_key ORDER BY load_ts, row_id) = 1
"""

LOAD_SALES_LINK_SQL = _STAGE_SQL + """
SELECT link_hash, hk_order, hk_product, hk_geography, hk_segment, load_ts AS load_date_ts,
       record_source FROM st
QUALIFY row_number() OVER (PARTITION BY link_hash ORDER BY load_ts, row_id) = 1
"""

LOAD_SATELLITES_SQL = _STAGE_SQL + """
, c AS (
  SELECT 's_geography' AS satellite, hash_key, load_date_ts, r.s AS record_source,
         r.p AS postal_code, r.g AS region, NULL::VARCHAR AS ship_mode,
         NULL::DECIMAL(25,4) AS sales, NULL::BIGINT AS quantity, NULL::DECIMAL(5,3) AS discount,
         NULL::DECIMAL(25,3) AS profit
  FROM (SELECT hk_geography AS hash_key, load_ts AS load_date_ts,
               arg_max({'s': record_source, 'p': postal_code, 'g': region}, row_id) AS r
        FROM st GROUP BY hk_geography, load_ts) a
  UNION ALL
  SELECT 's_order_shipping', hash_key, load_date_ts, r.s, NULL, NULL, r.m, NULL, NULL, NULL, NULL
  FROM (SELECT hk_order AS hash_key, load_ts AS load_date_ts,
               arg_max({'s': record_source, 'm': ship_mode}, row_id) AS r
        FROM st GROUP BY hk_order, load_ts) b
  UNION ALL
  SELECT 's_sales_metrics', link_hash, load_ts, arg_min(record_source, row_id), NULL, NULL, NULL,
         CAST(sum(sales) AS DECIMAL(25,4)), sum(quantity), max(discount),
         CAST(sum(profit) AS DECIMAL(25,3))
  FROM st GROUP BY link_hash, load_ts),
v AS (SELECT *, lag(load_date_ts) OVER w AS prev_ts,
             (postal_code IS NOT DISTINCT FROM lag(postal_code) OVER w
              AND region IS NOT DISTINCT FROM lag(region) OVER w
              AND ship_mode IS NOT DISTINCT FROM lag(ship_mode) OVER w
              AND sales IS NOT DISTINCT FROM lag(sales) OVER w
              AND quantity IS NOT DISTINCT FROM lag(quantity) OVER w
              AND discount IS NOT DISTINCT FROM lag(discount) OVER w
              AND profit IS NOT DISTINCT FROM lag(profit) OVER w) AS same
      FROM c WINDOW w AS (PARTITION BY satellite, hash_key ORDER BY load_date_ts))
SELECT satellite, hash_key, load_date_ts, record_source, postal_code, region, ship_mode, sales,
       quantity, discount, profit
FROM v WHERE prev_ts IS NULL OR NOT same
"""

_GOOD_LINES = "superstore_rows WHERE NOT coalesce(sales < 0 OR quantity <= 0 OR discount < 0 OR discount > 1, false)"
_GOOD_HUBS_SQL, _GOOD_LINK_SQL, _GOOD_SATELLITES_SQL = (
    sql.replace("FROM superstore_rows", f"FROM {_GOOD_LINES}") for sql in (LOAD_HUBS_SQL, LOAD_SALES_LINK_SQL, LOAD_SATELLITES_SQL))

SATELLITE_AS_OF_SQL = """
WITH sat AS (""" + LOAD_SATELLITES_SQL + """),
g AS (SELECT *, lead(load_date_ts) OVER (PARTITION BY hash_key ORDER BY load_date_ts) AS valid_to
      FROM sat WHERE satellite = 's_geography'),
hubs AS (""" + LOAD_HUBS_SQL + """)
SELECT g.hash_key, hubs.business_key, g.postal_code, g.region, g.load_date_ts AS valid_from,
       g.valid_to
FROM g LEFT JOIN hubs ON hubs.hub = 'geography' AND hubs.hash_key = g.hash_key
WHERE g.load_date_ts <= TIMESTAMP '2024-05-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY g.hash_key ORDER BY g.load_date_ts DESC) = 1
"""

VAULT_SALES_VIEW_SQL = """
WITH sat AS (""" + LOAD_SATELLITES_SQL + """),
link AS (""" + LOAD_SALES_LINK_SQL + """),
hubs AS (""" + LOAD_HUBS_SQL + """),
latest AS (SELECT * FROM sat QUALIFY row_number() OVER
             (PARTITION BY satellite, hash_key ORDER BY load_date_ts DESC) = 1),
ho AS (SELECT hash_key, business_key FROM hubs WHERE hub = 'order'),
hp AS (SELECT hash_key, string_split(business_key, '||') AS p FROM hubs WHERE hub = 'product'),
hg AS (SELECT hash_key, string_split(business_key, '||') AS p FROM hubs WHERE hub = 'geography'),
hs AS (SELECT hash_key, business_key FROM hubs WHERE hub = 'segment')
SELECT l.link_hash, ho.business_key AS order_id, hp.p[1] AS category, hp.p[2] AS sub_category,
       hg.p[1] AS country, hg.p[2] AS state, hg.p[3] AS city, hs.business_key AS segment,
       so.ship_mode, sg.postal_code, sg.region, sm.sales, sm.quantity, sm.discount, sm.profit
FROM link l
LEFT JOIN ho ON ho.hash_key = l.hk_order LEFT JOIN hp ON hp.hash_key = l.hk_product
LEFT JOIN hg ON hg.hash_key = l.hk_geography LEFT JOIN hs ON hs.hash_key = l.hk_segment
LEFT JOIN latest so ON so.satellite = 's_order_shipping' AND so.hash_key = l.hk_order
LEFT JOIN latest sg ON sg.satellite = 's_geography' AND sg.hash_key = l.hk_geography
LEFT JOIN latest sm ON sm.satellite = 's_sales_metrics' AND sm.hash_key = l.link_hash
"""

VAULT_SALES_AS_OF_SQL = """
WITH sat AS (""" + LOAD_SATELLITES_SQL + """),
link AS (""" + LOAD_SALES_LINK_SQL + """),
hubs AS (""" + LOAD_HUBS_SQL + """),
times AS (SELECT unnest([TIMESTAMP '2024-03-01 00:00:00', TIMESTAMP '2024-05-01 00:00:00']) AS as_of),
v AS (SELECT t.as_of, s.* FROM times t JOIN sat s ON s.load_date_ts <= t.as_of
      QUALIFY row_number() OVER (PARTITION BY t.as_of, satellite, hash_key ORDER BY load_date_ts DESC) = 1),
hp AS (SELECT hub, hash_key, business_key, string_split(business_key, '||') AS p FROM hubs)
SELECT t.as_of, l.link_hash, ho.business_key AS order_id, hp.p[1] AS category, hp.p[2] AS sub_category,
       hg.p[1] AS country, hg.p[2] AS state, hg.p[3] AS city, hs.business_key AS segment,
       so.ship_mode, sg.postal_code, sg.region, sm.sales, sm.quantity, sm.discount, sm.profit,
       so.load_date_ts AS shipping_since, sg.load_date_ts AS geography_since, sm.load_date_ts AS metrics_since
FROM times t JOIN link l ON l.load_date_ts <= t.as_of
LEFT JOIN hp ho ON ho.hub = 'order' AND ho.hash_key = l.hk_order
LEFT JOIN hp ON hp.hub = 'product' AND hp.hash_key = l.hk_product
LEFT JOIN hp hg ON hg.hub = 'geography' AND hg.hash_key = l.hk_geography
LEFT JOIN hp hs ON hs.hub = 'segment' AND hs.hash_key = l.hk_segment
LEFT JOIN v so ON so.as_of = t.as_of AND so.satellite = 's_order_shipping' AND so.hash_key = l.hk_order
LEFT JOIN v sg ON sg.as_of = t.as_of AND sg.satellite = 's_geography' AND sg.hash_key = l.hk_geography
LEFT JOIN v sm ON sm.as_of = t.as_of AND sm.satellite = 's_sales_metrics' AND sm.hash_key = l.link_hash
"""

# Without the lines that break a rule, per table and load: rows the load added and rows after it.
BUILD_SALES_VAULT_SQL = """
WITH lines AS (SELECT *, sales < 0 OR quantity <= 0 OR discount < 0 OR discount > 1 AS bad FROM superstore_rows),
loads AS (SELECT DISTINCT load_ts FROM lines),
added AS (
  SELECT 'h_' || hub AS name, load_date_ts AS ts, count(*) AS n FROM (""" + _GOOD_HUBS_SQL + """) h GROUP BY ALL
  UNION ALL SELECT 'l_sales', load_date_ts, count(*) FROM (""" + _GOOD_LINK_SQL + """) l GROUP BY ALL
  UNION ALL SELECT satellite, load_date_ts, count(*) FROM (""" + _GOOD_SATELLITES_SQL + """) s GROUP BY ALL
  UNION ALL SELECT 'quarantine', load_ts, count(*) FROM lines WHERE bad GROUP BY ALL),
names AS (SELECT unnest(['h_order', 'h_product', 'h_geography', 'h_segment', 'l_sales', 's_geography',
                         's_order_shipping', 's_sales_metrics', 'quarantine']) AS name)
SELECT n.name AS table_name, l.load_ts AS load_date_ts, coalesce(a.n, 0) AS rows_added,
       CAST(sum(coalesce(a.n, 0)) OVER (PARTITION BY n.name ORDER BY l.load_ts) AS BIGINT) AS total_rows
FROM names n CROSS JOIN loads l LEFT JOIN added a ON a.name = n.name AND a.ts = l.load_ts
"""

VAULT_SALES_HISTORY_SQL = """
SELECT load_date_ts, count(*) AS versions, CAST(sum(sales) AS DECIMAL(35,4)) AS sales,
       sum(quantity) AS quantity, CAST(sum(profit) AS DECIMAL(35,3)) AS profit
FROM (""" + LOAD_SATELLITES_SQL + """) s WHERE satellite = 's_sales_metrics'
GROUP BY load_date_ts
"""

VAULT_LINK_CHURN_SQL = """
WITH sat AS (""" + LOAD_SATELLITES_SQL + """),
link AS (""" + LOAD_SALES_LINK_SQL + """),
hubs AS (""" + LOAD_HUBS_SQL + """)
SELECT s.load_date_ts, h.business_key AS segment,
       count_if(s.load_date_ts = l.load_date_ts) AS new_links,
       count_if(s.load_date_ts > l.load_date_ts) AS changed_links
FROM sat s JOIN link l ON l.link_hash = s.hash_key
LEFT JOIN hubs h ON h.hub = 'segment' AND h.hash_key = l.hk_segment
WHERE s.satellite = 's_sales_metrics'
GROUP BY 1, 2
"""

ORDER_SHIPPING_CHANGES_SQL = """
WITH s AS (SELECT * FROM (""" + LOAD_SATELLITES_SQL + """) x WHERE satellite = 's_order_shipping'),
v AS (SELECT load_date_ts, lag(ship_mode) OVER w AS from_mode, ship_mode AS to_mode,
             lag(load_date_ts) OVER w AS prev
      FROM s WINDOW w AS (PARTITION BY hash_key ORDER BY load_date_ts))
SELECT load_date_ts, from_mode, to_mode, count(*) AS orders FROM v WHERE prev IS NOT NULL
GROUP BY 1, 2, 3
"""

VAULT_SALES_BY_SEGMENT_REGION_SQL = """
SELECT segment, region, category, CAST(sum(sales) AS DECIMAL(35,4)) AS sales,
       CAST(sum(profit) AS DECIMAL(35,3)) AS profit, sum(quantity) AS quantity,
       count(*) AS links, count(DISTINCT order_id) AS orders
FROM (""" + VAULT_SALES_VIEW_SQL + """) v GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- jobs

def stored_vault(spark: SparkSession, src: str) -> dict[str, DataFrame]:
    """The vault of the staged lines in ``src``, loaded once and then read by every report.

    It is found by a fingerprint of the lines, so changed lines get a vault of their own.
    """
    lines = read_table(spark, src, "superstore_rows")
    found = lines.agg(F.count("*"), F.sum(F.xxhash64(*lines.columns).cast("decimal(38,0)"))).first()
    entry = f"{shared_root(spark)}/quarry-vaults/{found[0]}-{found[1]}"
    listed = read_stored(spark, entry)
    if listed is None:
        folder = run_folder(spark, "sales-vault")
        load_vault(lines, BucketedTables(spark, folder, BUCKETS, "load_date"))
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("ignore").parquet(entry)
        listed = read_stored(spark, entry)
    return open_vault(BucketedTables(spark, listed.first()["folder"], BUCKETS, "load_date"))


def run_build_sales_vault(spark: SparkSession, src: str) -> DataFrame:
    """The whole vault job over all staged lines."""
    return build_sales_vault(read_table(spark, src, "superstore_rows"), f"{run_folder(spark, 'build_sales_vault')}/vault")


def run_load_hubs(spark: SparkSession, src: str) -> DataFrame:
    return stored_vault(spark, src)["hubs"]


def run_load_sales_link(spark: SparkSession, src: str) -> DataFrame:
    return stored_vault(spark, src)["link"]


def run_load_satellites(spark: SparkSession, src: str) -> DataFrame:
    return stored_vault(spark, src)["satellites"]


def run_satellite_as_of(spark: SparkSession, src: str, at: str = "2024-05-01 00:00:00") -> DataFrame:
    v = stored_vault(spark, src)
    return satellite_as_of(v["satellites"], v["hubs"], at)


def run_vault_sales_view(spark: SparkSession, src: str) -> DataFrame:
    return vault_sales_view(*stored_vault(spark, src).values())


def run_vault_sales_as_of(spark: SparkSession, src: str,
                          times: Sequence = ("2024-03-01 00:00:00", "2024-05-01 00:00:00")) -> DataFrame:
    return vault_sales_as_of(*stored_vault(spark, src).values(), times=times)


def run_vault_sales_by_segment_region(spark: SparkSession, src: str) -> DataFrame:
    return sales_by_segment_region(run_vault_sales_view(spark, src))


def run_vault_sales_history(spark: SparkSession, src: str) -> DataFrame:
    return sales_history(stored_vault(spark, src)["satellites"])


def run_vault_link_churn(spark: SparkSession, src: str) -> DataFrame:
    return link_churn(*stored_vault(spark, src).values())


def run_order_shipping_changes(spark: SparkSession, src: str) -> DataFrame:
    return shipping_changes(stored_vault(spark, src)["satellites"])
