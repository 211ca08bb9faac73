"""Sales warehouse: six CRM/ERP exports -> cleaned tables -> star schema -> reports.

Cleaning follows each export's own rules; the dimensions get gap-free
surrogate keys from a distributed ordered numbering; the fact swaps natural
keys for surrogate keys; the reports are aggregations over the fact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.codes import (
    COUNTRY,
    CUSTOMER_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    recode,
)
from riverbed.functions.dates import compact_date, compact_date_strict
from riverbed.functions.numbers import exact_avg, exact_sum
from riverbed.functions.text import full_name, strip
from riverbed.operators.clean import trim_all
from riverbed.operators.keys import (
    bounded_broadcast,
    fill_from_neighbors,
    latest_with_ties,
    sequence_key,
)
from riverbed.operators.quality import null_audit, orphan_count, repeated_keys
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

# Warehouse table name of each cleaned export, parents before children.
WAREHOUSE_TABLES = [
    ("customer_order_info", "crm_cust_info"),
    ("product_info", "crm_prd_info"),
    ("sales_details", "crm_sales_details"),
    ("customer_info", "erp_cust_az12"),
    ("customer_location", "erp_loc_a101"),
    ("product_categories", "erp_px_cat_g1v2"),
]
LOAD_ORDER = [
    "product_categories", "customer_info", "customer_location",
    "product_info", "customer_order_info", "sales_details",
]

# Primary and unique keys declared on the warehouse tables.
TABLE_KEYS = [
    ("customer_order_info", ["cst_id"]),
    ("customer_order_info", ["cst_key"]),
    ("product_info", ["prd_id"]),
    ("customer_info", ["cid"]),
    ("customer_location", ["cid"]),
    ("product_categories", ["id"]),
    ("sales_details", ["sls_ord_num", "sls_prd_key"]),
]

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date",
]

# The category row the category export always gains.
EXTRA_CATEGORY = ("CO_PE", "Components", "Wheels", "No")

# The category export is a small code table; this bounds what may be broadcast.
CATEGORY_BROADCAST_ROWS = 100_000

# Product key layout: category id "AA-BB", a hyphen, then the product number.
PRODUCT_KEY_PATTERN = r"(\w+-\w+)-(.*)"


# ---------------------------------------------------------------- cleaning


def customer_attributes(raw: DataFrame) -> DataFrame:
    """All rows of a CRM customer export with stripped text and expanded codes."""
    return trim_all(raw).select(
        F.col("cst_id").cast("bigint").alias("cst_id"),
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        recode(F.col("cst_marital_status"), MARITAL_STATUS).alias("cst_marital_status"),
        recode(F.col("cst_gndr"), CUSTOMER_GENDER, null_as="N/A").alias("cst_gndr"),
        "cst_create_date",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """CRM customers: strip text, keep each id's latest rows (ties kept), expand codes."""
    return latest_with_ties(customer_attributes(raw), "cst_id", "cst_create_date").select(*CUSTOMER_COLUMNS)


def clean_products(raw: DataFrame, per_product: bool = False, end_dates: bool = True) -> DataFrame:
    """CRM products: fill costs, expand line codes, fill end dates from neighbours, split the key.

    Neighbours follow file order (``prd_id``) across products, as the export
    does; ``per_product=True`` takes them from the same product key instead.
    ``end_dates=False`` leaves end dates as they are, which spares a sort.
    """
    filled = trimmed = trim_all(raw)
    if end_dates:
        filled = fill_from_neighbors(
            trimmed, "prd_end_dt", "prd_start_dt", [F.col("prd_id").asc()], partition_by=["prd_key"] if per_product else None
        )
    cat = F.regexp_extract(F.col("prd_key"), PRODUCT_KEY_PATTERN, 1)
    sub = F.regexp_extract(F.col("prd_key"), PRODUCT_KEY_PATTERN, 2)
    matched = F.col("prd_key").rlike(PRODUCT_KEY_PATTERN)
    return filled.select(
        F.col("prd_id").cast("bigint").alias("prd_id"),
        "prd_key",
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0.0)).cast("double").alias("prd_cost"),
        recode(F.col("prd_line"), PRODUCT_LINE, null_as="N/A").alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
        F.when(matched, F.replace(cat, F.lit("-"), F.lit("_"))).alias("prd_cat_id"),
        F.when(matched, sub).alias("prd_sub_key"),
    )


def repair_amounts(df: DataFrame) -> DataFrame:
    """price = |price|; a null price = sales / quantity; null or non-positive sales = quantity x price."""
    price = F.abs(F.col("sls_price"))
    derived = F.try_divide(F.col("sls_sales"), F.col("sls_quantity").cast("double"))
    price = F.coalesce(price, derived)
    sales = F.when(
        F.col("sls_sales").isNull() | (F.col("sls_sales") <= 0), F.col("sls_quantity") * price
    ).otherwise(F.col("sls_sales"))
    return df.withColumns({"sls_price": price.cast("double"), "sls_sales": sales.cast("double")})


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """CRM order lines: repair amounts and parse ``yyyyMMdd`` dates.

    A bad ship or due date fails the job; a bad order date becomes the day
    before shipping.
    """
    repaired = repair_amounts(raw)
    ship = compact_date_strict(F.col("sls_ship_dt"))
    due = compact_date_strict(F.col("sls_due_dt"))
    order = F.coalesce(compact_date(F.col("sls_order_dt")), F.date_sub(ship, 1))
    return repaired.select(
        strip(F.col("sls_ord_num")).alias("sls_ord_num"),
        strip(F.col("sls_prd_key")).alias("sls_prd_key"),
        F.col("sls_cust_id").cast("bigint").alias("sls_cust_id"),
        order.alias("sls_order_dt"),
        ship.alias("sls_ship_dt"),
        due.alias("sls_due_dt"),
        "sls_sales",
        F.col("sls_quantity").cast("bigint").alias("sls_quantity"),
        "sls_price",
    )


def clean_erp_customers(raw: DataFrame) -> DataFrame:
    """ERP customers: drop one leading ``NAS`` from ids, expand gender codes."""
    trimmed = trim_all(raw)
    return trimmed.select(
        F.regexp_replace(F.col("cid"), "^NAS", "").alias("cid"),
        "bdate",
        recode(F.col("gen"), ERP_GENDER, null_as="N/A").alias("gen"),
    )


def clean_erp_locations(raw: DataFrame) -> DataFrame:
    """ERP locations: remove hyphens from ids, expand country codes."""
    trimmed = trim_all(raw)
    return trimmed.select(
        F.replace(F.col("cid"), F.lit("-"), F.lit("")).alias("cid"),
        recode(F.col("cntry"), COUNTRY, null_as="N/A").alias("cntry"),
    )


def clean_categories(raw: DataFrame) -> DataFrame:
    """ERP categories: strip text, append the fixed ``CO_PE`` row, type maintenance as boolean."""
    trimmed = trim_all(raw, blank_as_null=False).select("id", "cat", "subcat", "maintenance")
    extra = raw.sparkSession.createDataFrame([EXTRA_CATEGORY], trimmed.schema)
    rows = trimmed.unionByName(extra)
    flag = F.col("maintenance")
    maintenance = F.when(flag == "Yes", F.lit(True)).when(flag == "No", F.lit(False)).otherwise(flag.try_cast("boolean"))
    return rows.select("id", "cat", "subcat", maintenance.alias("maintenance"))


CLEANERS = {
    "customer_order_info": clean_customers,
    "product_info": clean_products,
    "sales_details": clean_order_lines,
    "customer_info": clean_erp_customers,
    "customer_location": clean_erp_locations,
    "product_categories": clean_categories,
}


def cleaned_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six cleaned exports by warehouse table name."""
    return {table: CLEANERS[table](read_table(spark, root, source)) for table, source in WAREHOUSE_TABLES}


# ---------------------------------------------------------------- star schema


def customer_rows(customers: DataFrame, locations: DataFrame, erp: DataFrame) -> DataFrame:
    """Customers joined to ERP location and ERP customer data, before numbering.

    CRM gender wins unless it is ``N/A``; then ERP gender; then ``N/A``.
    """
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry").alias("country"))
    ext = erp.select(F.col("cid").alias("_erp_cid"), F.col("bdate").alias("birth_date"), F.col("gen").alias("_erp_gen"))
    joined = customers.join(loc, F.col("cst_key") == F.col("_loc_cid")).join(ext, F.col("cst_key") == F.col("_erp_cid"))
    gender = F.when(F.col("cst_gndr") != "N/A", F.col("cst_gndr")).otherwise(F.coalesce(F.col("_erp_gen"), F.lit("N/A")))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        "country",
        F.col("cst_marital_status").alias("marital_status"),
        gender.alias("gender"),
        "birth_date",
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, locations: DataFrame, erp: DataFrame) -> DataFrame:
    """Customer dimension with ``customer_key`` 1..n by customer id, then the other columns."""
    rows = customer_rows(customers, locations, erp)
    numbered = sequence_key(rows, [F.col(c).asc_nulls_last() for c in rows.columns], "customer_key")
    return numbered.select("customer_key", *rows.columns)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version joined to its category, before numbering."""
    cats = bounded_broadcast(categories, CATEGORY_BROADCAST_ROWS)
    joined = products.join(cats, F.col("prd_cat_id") == F.col("id"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_sub_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        F.col("prd_key").alias("_prd_key"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with ``product_key`` 1..n by product key, start date and id."""
    rows = product_rows(products, categories)
    order = ["_prd_key", "start_date", "product_id"] + [c for c in rows.columns if c not in ("_prd_key", "start_date", "product_id")]
    numbered = sequence_key(rows, [F.col(c).asc_nulls_last() for c in order], "product_key")
    return numbered.select("product_key", *[c for c in rows.columns if c != "_prd_key"])


def current_versions(products: DataFrame) -> DataFrame:
    """Only the latest version (greatest start date, ties kept) of each product number."""
    return latest_with_ties(products, "product_number", "start_date")


def fact_sales(lines: DataFrame, products: DataFrame, customers: DataFrame, current_only: bool = False, attributes: list[str] | None = None) -> DataFrame:
    """Order lines with natural keys swapped for surrogate keys; orphans drop out.

    A line matches every version of its product number, so its revenue
    repeats per version, as the warehouse view does; ``current_only=True``
    joins the latest version only. ``attributes`` names columns of the
    dimensions that the rows carry along, so no second join is needed. A
    dimension without surrogate keys leaves its key column out of the fact.
    """
    attributes = attributes or []
    product_key, customer_key = ([key] * (key in side.columns) for key, side in (("product_key", products), ("customer_key", customers)))
    if current_only:
        products = current_versions(products)
    prod = products.select(*product_key, F.col("product_number").alias("_pnum"), *(c for c in products.columns if c in attributes))
    cust = customers.select(*customer_key, F.col("customer_id").alias("_cid"), *(c for c in customers.columns if c in attributes))
    joined = lines.join(prod, F.col("sls_prd_key") == F.col("_pnum")).join(cust, F.col("sls_cust_id") == F.col("_cid"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        *product_key,
        *customer_key,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *attributes,
    )


FACT_KEYS = ["product_key", "customer_key"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "subcategory", "product_cost"]
CUSTOMER_ATTRIBUTES = ["first_name", "last_name", "country", "marital_status", "gender"]


class Star:
    """The cleaned exports and the star schema built from one table folder.

    Within one instance each table is prepared once, so a report that needs a
    dimension twice numbers it once. Every job builds its own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def clean(self, table: str) -> DataFrame:
        key = f"clean:{table}"
        if key not in self._cache:
            rows = read_table(self.spark, self.root, dict(WAREHOUSE_TABLES)[table])
            # No table of the star has the products' end dates.
            self._cache[key] = clean_products(rows, end_dates=False) if table == "product_info" else CLEANERS[table](rows)
        return self._cache[key]

    def customer_rows(self) -> DataFrame:
        return customer_rows(self.clean("customer_order_info"), self.clean("customer_location"), self.clean("customer_info"))

    def product_rows(self) -> DataFrame:
        return product_rows(self.clean("product_info"), self.clean("product_categories")).drop("_prd_key")

    def dim_customers(self) -> DataFrame:
        if "dim_customers" not in self._cache:
            self._cache["dim_customers"] = dim_customers(
                self.clean("customer_order_info"), self.clean("customer_location"), self.clean("customer_info")
            )
        return self._cache["dim_customers"]

    def dim_products(self) -> DataFrame:
        if "dim_products" not in self._cache:
            self._cache["dim_products"] = dim_products(self.clean("product_info"), self.clean("product_categories"))
        return self._cache["dim_products"]

    def with_dimensions(self, customers: DataFrame, products: DataFrame) -> Star:
        """The same tables with stored dimensions in place of newly built ones."""
        star = Star(self.spark, self.root)
        star._cache.update({"dim_customers": customers, "dim_products": products})
        return star

    def fact(self, attributes: Sequence[str] = (), keys: Sequence[str] = FACT_KEYS) -> DataFrame:
        """The sales fact, with the named attributes of its product and customer.

        ``keys`` names the surrogate keys that are needed. A dimension is only
        numbered for its key; without it, its rows are joined as they are.
        """
        products = self.dim_products() if "product_key" in keys else self.product_rows()
        customers = self.dim_customers() if "customer_key" in keys else self.customer_rows()
        products = products.withColumnRenamed("cost", "product_cost")
        return fact_sales(self.clean("sales_details"), products, customers, attributes=list(attributes))


# ---------------------------------------------------------------- star-schema jobs


def write_cleaned(cleaned: DataFrame, name: str) -> DataFrame:
    """Write a cleaned table and, beside it, its null audit; return the rows read back."""
    folder = scratch_path(cleaned.sparkSession, f"cleaned-{name}")
    cleaned.write.parquet(f"{folder}/{name}")
    rows = cleaned.sparkSession.read.schema(cleaned.schema).parquet(f"{folder}/{name}")
    null_audit(rows, name).write.parquet(f"{folder}/{name}_null_audit")
    return rows


def clean_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM customer export."""
    return write_cleaned(clean_customers(read_table(spark, root, "crm_cust_info")), "customer_order_info")


def clean_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM product export."""
    return write_cleaned(clean_products(read_table(spark, root, "crm_prd_info")), "product_info")


def clean_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned CRM order lines."""
    return write_cleaned(clean_order_lines(read_table(spark, root, "crm_sales_details")), "sales_details")


def clean_erp_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP customer export."""
    return write_cleaned(clean_erp_customers(read_table(spark, root, "erp_cust_az12")), "customer_info")


def clean_erp_locations_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP location export."""
    return write_cleaned(clean_erp_locations(read_table(spark, root, "erp_loc_a101")), "customer_location")


def clean_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP category export with the fixed extra category."""
    return write_cleaned(clean_categories(read_table(spark, root, "erp_px_cat_g1v2")), "product_categories")


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension."""
    return Star(spark, root).dim_customers()


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension."""
    return Star(spark, root).dim_products()


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact."""
    return Star(spark, root).fact()


def orders_wide_job(spark: SparkSession, root: str) -> DataFrame:
    """Denormalised order lines with the cheapest version of each product."""
    return orders_wide(Star(spark, root))


def orders_wide(star: Star) -> DataFrame:
    """Denormalised order lines keeping the cheapest product version per order and product number; ties stay."""
    prod = star.dim_products().select(
        "product_key", F.col("product_number").alias("_pnum"), "category", "subcategory",
        "product_name", F.col("cost").alias("product_cost"),
    )
    # Every order line meets all versions of its product, so the cheapest is the same for all of them.
    lowest = F.min("product_cost").over(Window.partitionBy("_pnum"))
    prod = prod.withColumn("_lowest", lowest).where("product_cost = _lowest").drop("_lowest")
    cust = star.dim_customers().select(
        "customer_key", F.col("customer_id").alias("_cid"), "first_name", "last_name",
        "country", "marital_status", "gender",
    )
    lines = star.clean("sales_details")
    joined = lines.join(prod, F.col("sls_prd_key") == F.col("_pnum")).join(cust, F.col("sls_cust_id") == F.col("_cid"))
    rows = joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        "customer_key",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "country", "marital_status", "gender", "product_key", "category", "subcategory",
        "product_name", "product_cost",
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    order = ["order_number", "product_key", "customer_key"] + [c for c in rows.columns if c not in ("order_number", "product_key", "customer_key")]
    numbered = sequence_key(rows, [F.col(c).asc_nulls_last() for c in order], "id")
    return numbered.select("id", *rows.columns)


def profit_extract_job(spark: SparkSession, root: str) -> DataFrame:
    """Numbered flat extract of fact rows with attributes and profit."""
    wide = Star(spark, root).fact(PRODUCT_ATTRIBUTES + CUSTOMER_ATTRIBUTES)
    rows = wide.select(
        "order_number", "order_date", "shipping_date", "customer_key",
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "country", "marital_status", "gender", "product_key", "category", "subcategory",
        "product_name", "product_cost", "sales_amount", "quantity",
        (F.col("sales_amount") - F.col("product_cost") * F.col("quantity")).alias("profit"),
    )
    order = ["order_number", "product_key", "customer_key"] + [c for c in rows.columns if c not in ("order_number", "product_key", "customer_key")]
    numbered = sequence_key(rows, [F.col(c).asc_nulls_last() for c in order], "row_id")
    return numbered.select("row_id", *rows.columns)


# ---------------------------------------------------------------- reports


def product_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct category, subcategory and product name triples."""
    return Star(spark, root).product_rows().select("category", "subcategory", "product_name").distinct()


def order_date_span_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last order date of the fact and the difference of their calendar years."""
    fact = Star(spark, root).fact(keys=[])
    span = fact.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    return span.select(
        "first_date", "last_date",
        (F.year("last_date") - F.year("first_date")).cast("bigint").alias("year_range"),
    )


def sales_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of the fact and the sizes of both dimensions."""
    star = Star(spark, root)
    fact = star.fact(keys=["customer_key"]).agg(
        exact_sum(F.col("sales_amount")).alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        exact_avg(F.col("price")).alias("avg_price"),
        F.countDistinct("order_number").alias("order_count"),
        F.countDistinct("customer_key").alias("buyer_count"),
    )
    return fact.withColumns(
        {
            "product_count": F.lit(star.product_rows().count()).cast("bigint"),
            "customer_count": F.lit(star.dim_customers().count()).cast("bigint"),
        }
    )


def customers_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers per country of the customer dimension."""
    return Star(spark, root).customer_rows().groupBy("country").agg(F.count(F.lit(1)).alias("customer_count"))


def customers_by_gender_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers per gender of the customer dimension."""
    return Star(spark, root).customer_rows().groupBy("gender").agg(F.count(F.lit(1)).alias("customer_count"))


def products_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Product versions and mean cost per category."""
    return Star(spark, root).product_rows().groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"), exact_avg(F.col("cost")).alias("avg_cost")
    )


def revenue_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact revenue per product category."""
    return Star(spark, root).fact(["category"], keys=[]).groupBy("category").agg(exact_sum(F.col("sales_amount")).alias("total_revenue"))


def revenue_by_customer_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact revenue per customer with names, highest first."""
    star = Star(spark, root)
    totals = star.fact(keys=["customer_key"]).groupBy("customer_key").agg(exact_sum(F.col("sales_amount")).alias("total_revenue"))
    names = star.dim_customers().select("customer_key", "first_name", "last_name")
    return (
        totals.join(names, "customer_key")
        .select("customer_key", "first_name", "last_name", "total_revenue")
        .orderBy(F.desc("total_revenue"), "customer_key")
    )


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity and distinct customers per calendar year and month of order date."""
    fact = Star(spark, root).fact(keys=["customer_key"])
    return fact.groupBy(
        F.year("order_date").cast("bigint").alias("year"), F.month("order_date").cast("bigint").alias("month")
    ).agg(
        exact_sum(F.col("sales_amount")).alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.countDistinct("customer_key").alias("total_customers"),
    )


def margin_by_month(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales, cost and profit per month of order and category; every order line counts once.

    ``versions`` are product versions with ``product_id``, ``product_number``,
    ``start_date``, ``category`` and ``cost``. A line is valued at the version
    that was valid when it was ordered; one ordered before the first version
    is valued at the first. Of versions that start together the highest id
    holds. Lines of unknown products drop out.

    Lines are summed by product and day before they meet the versions, so a
    product that sells a lot moves one row a day.
    """
    newest = F.max_by(F.struct("category", "cost"), "product_id").alias("version")
    starts = versions.groupBy("product_number", "start_date").agg(newest)
    order = Window.partitionBy("product_number").orderBy("start_date")
    valid = starts.select(
        "product_number", "version.category", "version.cost",
        F.when(F.lag("start_date").over(order).isNotNull(), F.col("start_date")).alias("since"),
        F.lead("start_date").over(order).alias("until"),
    )
    amount = F.coalesce(F.col("sls_sales"), F.lit(0.0))
    days = lines.groupBy("sls_prd_key", "sls_order_dt").agg(exact_sum(amount).alias("sales"), F.sum("sls_quantity").alias("quantity"))
    ordered = F.col("sls_order_dt")
    holds = (F.col("since").isNull() | (ordered >= F.col("since"))) & (F.col("until").isNull() | (ordered < F.col("until")))
    valued = days.join(valid, (F.col("sls_prd_key") == F.col("product_number")) & holds)
    totals = valued.groupBy(F.trunc("sls_order_dt", "month").alias("order_month"), "category").agg(
        exact_sum(F.col("sales")).alias("total_sales"),
        F.coalesce(exact_sum(F.col("cost") * F.col("quantity")), F.lit(0.0)).alias("total_cost"),
    )
    return totals.withColumn("total_profit", F.col("total_sales") - F.col("total_cost"))


def margin_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, cost and profit per category."""
    star = Star(spark, root)
    return margin_by_month(star.clean("sales_details"), star.product_rows())


def running_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative fact revenue by month.

    The running sum is a window over the monthly aggregate, one row per
    month, so the unpartitioned window sees only a few hundred rows.
    """
    fact = Star(spark, root).fact(keys=[])
    monthly = fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(exact_sum(F.col("sales_amount")).alias("_month_sales"))
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("order_month", F.sum(F.col("_month_sales").try_cast("decimal(38, 10)")).over(upto).cast("double").alias("running_total_sales"))


def customer_segments(fact: DataFrame, months: int = 12, spend: float = 5000.0, lifespan: str = "month_part") -> DataFrame:
    """Count customers as VIP, Regular or New from spend and order lifespan.

    ``lifespan="month_part"`` keeps only the month part of the interval
    between the first and last order months (1 + months mod 12), as the
    warehouse report does; ``"total"`` uses all months.
    """
    per_customer = fact.groupBy("customer_key").agg(
        exact_sum(F.col("sales_amount")).alias("spending"),
        F.min(F.trunc("order_date", "month")).alias("_first"),
        F.max(F.trunc("order_date", "month")).alias("_last"),
    )
    m = (F.year("_last") * 12 + F.month("_last")) - (F.year("_first") * 12 + F.month("_first"))
    span = (1 + F.pmod(m, F.lit(12))) if lifespan == "month_part" else (1 + m)
    segment = (
        F.when((span >= months) & (F.col("spending") >= spend), F.lit("VIP"))
        .when(span >= months, F.lit("Regular"))
        .otherwise(F.lit("New"))
    )
    return per_customer.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("customer_count"))


def customer_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """Customer counts per spend and lifespan segment."""
    return customer_segments(Star(spark, root).fact(keys=["customer_key"]))


def cost_band(cost: Column) -> Column:
    """Below 100; 100 to 500 inclusive; anything else (above 1000 and null included) 500-1000."""
    return (
        F.when(cost < 100, F.lit("Below 100"))
        .when(cost.between(100, 500), F.lit("100-500"))
        .otherwise(F.lit("500-1000"))
    )


def product_cost_bands_job(spark: SparkSession, root: str) -> DataFrame:
    """Product versions per cost band."""
    rows = Star(spark, root).product_rows()
    return rows.groupBy(cost_band(F.col("cost")).alias("band")).agg(F.count(F.lit(1)).alias("product_count"))


def product_year_performance(fact: DataFrame) -> DataFrame:
    """Yearly revenue per product name against its mean and its previous year row.

    ``fact`` carries ``order_date``, ``product_name`` and ``sales_amount``.
    Windows run over the yearly aggregate, partitioned by product name.
    """
    yearly = fact.groupBy(F.year("order_date").cast("bigint").alias("year"), "product_name").agg(
        exact_sum(F.col("sales_amount")).alias("total_revenue")
    )
    by_name = Window.partitionBy("product_name")
    avg = F.try_divide(
        F.sum(F.col("total_revenue").try_cast("decimal(38, 10)")).over(by_name).cast("double"),
        F.count("total_revenue").over(by_name).cast("double"),
    )
    prev = F.lag("total_revenue").over(by_name.orderBy("year"))
    return yearly.select(
        "year", "product_name", "total_revenue", avg.alias("avg_revenue"),
        F.when(F.col("total_revenue") >= avg, F.lit("Above Average")).otherwise(F.lit("Below Average")).alias("avg_change"),
        F.when(prev.isNull(), F.lit("No Change"))
        .when(F.col("total_revenue") < prev, F.lit("Decrease"))
        .otherwise(F.lit("Increase"))
        .alias("py_change"),
    )


def product_year_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per product name against its mean and its previous year row."""
    return product_year_performance(Star(spark, root).fact(["product_name"], keys=[]))


def _product_revenue(spark: SparkSession, root: str) -> DataFrame:
    fact = Star(spark, root).fact(["product_name"], keys=[])
    return fact.groupBy("product_name").agg(exact_sum(F.col("sales_amount")).alias("total_revenue"))


def top_products_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k product names with the highest revenue."""
    return _product_revenue(spark, root).orderBy(F.desc("total_revenue"), F.asc("product_name")).limit(k)


def bottom_products_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k product names with the lowest revenue."""
    return _product_revenue(spark, root).orderBy(F.asc("total_revenue"), F.asc("product_name")).limit(k)


# ---------------------------------------------------------------- quality


def null_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of every cleaned table."""
    tables = cleaned_tables(spark, root)
    out = None
    for name, df in tables.items():
        audit = null_audit(df, name)
        out = audit if out is None else out.unionByName(audit)
    return out


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary or unique key values of the cleaned tables."""
    out = None
    for table, keys in TABLE_KEYS:
        rep = repeated_keys(tables[table], keys)
        value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
        found = rep.select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            value.alias("key_value"),
            F.col("row_count").cast("bigint").alias("row_count"),
        )
        out = found if out is None else out.unionByName(found)
    return out


def key_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values of the cleaned sales tables."""
    return key_checks(cleaned_tables(spark, root))


# ---------------------------------------------------------------- sinks


# Export order of the customer table: id, then create date, number and names, then the rest.
CUSTOMER_EXPORT_ORDER = [
    "cst_id", "cst_create_date", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
]


def export_customers(spark: SparkSession, customers: DataFrame, path: str) -> DataFrame:
    """Export cleaned customers as CSV in id order, then read the files back with line numbers."""
    from riverbed.sources.files import export_csv_ordered, number_exported_lines, read_csv_text

    columns = customers.columns
    export_csv_ordered(customers, path, [F.col(c).asc_nulls_last() for c in CUSTOMER_EXPORT_ORDER])
    back = read_csv_text(spark, path, columns)
    numbered = number_exported_lines(back)
    return numbered.select(
        F.col("line_no").cast("bigint").alias("line_no"), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns]
    )


def customer_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customers exported to CSV and read back in file order."""
    return export_customers(spark, clean_customers_job(spark, root), scratch_path(spark, "customer-export"))


def load_warehouse(spark: SparkSession, root: str, target: str, strict: bool = False) -> DataFrame:
    """Clean the six exports and fully replace the warehouse tables, parents first.

    Each cleaned table is written once; its row and null-cell counts are
    read from the written Parquet, a column scan. A table with null cells
    fails the gate: its rows go to ``rejected/`` and it is reported (with
    ``strict`` the load raises instead). The place that a table doesn't go to
    is left as an empty table, so no rows of an earlier load stay there. Declared keys are
    checked and their repeats written to ``_key_checks``. Reruns replace.
    """
    import os

    from riverbed.operators.quality import null_cells

    tables = cleaned_tables(spark, root)
    report = []
    for name in LOAD_ORDER:
        staging = os.path.join(target, "_staging", name)
        tables[name].write.mode("overwrite").parquet(staging)
        written = spark.read.parquet(staging)
        stats = written.agg(F.count(F.lit(1)).alias("row_count"), null_cells(written).alias("null_cells")).collect()[0]
        passed = stats["null_cells"] == 0
        if not passed and strict:
            raise ValueError(f"{name} has {stats['null_cells']} null cells")
        for place, holds_rows in ((name, passed), (os.path.join("rejected", name), not passed)):
            written.where(F.lit(holds_rows)).write.mode("overwrite").parquet(os.path.join(target, place))
        report.append((name, int(stats["row_count"]), int(stats["null_cells"])))
    key_checks({n: spark.read.parquet(os.path.join(target, "_staging", n)) for n in LOAD_ORDER}).write.mode(
        "overwrite"
    ).parquet(os.path.join(target, "_key_checks"))
    return spark.createDataFrame(report, "table_name string, row_count bigint, null_cells bigint")


def warehouse_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Full warehouse load, run twice to show that a rerun replaces rather than appends."""
    target = scratch_path(spark, "warehouse")
    load_warehouse(spark, root, target)
    return load_warehouse(spark, root, target)


# ---------------------------------------------------------------- schema checks and baskets


MAX_TEXT_LENGTH = 50
# Child table and column, then parent table and column.
FOREIGN_KEYS = [
    ("customer_location", "cid", "customer_info", "cid"),
    ("customer_order_info", "cst_key", "customer_info", "cid"),
    ("product_info", "prd_cat_id", "product_categories", "id"),
]


def schema_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of text lengths and foreign keys per table and column; nulls never violate."""
    spark = next(iter(tables.values())).sparkSession
    rules, found = [], []
    for table, rows in tables.items():
        texts = [name for name, kind in rows.dtypes if kind == "string"]
        rules += [(table, name, "max_length") for name in texts]
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts]))
        long = rows.select(cells.alias("cell")).select("cell.*").where(F.length("value") > MAX_TEXT_LENGTH)
        found.append(long.select(F.lit(table).alias("table_name"), "column_name", F.lit("max_length").alias("rule"), "value"))
    for table, column, parent, parent_column in FOREIGN_KEYS:
        rules.append((table, column, "foreign_key"))
        orphans = orphan_count(tables[table], column, tables[parent], parent_column)
        found.append(orphans.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.col(column).alias("value"),
        ))
    keys = ["table_name", "column_name", "rule"]
    counts = reduce(DataFrame.unionByName, found).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("violations"), F.countDistinct("value").alias("violating_values")
    )
    declared = spark.createDataFrame(rules, "table_name string, column_name string, rule string")
    report = declared.join(counts, keys, "left").fillna(0, ["violations", "violating_values"])
    return report.withColumn("status", F.when(F.col("violations") == 0, "pass").otherwise("fail"))


def schema_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Text lengths and foreign keys of the six cleaned sales tables."""
    return schema_checks(cleaned_tables(spark, root))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    ``lines`` has cleaned order lines, whose repeats don't count. The distinct
    lines are written once, as every count reads them.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "baskets")
    items = lines.select(F.col("sls_ord_num").alias("order"), F.col("sls_prd_key").alias("product"))
    items.dropna().distinct().write.parquet(path)
    items = spark.read.schema("order string, product string").parquet(path)
    orders = items.select("order").distinct().count()
    first, second = (items.withColumnRenamed("product", name) for name in ("product_a", "product_b"))
    pairs = first.join(second, "order").where("product_a < product_b")
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
    for side in ("a", "b"):
        sizes = items.groupBy(F.col("product").alias(f"product_{side}")).agg(F.count(F.lit(1)).alias(f"orders_{side}"))
        counts = counts.join(sizes, f"product_{side}")
    lift = F.col("order_count") * F.lit(orders) / (F.col("orders_a") * F.col("orders_b"))
    return counts.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def bought_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy in the same order."""
    return bought_together(clean_order_lines(read_table(spark, root, "crm_sales_details")))


# ---------------------------------------------------------------- published views


def publish_views(star: Star) -> DataFrame:
    """Publish the star schema as ``customers_view``, ``products_view``, ``sales_view`` and ``orders_view``.

    The rows are written to a new folder and each name is pointed at them, so
    readers of an earlier version are not disturbed. Facts are built from the
    published dimensions, whose keys therefore agree. Returns row, column and
    customer counts and total sales, read by name.
    """
    spark, folder = star.spark, scratch_path(star.spark, "views")

    def publish(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        spark.catalog.dropTempView(name)
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{folder[-12:]}")  # a table's rows are kept
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{folder}/{name}`")
        return spark.table(name)

    star = star.with_dimensions(
        publish("customers_view", star.dim_customers()), publish("products_view", star.dim_products())
    )
    publish("sales_view", star.fact())
    publish("orders_view", orders_wide(star))
    reports = []
    for name in ("customers_view", "products_view", "sales_view", "orders_view"):
        rows = spark.table(name)
        customers = F.countDistinct("customer_key") if "customer_key" in rows.columns else F.lit(None).cast("bigint")
        sales = exact_sum(F.col("sales_amount")) if "sales_amount" in rows.columns else F.lit(None).cast("double")
        reports.append(rows.agg(F.count(F.lit(1)).alias("row_count"), customers.alias("customer_count"), sales.alias("total_sales")).select(
            F.lit(name).alias("relation_name"), "row_count", F.lit(len(rows.columns)).alias("column_count"), "customer_count", "total_sales"
        ))
    return reduce(DataFrame.unionByName, reports)


def publish_views_job(spark: SparkSession, root: str) -> DataFrame:
    """The star schema published under fixed names."""
    return publish_views(Star(spark, root))
