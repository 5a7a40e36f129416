"""Sales figures in won, lead times from quotation to payment, and the order backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import currency
from tradeworks.operators import first_per_group
from tradeworks.plans.common import po_with_matched_pi, tables
from tradeworks.plans.shipments import SHIPPED_POS_SQL, shipped_pos
from tradeworks.plans.workflow import rates_between
from tradeworks.session import run_dir, written
from tradeworks.sources.parts import PartedTable


def with_rate(df: DataFrame, code: str, day: str, exchange_rates: DataFrame) -> DataFrame:
    """Add ``rate``: won for one unit of the currency in ``code`` on ``day``; 1 for won, NULL without a rate.

    The rates of all days and currencies are a small table, so each row finds
    its rate by an equality join that Spark can run without a shuffle.
    """
    rates = rates_between(exchange_rates, df.select(day)).select(F.col("currency_code").alias("__code"), F.col("day").alias("__day"), "rate")
    joined = df.withColumn("__c", currency(code)).join(rates, (F.col("__c") == F.col("__code")) & (F.col(day) == F.col("__day")), "left")
    rate = F.when(F.col("__c") == "KRW", F.lit(1)).otherwise(F.col("rate")).cast("decimal(18,6)")
    return joined.withColumn("rate", rate).drop("__c", "__code", "__day")


def in_won(amount: str) -> Column:
    """The amount times its row's ``rate``, rounded half up to two decimals."""
    return F.round(F.col(amount).cast("decimal(15,2)") * F.col("rate"), 2).cast("decimal(28,2)")


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


# ---------------------------------------------------------------- sales by team

def team_sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales and outstanding amounts in won per month, by team, department and company."""
    collections, exchange_rates, users = tables(spark, root, "collections", "exchange_rates", "users")
    owner = users.groupBy(F.col("user_id").alias("manager_id")).agg(F.min(F.struct("department_id", "team_id")).alias("u"))
    won = in_won("collection_sales_amount")
    rows = with_rate(collections, "currency_code", "collection_issue_date", exchange_rates).join(owner, "manager_id", "left").select(
        F.trunc("collection_issue_date", "month").alias("month"), F.col("u.department_id").alias("department_id"),
        F.col("u.team_id").alias("team_id"), won.alias("won"), F.when(~L.is_paid("collection_status"), won).alias("open"), "rate")
    # One row per month and team is all that the three levels are added up from.
    teams = rows.groupBy("month", "department_id", "team_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("rate").isNull(), 1)).alias("n_unconverted"),
        _total(F.col("won")).alias("sales"), _total(F.col("open")).alias("outstanding"))
    month, department, team = (F.col(c) for c in ("month", "department_id", "team_id"))
    levels = teams.groupingSets([[month, department, team], [month, department], [month]], month, department, team).agg(
        F.grouping_id().alias("__level"), F.sum("n").alias("n"), F.sum("n_unconverted").alias("n_unconverted"),
        _total(F.col("sales")).alias("sales_krw"), _total(F.col("outstanding")).alias("outstanding_krw"))
    names = first_per_group(users.filter(F.col("department_id").isNotNull()), ["department_id"], ["user_id"], ["department_name"])
    level = F.when(F.col("__level") == 0, "team").when(F.col("__level") == 1, "department").otherwise("company")
    return levels.withColumn("level", level).join(names, "department_id", "left").select(
        "level", "month", "department_id", "team_id", "department_name", "n", "n_unconverted", "sales_krw", "outstanding_krw")


RATED_SQL = """
SELECT upper(trim(currency_code)) cur, rate_date, arg_max(krw_rate, rate_id) rate FROM exchange_rates WHERE krw_rate IS NOT NULL GROUP BY 1, 2
"""
TEAM_SALES_REPORT_SQL = f"""
WITH c AS (SELECT *, CASE WHEN coalesce(trim(currency_code), '') = '' THEN 'KRW' ELSE upper(trim(currency_code)) END cur FROM collections),
w AS (SELECT c.*, CASE WHEN c.cur = 'KRW' THEN 1 ELSE r.rate END::DECIMAL(18,6) rate
      FROM c ASOF LEFT JOIN ({RATED_SQL}) r ON r.cur = c.cur AND r.rate_date <= c.collection_issue_date),
x AS (SELECT date_trunc('month', collection_issue_date)::DATE AS month, u.department_id, u.team_id, rate,
        round(collection_sales_amount::DECIMAL(20,2) * rate, 2) won, coalesce(lower(trim(collection_status)) IN ('paid', '수금완료'), false) paid
      FROM w LEFT JOIN (SELECT DISTINCT user_id, department_id, team_id FROM users) u ON u.user_id = w.manager_id),
n AS (SELECT department_id, arg_min(coalesce(department_name, chr(0)), user_id) department_name FROM users WHERE department_id IS NOT NULL GROUP BY 1),
g AS (SELECT CASE grouping(department_id, team_id) WHEN 0 THEN 'team' WHEN 1 THEN 'department' ELSE 'company' END AS level, month, department_id, team_id,
        count(*) n, count(*) FILTER (WHERE rate IS NULL) n_unconverted, coalesce(sum(won), 0)::DECIMAL(38,2) sales_krw,
        coalesce(sum(won) FILTER (WHERE NOT paid), 0)::DECIMAL(38,2) outstanding_krw
      FROM x GROUP BY GROUPING SETS ((month, department_id, team_id), (month, department_id), (month)))
SELECT g.*, nullif(n.department_name, chr(0)) department_name FROM g LEFT JOIN n ON n.department_id = g.department_id
"""


# ---------------------------------------------------------------- lead times

def order_to_cash(spark: SparkSession, root: str) -> DataFrame:
    """Average days from quotation to order, invoice and payment of confirmed POs, per month of order."""
    po, pi, ci, co = tables(spark, root, "purchase_orders", "proforma_invoices", "commercial_invoices", "collections")
    orders = po_with_matched_pi(po.filter(L.doc_status("po_status") == "confirmed").select("po_id", "pi_id", "po_issue_date"), pi, "pi_issue_date")
    invoiced = ci.groupBy("po_id").agg(F.min("ci_invoice_date").alias("invoiced"))
    settled = L.is_paid("collection_status") & F.col("collection_completed_date").isNotNull()
    paid = co.groupBy("po_id").agg(F.when(F.bool_and(settled), F.max("collection_completed_date")).alias("paid"))
    dates = orders.join(invoiced, "po_id", "left").join(paid, "po_id", "left") \
        .select(F.col("pi_issue_date").alias("quoted"), F.col("po_issue_date").alias("ordered"), "invoiced", "paid")
    spans = {"quote_days": ("quoted", "ordered"), "invoice_days": ("ordered", "invoiced"), "payment_days": ("invoiced", "paid"),
             "total_days": ("quoted", "paid")}
    return dates.groupBy(F.trunc("ordered", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_po"), *[F.count(c).alias(f"n_{c}") for c in ("quoted", "invoiced", "paid")],
        *[F.avg(F.datediff(end, start)).alias(name) for name, (start, end) in spans.items()])


_CONFIRMED = "lower(trim(po_status)) IN ('confirmed', '확정')"
ORDER_TO_CASH_SQL = f"""
WITH q AS (SELECT upper(trim(pi_code)) code, arg_min(pi_issue_date, pi_id) d FROM proforma_invoices WHERE trim(pi_code) <> '' GROUP BY 1),
i AS (SELECT po_id, min(ci_invoice_date) d FROM commercial_invoices GROUP BY 1),
c AS (SELECT po_id, max(collection_completed_date) d FROM collections GROUP BY 1
      HAVING bool_and(coalesce(lower(trim(collection_status)) IN ('paid', '수금완료'), false) AND collection_completed_date IS NOT NULL)),
x AS (SELECT q.d quoted, po_issue_date ordered, i.d invoiced, c.d paid FROM purchase_orders p LEFT JOIN q ON q.code = upper(trim(p.pi_id))
      LEFT JOIN i ON i.po_id = p.po_id LEFT JOIN c ON c.po_id = p.po_id WHERE {_CONFIRMED})
SELECT date_trunc('month', ordered)::DATE AS month, count(*) n_po, count(quoted) n_quoted, count(invoiced) n_invoiced, count(paid) n_paid,
  avg(ordered - quoted) quote_days, avg(invoiced - ordered) invoice_days, avg(paid - invoiced) payment_days, avg(paid - quoted) total_days
FROM x GROUP BY 1
"""


# ---------------------------------------------------------------- backlog

def order_backlog(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Quantities still to be shipped per item and delivery week, and how much of them is overdue at ``as_of``."""
    po, lines, shipments = tables(spark, root, "purchase_orders", "po_lines", "shipments")
    shipped = shipped_pos(shipments).filter("shipment_status = 'completed'").select("po_id")
    open_ = po.filter(L.doc_status("po_status") == "confirmed").join(shipped, "po_id", "left_anti").select("po_id", "po_delivery_date")
    late = F.when(F.col("po_delivery_date") < as_of, F.col("qty"))
    per_po = lines.groupBy("po_id", "item_id").agg(F.sum("po_item_qty").alias("qty")).join(open_, "po_id")
    return per_po.groupBy("item_id", F.trunc("po_delivery_date", "week").alias("week")).agg(
        F.count(F.lit(1)).alias("n_po"), F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"), F.coalesce(F.sum(late), F.lit(0)).alias("overdue_qty"))


ORDER_BACKLOG_SQL = f"""
SELECT item_id, date_trunc('week', po_delivery_date)::DATE AS week, count(DISTINCT p.po_id) n_po, coalesce(sum(po_item_qty), 0)::BIGINT qty,
  coalesce(sum(po_item_qty) FILTER (WHERE po_delivery_date < DATE '2026-06-30'), 0)::BIGINT overdue_qty
FROM po_lines l JOIN purchase_orders p ON p.po_id = l.po_id
WHERE {_CONFIRMED} AND p.po_id NOT IN (SELECT po_id FROM ({SHIPPED_POS_SQL}) s WHERE shipment_status = 'completed' AND po_id IS NOT NULL) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- order intake, kept up to date

INTAKE = "month date, country_code string, item_category string, n_po bigint, n_lines bigint, n_unconverted bigint, amount_krw decimal(38,2)"
ORDERS = "po_id bigint, month date, country_code string, item_category string, n_lines bigint, n_unconverted bigint, amount_krw decimal(38,2)"


def _named(c: str) -> Column:
    """The value trimmed; NULL when blank."""
    return F.when(F.trim(c) != "", F.trim(c))


def intake_of(po: DataFrame, lines: DataFrame, items: DataFrame, clients: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """What each confirmed PO adds to the intake: one row per PO and item category (columns ORDERS)."""
    countries = clients.groupBy("client_id").agg(F.min(_named("country_code")).alias("country_code"))
    categories = items.groupBy("item_id").agg(F.min(_named("item_category")).alias("item_category"))
    orders = with_rate(po.filter(L.doc_status("po_status") == "confirmed").select("po_id", "client_id", "po_issue_date", "po_currency_code"),
                       "po_currency_code", "po_issue_date", exchange_rates).join(countries, "client_id", "left")
    return lines.select("po_id", "item_id", "po_item_amount").join(orders, "po_id").join(categories, "item_id", "left") \
        .groupBy("po_id", F.trunc("po_issue_date", "month").alias("month"), "country_code", "item_category").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("rate").isNull(), 1)).alias("n_unconverted"),
            _total(in_won("po_item_amount")).alias("amount_krw"))


class OrderIntake:
    """Monthly order intake under ``path``, to which POs are added by rewriting only the months they touch.

    ``orders`` keeps what each PO added, so a PO that is added again replaces
    itself, also when it has moved to another month; ``intake`` has the sums.
    """

    def __init__(self, spark: SparkSession, path: str):
        month = F.year("month") * 100 + F.month("month")
        self.orders, self.intake = PartedTable(spark, f"{path}/orders", month), PartedTable(spark, f"{path}/intake", month)

    def add(self, added: DataFrame) -> list[int]:
        """Add rows of :func:`intake_of`; returns the months (yyyymm) that were written."""
        added = written(added, "added_orders")
        version = max(self.orders.versions(), default=-1) + 1
        ids = added.select("po_id").distinct()
        months = sorted({*self.orders.touched(added), *self.orders.touched(self.orders.read(ORDERS).join(ids, "po_id", "left_semi"))})
        if not months:
            return []
        kept = self.orders.read(ORDERS, months).join(ids, "po_id", "left_anti")
        self.orders.replace(kept.unionByName(added), months, version)
        sums = self.orders.read(ORDERS, months).groupBy("month", "country_code", "item_category").agg(
            F.count_distinct("po_id").alias("n_po"), F.sum("n_lines").alias("n_lines"), F.sum("n_unconverted").alias("n_unconverted"),
            _total(F.col("amount_krw")).alias("amount_krw"))
        self.intake.replace(sums, months, version)
        return months

    def read(self) -> DataFrame:
        return self.intake.read(INTAKE)


def order_intake(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 6, 1), out_dir: str | None = None) -> DataFrame:
    """Monthly order intake in won by country and item category: built from POs last changed before ``since``, then brought up to date."""
    po, *others = tables(spark, root, "purchase_orders", "po_lines", "item_master", "client_master", "exchange_rates")
    later = F.coalesce(F.coalesce("updated_at", "created_at") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    table = OrderIntake(spark, f"{run_dir(spark, 'order_intake', out_dir)}/tables")
    for part in (po.filter(~later), po.filter(later)):
        table.add(intake_of(part, *others))
    return table.read()


ORDER_INTAKE_SQL = f"""
WITH p AS (SELECT *, CASE WHEN coalesce(trim(po_currency_code), '') = '' THEN 'KRW' ELSE upper(trim(po_currency_code)) END cur
           FROM purchase_orders WHERE {_CONFIRMED}),
w AS (SELECT p.*, CASE WHEN p.cur = 'KRW' THEN 1 ELSE r.rate END::DECIMAL(18,6) rate
      FROM p ASOF LEFT JOIN ({RATED_SQL}) r ON r.cur = p.cur AND r.rate_date <= p.po_issue_date)
SELECT date_trunc('month', po_issue_date)::DATE AS month, c.v country_code, i.v item_category, count(DISTINCT w.po_id) n_po, count(*) n_lines,
  count(*) FILTER (WHERE rate IS NULL) n_unconverted, coalesce(sum(round(po_item_amount::DECIMAL(20,2) * rate, 2)), 0)::DECIMAL(38,2) amount_krw
FROM po_lines l JOIN w ON w.po_id = l.po_id
LEFT JOIN (SELECT client_id, min(nullif(trim(country_code), '')) v FROM client_master GROUP BY 1) c ON c.client_id = w.client_id
LEFT JOIN (SELECT item_id, min(nullif(trim(item_category), '')) v FROM item_master GROUP BY 1) i ON i.item_id = l.item_id
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- items ordered together

def items_ordered_together(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Pairs of items that at least ``min_orders`` confirmed POs share, with confidence and lift, in both directions.

    Items in fewer POs can't be in such a pair and leave before pairs are made;
    pairs are made within a PO, whose lines are few.
    """
    po, lines = tables(spark, root, "purchase_orders", "po_lines")
    confirmed = po.filter(L.doc_status("po_status") == "confirmed").select("po_id")
    baskets = written(lines.filter(F.col("item_id").isNotNull()).select("po_id", "item_id").distinct().join(confirmed, "po_id", "left_semi"), "baskets")
    n = baskets.select(F.count_distinct("po_id")).scalar()
    orders = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    usual = baskets.join(orders.select("item_id"), "item_id", "left_semi")
    pairs = usual.alias("a").join(usual.alias("b"), (F.col("a.po_id") == F.col("b.po_id")) & (F.col("a.item_id") < F.col("b.item_id"))) \
        .groupBy(F.col("a.item_id").alias("low"), F.col("b.item_id").alias("high")).agg(F.count(F.lit(1)).alias("n_both")).filter(F.col("n_both") >= min_orders)
    way = F.explode(F.array(F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item_id")),
                            F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item_id"))))
    other = orders.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("n_other"))
    return pairs.select("n_both", way.alias("p")).select("p.item_id", "p.other_item_id", "n_both") \
        .join(orders, "item_id").join(other, "other_item_id").select(
            "item_id", "other_item_id", "n_both", (F.col("n_both") / F.col("n")).alias("confidence"),
            (F.col("n_both") * n / (F.col("n").cast("double") * F.col("n_other"))).alias("lift"))


ITEMS_ORDERED_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT po_id, item_id FROM po_lines WHERE item_id IS NOT NULL AND po_id IN (SELECT po_id FROM purchase_orders WHERE {_CONFIRMED})),
n AS (SELECT item_id, count(*) n FROM b GROUP BY 1),
p AS (SELECT x.item_id, y.item_id other_item_id, count(*) n_both FROM b x JOIN b y ON x.po_id = y.po_id AND x.item_id <> y.item_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.*, n_both / n.n confidence, n_both * (SELECT count(DISTINCT po_id) FROM b) / (n.n * m.n) lift
FROM p JOIN n ON n.item_id = p.item_id JOIN n m ON m.item_id = p.other_item_id
"""
