"""Every table of the shop under one roof, whether it is stored or derived on demand."""

from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import cached_property, wraps
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillhouse.functions.times import day, in_date_range
from tillhouse.models import clickstream, gold, silver, staging
from tillhouse.models.quality_log import build_quality_log
from tillhouse.models.rules import CALENDAR_START, is_billable
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.nights import list_ingest_dates
from tillhouse.sources.layouts import month_number
from tillhouse.sources.schemas import CLICKSTREAM, RAW_TABLES, silver_name
from tillhouse.sources.store import Snapshot


def get_last_loaded_night(snapshot: Snapshot, table: str) -> date | None:
    """The last night that a stored table reflects, which is noted with each commit if known."""
    noted = snapshot.notes.get(table)
    return date.fromisoformat(noted) if noted else None


def _table(derive: Callable[["Shop"], DataFrame]) -> cached_property:
    """A table that is read from storage if it is stored, and otherwise derived by ``derive``."""

    @wraps(derive)
    def stored_or_derived(shop: "Shop") -> DataFrame:
        snapshot = shop.stored.get(derive.__name__)
        return snapshot.read(derive.__name__) if snapshot else derive(shop)

    return cached_property(stored_or_derived)


class Shop:
    """The lineage from raw rows to the star schema, as lazy DataFrames.

    ``raw`` gives a raw table by name, and ``stored`` says where to read each table that is built
    already. So one report runs both on a finished lake and straight on raw extracts. ``delivered``
    gives a raw table with the columns that it has beyond the declared ones.
    """

    # The tables that the running job has written out for itself, and handed over with ``using``.
    computed: Mapping[str, DataFrame] = MappingProxyType({})

    def __init__(
        self,
        raw: Callable[[str], DataFrame],
        stored: Mapping[str, Snapshot] | None = None,
        delivered: Callable[[str], DataFrame] | None = None,
    ):
        self.raw = raw
        self.stored = dict(stored or {})
        self.delivered = delivered or raw

    @classmethod
    def table_names(cls) -> list[str]:
        """The names of all tables, raw ones first."""
        derived = [
            name
            for name, kind in vars(cls).items()
            if isinstance(kind, cached_property)
        ]
        return [*RAW_TABLES, *derived]

    def table(self, name: str) -> DataFrame:
        """Any table by its name."""
        return self.raw(name) if name in RAW_TABLES else getattr(self, name)

    def using(self, **tables: DataFrame) -> "Shop":
        """The same shop, building on these tables instead of deriving them.

        ``as_of`` and ``since`` leave them behind, as they do stored tables.
        """
        shop = Shop(self.raw, self.stored, self.delivered)
        shop.computed = {**self.computed, **tables}
        for name, rows in shop.computed.items():
            setattr(shop, name, rows)
        return shop

    def nights(self, tables: Iterable[str] = RAW_TABLES) -> list[date]:
        """The nights on which any of the raw tables had a batch, oldest first."""
        return list_ingest_dates(self.raw(table) for table in tables)

    def last_night(self, tables: Iterable[str] = RAW_TABLES) -> date:
        """The latest of ``nights``; the calendar's first day if nothing has arrived yet.

        Only the first table is searched in full. The others are searched beyond its last night,
        so that Spark can skip their earlier batches by folder name or by Parquet's statistics.
        """
        first, *others = tables
        nights = self.nights([first])
        if others:
            covered = col("ingest_date") <= day(nights[-1]) if nights else lit(False)
            # A row without a date must still raise, or every night would silently leave it out.
            nights += self._from_batches(~covered | isnull("ingest_date")).nights(
                others
            )
        return max(nights, default=CALENDAR_START)

    def night_of(self, tables: Collection[str]) -> date | None:
        """The night that the Silver tables of these raw tables reflect; None if they disagree."""
        stored = [
            silver_name(table) for table in tables if silver_name(table) in self.stored
        ]
        nights = {get_last_loaded_night(self.stored[table], table) for table in stored}
        if len(stored) < len(tables):
            nights.add(self.last_night(tables))
        return nights.pop() if len(nights) == 1 else None

    def as_of(self, night: date) -> "Shop":
        """The shop derived from the batches up to and including ``night``."""
        return self._from_batches(col("ingest_date") <= day(night))

    def since(self, night: date) -> "Shop":
        """The shop derived from the batches of ``night`` and later."""
        return self._from_batches(col("ingest_date") >= day(night))

    def _from_batches(self, wanted: Column) -> "Shop":
        return Shop(
            lambda table: self.raw(table).filter(wanted),
            delivered=lambda table: self.delivered(table).filter(wanted),
        )

    def period(
        self, fact: str, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """A fact's rows between two days, either of which may be open.

        Of a stored fact, only the folders of those months are read.
        """
        months = month_number(first_day or date.min), month_number(last_day or date.max)
        if fact in self.stored and (first_day or last_day):
            rows = self.stored[fact].read(
                fact, folders=lambda month: month.between(*months)
            )
        else:
            rows = self.table(fact)
        return rows.filter(in_date_range(gold.FACT_DATES[fact], first_day, last_day))

    # Silver

    @_table
    def silver_customers(self) -> DataFrame:
        return silver.customers(self.raw("raw_customers"))

    @_table
    def silver_products(self) -> DataFrame:
        return silver.clean_products(self.raw("raw_products"))

    @_table
    def silver_orders(self) -> DataFrame:
        return silver.orders(self.raw("raw_orders"))

    @_table
    def silver_order_items(self) -> DataFrame:
        return silver.order_items(self.raw("raw_order_items"))

    @_table
    def silver_payments(self) -> DataFrame:
        return silver.payments(self.raw("raw_payments"))

    @_table
    def silver_supplier_prices(self) -> DataFrame:
        return silver.clean_supplier_prices(
            self.raw("raw_supplier_prices"), self.silver_products
        )

    @_table
    def silver_marketing_spend(self) -> DataFrame:
        return silver.marketing_spend(self.raw("raw_marketing_spend"))

    @_table
    def dq_log(self) -> DataFrame:
        return build_quality_log(self.raw)

    # Clickstream

    @_table
    def click_lines(self) -> DataFrame:
        return clickstream.parse_lines(self.raw(CLICKSTREAM))

    @_table
    def parsed_web_events(self) -> DataFrame:
        return clickstream.select_events(self.click_lines)

    @_table
    def web_events_quarantine(self) -> DataFrame:
        return clickstream.select_rejects(self.click_lines)

    @_table
    def sifted_lines(self) -> DataFrame:
        return clickstream.deduplicate_parsed_lines(self.click_lines)

    def quarantine_beside_events(self) -> DataFrame:
        """The quarantine for a query that also reads the events, so that both share one parse."""
        if "web_events_quarantine" in self.stored:
            return self.web_events_quarantine
        return clickstream.select_rejects_after_dedup(self.sifted_lines)

    @_table
    def first_event_copies(self) -> DataFrame:
        """One row per event id, whether or not cleaning keeps the event."""
        if "dropped_web_events" in self.stored:
            return self.judged_events.drop("drop_reason")
        return clickstream.select_deduplicated_events(self.sifted_lines)

    @_table
    def session_events(self) -> DataFrame:
        """One row per event that belongs to a session; bots and unknown products are still in."""
        return self.first_event_copies.filter(clickstream.has_session_id())

    @_table
    def judged_events(self) -> DataFrame:
        """``first_event_copies`` with the ``drop_reason`` of those that cleaning removes."""
        if "dropped_web_events" in self.stored:
            return union_by_name([self.silver_web_events, self.dropped_web_events])
        return clickstream.with_drop_reason(
            self.first_event_copies, self.silver_products
        )

    @_table
    def silver_web_events(self) -> DataFrame:
        return self.judged_events.filter(isnull("drop_reason")).drop("drop_reason")

    @_table
    def dropped_web_events(self) -> DataFrame:
        return self.judged_events.filter(isnotnull("drop_reason"))

    # Staging

    @_table
    def stg_customers(self) -> DataFrame:
        return self.silver_customers.drop("updated_at")

    @_table
    def stg_products(self) -> DataFrame:
        return self.silver_products.drop("updated_at")

    @_table
    def stg_marketing_spend(self) -> DataFrame:
        return self.silver_marketing_spend

    @_table
    def stg_orders(self) -> DataFrame:
        return staging.filter_real_customer_orders(
            self.silver_orders, self.silver_customers
        )

    @_table
    def stg_order_items(self) -> DataFrame:
        return staging.deduplicate_order_lines(self.silver_order_items)

    @_table
    def stg_payments(self) -> DataFrame:
        return staging.get_first_payments(self.silver_payments)

    @_table
    def current_supplier_cost(self) -> DataFrame:
        return staging.get_current_costs(self.silver_supplier_prices)

    # Gold

    @_table
    def fact_sales(self) -> DataFrame:
        return gold.build_sales_fact(self.stg_order_items, self.stg_orders)

    @_table
    def billable_sales(self) -> DataFrame:
        """The lines that make up gross revenue."""
        return self.fact_sales.filter(is_billable())

    @_table
    def billable_orders(self) -> DataFrame:
        """``billable_sales`` summed per order."""
        if "fact_sales" in self.stored:
            return gold.aggregate_sales_by_order(self.billable_sales)
        # Without a stored fact, summing the lines before the join saves its largest shuffle.
        orders = self.stg_orders.filter(is_billable()).drop("order_amount")
        return orders.join(gold.sum_lines_by_order(self.stg_order_items), "order_id")

    @_table
    def fact_web_sessions(self) -> DataFrame:
        return self.sessions_with()

    def sessions_with(self, *extras: Column) -> DataFrame:
        """The session fact with further aggregates over each session's clean events."""
        if "silver_web_events" in self.stored:
            return gold.web_sessions(self.silver_web_events, *extras)
        events = self.session_events
        on_disk = "session_events" in self.computed
        return gold.build_human_sessions(
            events, self.silver_products, *extras, on_disk=on_disk
        )

    @_table
    def dim_customer(self) -> DataFrame:
        return gold.build_customer_dimension(self.stg_customers, self.silver_orders)

    @_table
    def dim_product(self) -> DataFrame:
        return gold.build_product_dimension(
            self.stg_products, self.current_supplier_cost
        )

    @_table
    def dim_date(self) -> DataFrame:
        return gold.build_date_dimension(self.raw("raw_orders"))
