"""Publishing final tables and the declared data tests of the warehouse.

``Warehouse`` owns two table stores under one root: ``staging`` (landed
sources) and ``final`` (the ten contract tables and the test results). A
final table is written as a new version, checked (contract, primary key and,
for facts, foreign keys) by re-reading what was written, and only then
published; a refused table leaves the previous version readable.

The facts are stored by month, and an upsert writes only the months it
touches. Each published version notes its number of rows, the versions of the
parent tables it was checked against, and, for an upsert, the days it touched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import booking_sk, long_key, short_key
from starmart.operators.contracts import (
    ContractViolation,
    enforce_contract,
    require_foreign_keys,
    require_primary_key,
)
from starmart.operators.quality import Rule, orphan_keys, run_rules
from starmart.operators.upsert import BROADCAST_KEYS, upsert_delete_insert
from starmart.sources.months import month_of, upsert_months
from starmart.sources.store import TableStore

# Date key by whose month a fact is stored.
MONTH_OF = {"fct_flight_bookings": "date_key", "fct_hotel_bookings": "check_in_date_key"}


class Warehouse:
    """Staging and final table stores under one root folder."""

    def __init__(self, spark: SparkSession, root: str, by_month: bool = True):
        """Without ``by_month`` facts are stored in one piece, which spares a shuffle if nothing is upserted later."""
        self.spark = spark
        self.by_month = by_month
        self.root = root.rstrip("/")
        self.staging = TableStore(spark, f"{self.root}/staging")
        self.final = TableStore(spark, f"{self.root}/final")

    def read(self, name: str) -> DataFrame:
        """A published final table in its contract schema."""
        schema = schemas.CONTRACTS[name][0] if name in schemas.CONTRACTS else None
        return self.final.read(name, schema)

    def exists(self, name: str) -> bool:
        return self.final.exists(name)

    def days(self, name: str, days: set[int]) -> DataFrame:
        """A fact's rows of the given days, read from their months alone."""
        rows = self.final.read(name, schemas.CONTRACTS[name][0], parts={day // 100 for day in days})
        return rows.where(F.col(MONTH_OF[name]).isin(days))

    def latest_month(self, name: str) -> DataFrame:
        """A fact's rows of its latest month that has any, which hold its latest day."""
        months = [int(month) for month in self.final.record(name)["folders"] if month]
        return self.final.read(name, schemas.CONTRACTS[name][0], parts={max(months, default=0)})

    def stored_schema(self, name: str) -> T.StructType:
        """Columns and types of a published table as its files hold them, whatever its contract says."""
        return self.final.read(name).schema

    def version(self, name: str) -> int:
        """Number of a final table's current version; 0 if there is none."""
        return max(self.final.versions(name), default=0)

    def publish(
        self,
        name: str,
        df: DataFrame,
        foreign_keys: list[tuple[str, str | DataFrame, str]] | None = None,
        order_by: str | None = None,
        delta: DataFrame | None = None,
        **notes: object,
    ) -> int:
        """Store ``df`` as the new version of a final table, if it meets its contract.

        Columns are aligned to the contract by name and cast; the written
        version is then checked for a filled, unique primary key and, with
        ``foreign_keys`` (column, parent table name or DataFrame, parent
        column), for orphans. ``notes`` are kept in the version's record.
        Returns the number of rows published; raises ``ContractViolation``
        and publishes nothing otherwise.

        For an upsert of the whole table, pass the inserted rows as ``delta``:
        the primary key is then checked on the delta alone. The stored version
        already had unique, filled keys, and the upsert removed every stored
        row whose key the delta holds.
        """
        contract, _ = schemas.CONTRACTS[name]
        aligned = enforce_contract(df, contract)
        if order_by is not None:
            aligned = aligned.orderBy(order_by)
        obs = Observation(f"publish_{name}")
        aligned = aligned.observe(obs, F.count(F.lit(1)).alias("rows"))
        if name in MONTH_OF and self.by_month:
            version = self.final.write_parts(name, _slim(aligned), month_of(F.col(MONTH_OF[name])), publish=False, restore=_whole)
        else:
            version = self.final.write(name, aligned, publish=False)
        self._check(name, version, delta, foreign_keys or [])
        rows = int(obs.get["rows"])
        self.final.publish(name, version, rows=rows, parents=self._parent_versions(foreign_keys), **notes)
        return rows

    def upsert(
        self,
        name: str,
        delta: DataFrame,
        delta_rows: int,
        foreign_keys: list[tuple[str, str, str]] | None = None,
        gone: DataFrame | None = None,
        gone_rows: int = 0,
        only_gone: bool = False,
    ) -> int:
        """Replace stored rows of a fact by the delta's rows of the same key, writing only the months touched.

        Rows whose keys are in ``gone`` are removed. With ``only_gone`` these
        are all that the delta replaces, so its other keys, which may be many
        more, are not looked for in the stored rows. The checks of ``publish``
        hold here too, and a refused delta leaves the stored version readable.
        Where nothing changes nothing is written. Returns the number of rows
        that the fact has afterwards.
        """
        contract, key = schemas.CONTRACTS[name]
        delta, record, before = enforce_contract(delta, contract), self.final.record(name), self.version(name)

        def merge(stored: DataFrame, new: DataFrame) -> tuple[DataFrame | None, DataFrame]:
            kept = stored if gone is None else upsert_delete_insert(stored, gone, key, gone_rows, insert=False)
            if only_gone:
                kept, new = kept.select(*stored.columns), new.select(*stored.columns)
                return (None, kept.unionByName(new)) if gone_rows > BROADCAST_KEYS else (kept, new)
            if max(delta_rows, gone_rows) > BROADCAST_KEYS:
                return None, upsert_delete_insert(kept, new, key, delta_rows)
            return upsert_delete_insert(kept, new, key, delta_rows, insert=False).select(*stored.columns), new.select(*stored.columns)

        version, days = upsert_months(
            self.final, name, contract, delta, key, F.col(MONTH_OF[name]), merge,
            gone_rows if only_gone else delta_rows + gone_rows, publish=False, gone=gone, only_gone=only_gone,
        )
        self._check(name, version, delta, foreign_keys or [])
        rows = record["rows"] - sum(days.values()) + delta_rows
        if version is not None:
            self.final.publish(name, version, rows=rows, parents=self._parent_versions(foreign_keys), days=sorted(days), follows=before)
        return rows

    def days_touched(self, name: str, since: int | None) -> set[int] | None:
        """Days of a fact that upserts touched after version ``since``; None if it was also written as a whole."""
        days: set[int] = set()
        version = self.version(name)
        while since is not None and version > since:
            record = self.final.record(name, version + 1)
            if "days" not in record:
                return None
            days |= set(record["days"])
            version = record["follows"]
        return days if version == since else None

    def _parent_versions(self, foreign_keys: list[tuple[str, str | DataFrame, str]] | None) -> dict[str, int]:
        return {table: self.version(table) for _, table, _ in foreign_keys or [] if isinstance(table, str)}

    def _check(self, name: str, version: int | None, delta: DataFrame | None, foreign_keys: list[tuple[str, str | DataFrame, str]]) -> None:
        """Refuse a written version with a bad key, or with rows whose parent is missing.

        ``version`` is None for an upsert that changes nothing.

        With a ``delta`` all other rows were checked when they were stored. They
        are checked again only against parents that have lost keys since.
        """
        contract, key = schemas.CONTRACTS[name]
        written = self.read(name) if version is None else self.final.read_candidate(name, version, contract)
        new = written if delta is None else enforce_contract(delta, contract)
        seen = {} if delta is None else self.final.record(name).get("parents", {})
        again, once = [], []
        for column, table, field in foreign_keys:
            parent = self.read(table) if isinstance(table, str) else table
            kept = isinstance(table, str) and delta is not None and self._keeps_keys(table, field, seen.get(table))
            (once if kept else again).append((column, parent, field))
        checks = [lambda: require_foreign_keys(written, again, name)] if again else []
        if version is not None:
            checks.append(lambda: require_primary_key(new, key, name))
        if version is not None and once:
            checks.append(lambda: require_foreign_keys(new, once, name))
        # The key checks only read; they run side by side and any failure refuses the version.
        with ThreadPoolExecutor(max_workers=3) as pool:
            for future in [pool.submit(check) for check in checks]:
                future.result()

    def _keeps_keys(self, table: str, field: str, since: int | None) -> bool:
        """Whether a table still has every key that it had at version ``since``."""
        if table in KEEPS_KEYS or since == self.version(table):
            return True
        if since is None:
            return False
        contract, _ = schemas.CONTRACTS[table]
        return orphan_keys(self.final.read(table, contract, before=since + 1), field, self.read(table), field).isEmpty()

    def stage(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write an intermediate result (such as a run's delta) to the staging store.

        Returns the stored rows and their count, observed during the write. The
        known count lets the next step choose a broadcast plan safely, and the
        stored deltas record what each run changed.
        """
        obs = Observation(f"stage_{name}")
        self.staging.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        return self.staging.read(name, df.schema), int(obs.get["rows"])

    def store_results(self, name: str, df: DataFrame) -> None:
        """Store a non-contract table (such as test results) as a new version."""
        self.final.write(name, df)


# Stands for a booking key that follows from its row; no short key is like it.
_OWN_KEY = b"=" * 17


def _slim(fact: DataFrame) -> DataFrame:
    """A fact with short hash keys for a shuffle; a booking key that follows from its row is left out."""
    fact = fact.withColumn("customer_sk", short_key(F.col("customer_sk")))
    if "booking_sk" not in fact.columns:
        return fact
    key = F.col("booking_sk")
    return fact.withColumn("booking_sk", F.when(key == booking_sk(), F.lit(_OWN_KEY)).otherwise(short_key(key)))


def _whole(fact: DataFrame) -> DataFrame:
    """The fact that ``_slim`` was given."""
    fact = fact.withColumn("customer_sk", long_key(F.col("customer_sk")))
    if "booking_sk" not in fact.columns:
        return fact
    key = F.col("booking_sk")
    return fact.withColumn("booking_sk", F.when(key == F.lit(_OWN_KEY), booking_sk()).otherwise(long_key(key)))


# Tables that never lose a key: closed customer versions stay.
KEEPS_KEYS = {"dim_customers"}

# Foreign keys of the facts and summaries: (column, parent table, parent column).
FOREIGN_KEYS: dict[str, list[tuple[str, str, str]]] = {
    "fct_flight_bookings": [
        ("date_key", "dim_date", "date_key"),
        ("customer_sk", "dim_customers", "customer_sk"),
        ("origin_airport_id", "dim_airports", "airport_id"),
        ("dest_airport_id", "dim_airports", "airport_id"),
        ("airline_id", "dim_airlines", "airline_id"),
        ("aircraft_id", "dim_aircrafts", "aircraft_id"),
    ],
    "fct_hotel_bookings": [
        ("check_in_date_key", "dim_date", "date_key"),
        ("check_out_date_key", "dim_date", "date_key"),
        ("customer_sk", "dim_customers", "customer_sk"),
        ("hotel_id", "dim_hotel", "hotel_id"),
    ],
    "fct_daily_flights_summary": [("date_key", "dim_date", "date_key")],
    "fct_daily_hotels_summary": [("date_key", "dim_date", "date_key")],
}


def _nu(model: str, column: str) -> list[Rule]:
    return [Rule(model, column, "not_null"), Rule(model, column, "unique")]


def _r(model: str, column: str, parent: str, field: str) -> Rule:
    return Rule(model, column, "relationships", parent=parent, field=field)


# The warehouse's 57 declared data tests.
DECLARED_TESTS: list[Rule] = [
    *_nu("stg_aircrafts", "aircraft_id"),
    *_nu("stg_airlines", "airline_id"),
    *_nu("stg_airports", "airport_id"),
    *_nu("stg_customers", "customer_id"),
    *_nu("stg_hotel", "hotel_id"),
    *[Rule("stg_flight_bookings", c, "not_null") for c in ("trip_id", "flight_number", "seat_number", "departure_date", "price")],
    *_nu("stg_hotel_bookings", "trip_id"),
    *[Rule("stg_hotel_bookings", c, "not_null") for c in ("check_in_date", "check_out_date", "price")],
    *_nu("dim_date", "date_key"),
    *_nu("dim_date", "full_date"),
    *_nu("dim_customers", "customer_sk"),
    Rule("dim_customers", "customer_id", "not_null"),
    Rule("dim_customers", "is_current", "not_null"),
    Rule("dim_customers", "is_current", "accepted_values", values=(True, False)),
    *_nu("dim_aircrafts", "aircraft_id"),
    *_nu("dim_airlines", "airline_id"),
    *_nu("dim_airports", "airport_id"),
    *_nu("dim_hotel", "hotel_id"),
    *_nu("fct_flight_bookings", "booking_sk"),
    Rule("fct_flight_bookings", "date_key", "not_null"),
    _r("fct_flight_bookings", "date_key", "dim_date", "date_key"),
    _r("fct_flight_bookings", "customer_sk", "dim_customers", "customer_sk"),
    _r("fct_flight_bookings", "origin_airport_id", "dim_airports", "airport_id"),
    _r("fct_flight_bookings", "dest_airport_id", "dim_airports", "airport_id"),
    _r("fct_flight_bookings", "airline_id", "dim_airlines", "airline_id"),
    _r("fct_flight_bookings", "aircraft_id", "dim_aircrafts", "aircraft_id"),
    *_nu("fct_hotel_bookings", "trip_id"),
    Rule("fct_hotel_bookings", "check_in_date_key", "not_null"),
    _r("fct_hotel_bookings", "check_in_date_key", "dim_date", "date_key"),
    Rule("fct_hotel_bookings", "check_out_date_key", "not_null"),
    _r("fct_hotel_bookings", "check_out_date_key", "dim_date", "date_key"),
    _r("fct_hotel_bookings", "hotel_id", "dim_hotel", "hotel_id"),
    *_nu("fct_daily_flights_summary", "date_key"),
    *_nu("fct_daily_hotels_summary", "date_key"),
]


def quality_suite(tables: dict[str, DataFrame], rules: list[Rule] | None = None) -> DataFrame:
    """Run the declared tests over the given models; one row per test with its failures.

    A test that could not run, for example because its model is missing, has
    NULL failures.
    """
    return run_rules(tables, DECLARED_TESTS if rules is None else rules)


__all__ = ["ContractViolation", "DECLARED_TESTS", "FOREIGN_KEYS", "Warehouse", "quality_suite"]

