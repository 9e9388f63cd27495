"""The two entry points: a full warehouse build and the daily refresh.

Both run the same steps for one run date against a ``Warehouse`` (a root
folder with staging and final table stores):

1. land the run's extracts and audit them (tables already marked are skipped);
2. merge the booking extracts into the stored current source (latest
   delivery per key wins) and expose the staging models as views over it; a
   new warehouse that is brought up to several run dates merges them once for all;
3. rebuild the type 1 dimensions and the calendar;
4. version the customers: a full refresh on the first run, otherwise the
   run's snapshot is applied to the stored dimension;
5. load the facts: in full on the first run, otherwise the staged rows after
   the watermark are upserted on the fact key, writing only the months touched;
6. bring both daily summaries up to date from the stored facts, recomputing
   only the days touched;
7. run the declared data tests and store their results.

A model whose input is the same as at its last build is left as it is.

Each final table is published only after its contract, primary key and
foreign keys hold; a failed step leaves every published table readable and
the refresh stops there. Every step reads the previous step's stored
output, so lineage never spans more than one step and a lost executor only
repeats work inside the current step.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions import date_key
from starmart.operators import dimensions, facts, scd2, staging, summaries
from starmart.operators.contracts import require_same_schema
from starmart.operators.dimensions import Calendar
from starmart.operators.upsert import BROADCAST_KEYS
from starmart.plans.build import latest_snapshot_date, snapshot_dates
from starmart.plans.warehouse import FOREIGN_KEYS, Warehouse, quality_suite
from starmart.sources import landing
from starmart.sources.merge import current_on, delivery_spans, merge_source, upsert_latest, upsert_latest_apart
from starmart.sources.months import month_of, upsert_months
from starmart.sources.scan import SourceFolder

log = logging.getLogger(__name__)

STAGING_MODELS = [
    "stg_aircrafts",
    "stg_airlines",
    "stg_airports",
    "stg_customers",
    "stg_hotel",
    "stg_flight_bookings",
    "stg_hotel_bookings",
]
MODELS = STAGING_MODELS + [
    "dim_aircrafts",
    "dim_airlines",
    "dim_airports",
    "dim_hotel",
    "dim_date",
    "dim_customers",
    "fct_flight_bookings",
    "fct_hotel_bookings",
    "fct_daily_flights_summary",
    "fct_daily_hotels_summary",
]
# Models each model reads (including foreign-key parents checked before publishing).
DEPENDS_ON: dict[str, list[str]] = {
    "dim_aircrafts": ["stg_aircrafts"],
    "dim_airlines": ["stg_airlines"],
    "dim_airports": ["stg_airports"],
    "dim_hotel": ["stg_hotel"],
    "dim_date": ["stg_flight_bookings", "stg_hotel_bookings"],
    "dim_customers": ["stg_customers"],
    "fct_flight_bookings": [
        "stg_flight_bookings", "dim_customers", "dim_date", "dim_airports", "dim_airlines", "dim_aircrafts",
    ],
    "fct_hotel_bookings": ["stg_hotel_bookings", "dim_customers", "dim_date", "dim_hotel"],
    "fct_daily_flights_summary": ["fct_flight_bookings", "dim_date"],
    "fct_daily_hotels_summary": ["fct_hotel_bookings", "dim_date"],
}


def run_concurrently(steps: dict[str, Callable[[], object]], workers: int = 6) -> dict[str, tuple[object, float]]:
    """Run independent steps from driver threads; each step's result or exception, and seconds.

    Each step submits its own Spark jobs, so small jobs of independent tables
    share the cluster instead of queueing behind each other.
    """

    def timed(fn):
        started = time.perf_counter()
        try:
            out = fn()
        except Exception as exc:
            out = exc
        return out, round(time.perf_counter() - started, 3)

    if len(steps) <= 1:
        return {name: timed(fn) for name, fn in steps.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = {name: pool.submit(timed, fn) for name, fn in steps.items()}
        return {name: f.result() for name, f in futures.items()}


def evaluated(df: DataFrame) -> int:
    """Compute every column of every row, so a bad value shows, and return the number of rows."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(seen.get["rows"])


class StepFailed(RuntimeError):
    """A refresh step failed; published tables are left as they were."""


@dataclass
class RunStats:
    """What one run did, for reports on late rows and loads."""

    run_date: dt.date
    statuses: dict[str, tuple[str, int | None]] = field(default_factory=dict)
    watermarks: dict[str, dt.date] = field(default_factory=dict)
    late_rows: dict[str, dict[str, int]] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)


class WarehouseRun:
    """One run date of the warehouse against a source folder and a warehouse root."""

    def __init__(
        self,
        wh: Warehouse,
        src: SourceFolder | None,
        run_date: dt.date,
        first: bool,
        run_tests: bool = True,
        track_late_rows: bool = False,
        since: dt.date | None = None,
        all_extracts: bool = False,
        through: dt.date | None = None,
    ):
        """``since`` is the run date that the stored sources were last merged at, if any.

        ``through`` is the last of several run dates that a new warehouse is
        brought up to: its sources are merged once for all of them.

        With ``all_extracts`` a first run also takes bookings delivered after
        the run date. Only steps that read landed tables work without ``src``.
        """
        self.wh = wh
        self.src = src
        self.spark = wh.spark
        self.run_date = run_date
        self.as_of = scd2.as_of_midnight(run_date)
        self.first = first
        self.run_tests = run_tests
        self.track_late_rows = track_late_rows
        self.since = since
        self.all_extracts = all_extracts
        self.through = through
        self.stats = RunStats(run_date)
        # Rows of the customer dimension published by this run: an upper bound
        # on its current versions, used to size the customer lookup.
        self.customer_rows: int | None = None

    # -- landing and staging ---------------------------------------------------------

    def land(self, markers: DataFrame | None = None, again: bool = False) -> DataFrame:
        return landing.land_run(self.src, self.wh.staging, self.run_date, markers, again=again)

    def delivered(self) -> Column:
        """Booking rows delivered after the last merged run date, up to this one."""
        up_to = F.col("extract_date") <= F.lit(self.run_date)
        return up_to if self.since is None else up_to & (F.col("extract_date") > F.lit(self.since))

    def merge_sources(self) -> None:
        """Store the current booking sources as of the run date.

        The first run merges every extract up to the run date, or up to the
        last run date at hand, where each row notes when it is replaced. Later
        runs merge all rows delivered since the last one, also those of extracts
        between two run dates. They store the source by travel month, and write
        only months that these rows touch. A source that a stopped run has
        merged already is left as it is.
        """
        store = self.wh.staging
        span = {"after": str(self.since), "through": "all extracts" if self.all_extracts else str(self.run_date)}
        if self.through is not None:
            span = {"after": str(None), "through": str(self.through), "spans": True}

        def merge(table: str, keys: list[str], current: str, date: str) -> None:
            schema, day = schemas.SOURCES[table], date_key(date)
            if not self.all_extracts and span.items() <= store.record(current).items():
                return
            if self.through is not None:
                version = store.write(current, delivery_spans(self.src.table(table), keys, self.through), publish=False)
            elif self.first or not store.exists(current):
                merged = merge_source(self.src.table(table), keys, None if self.all_extracts else self.run_date)
                version = store.write(current, merged, publish=False)
            elif "" in store.record(current)["folders"]:  # not stored by month yet
                extract = self.src.table(table).filter(self.delivered())
                merged = upsert_latest(self.source(current, self.since), extract, keys, delta_rows=extract.count())
                version = store.write_parts(current, merged, month_of(day), publish=False)
            else:
                extract = self.src.table(table).filter(self.delivered())
                rows = extract.count()
                version, _ = upsert_months(
                    store, current, schema, extract, keys, day, lambda old, new: upsert_latest_apart(old, new, keys, delta_rows=rows), rows, publish=False)
            if version is not None:
                store.publish(current, version, **span)

        # The two sources are independent; their jobs run side by side.
        results = run_concurrently(
            {
                "flight_source": lambda: merge("flight_bookings", schemas.FLIGHT_KEY, "flight_source", "departure_date"),
                "hotel_source": lambda: merge("hotel_bookings", schemas.HOTEL_KEY, "hotel_source", "check_in_date"),
            }
        )
        for name, (outcome, _) in results.items():
            if isinstance(outcome, Exception):
                raise StepFailed(f"merging {name} failed on {self.run_date}: {outcome}") from outcome

    def source(self, name: str, date: dt.date | None = None) -> DataFrame:
        """A merged booking source as of ``date``, by default the run date."""
        store, schema = self.wh.staging, schemas.SOURCES[name.replace("_source", "_bookings")]
        if not store.record(name).get("spans"):
            return store.read(name, schema)
        return current_on(store.read(name, T.StructType([*schema.fields, T.StructField("replaced_on", T.DateType())])), date or self.run_date)

    def staged(self, landed: bool = True, missing_ok: bool = False) -> dict[str, DataFrame]:
        """The seven staging models as lazy views over the landed tables.

        Without ``landed`` the reference tables and the snapshot are read
        straight from the source folder as the run's extracts. With
        ``missing_ok`` models whose table is missing are left out, and
        the customers are those of the snapshot that was landed last, whatever
        its date.
        """
        store = self.wh.staging

        def extract(table: str, schema):
            if landed:
                return store.read(table, schema)
            return landing.extract(self.src, table, self.run_date)

        def customers() -> DataFrame:
            snapshot = extract("customers", schemas.CUSTOMER_SNAPSHOTS)
            return staging.stg_customers(snapshot, (missing_ok and latest_snapshot_date(snapshot)) or self.run_date)

        models = {
            "stg_aircrafts": lambda: staging.stg_aircrafts(extract("aircrafts", schemas.AIRCRAFTS)),
            "stg_airlines": lambda: staging.stg_airlines(extract("airlines", schemas.AIRLINES)),
            "stg_airports": lambda: staging.stg_airports(extract("airports", schemas.AIRPORTS)),
            "stg_hotel": lambda: staging.stg_hotel(extract("hotel", schemas.HOTEL)),
            "stg_customers": customers,
            "stg_flight_bookings": lambda: staging.stg_flight_bookings(self.source("flight_source"), merged=True),
            "stg_hotel_bookings": lambda: staging.stg_hotel_bookings(self.source("hotel_source"), merged=True),
        }
        views = {}
        for name, model in models.items():
            try:
                views[name] = model()
            except FileNotFoundError as exc:
                if not missing_ok:
                    raise
                log.error("%s has no landed table: %s", name, exc)
                continue
            views[name].createOrReplaceTempView(name)
        return views

    # -- models ------------------------------------------------------------------------

    def unless_unchanged(self, name: str, digest: str | None, build: Callable[[], DataFrame]) -> int:
        """Publish a dimension, unless its stored version was built from the same input; its number of rows.

        A first run builds it in any case.
        """
        stored = {} if self.first or digest is None else self.wh.final.record(name)
        if stored.get("digest") == digest and "rows" in stored:
            return stored["rows"]
        return self.wh.publish(name, build(), digest=digest)

    def calendar(self, views: dict[str, DataFrame]) -> Calendar:
        return dimensions.build_calendar(self.spark, views["stg_flight_bookings"], views["stg_hotel_bookings"])

    def customers(self, views: dict[str, DataFrame]) -> int:
        """Version the customers: a first load, or the run's snapshot applied to the stored dimension.

        The snapshot is refused before anything is written if it repeats an id.
        Few customers change between two snapshots, so their ids are found first
        and no other customer's row is shuffled. The closed and opened rows are
        staged, so their count is known when they are upserted and checked.
        """
        snapshot = views["stg_customers"]
        scd2.require_unique_ids(snapshot)
        if self.first or not self.wh.exists("dim_customers"):
            self.customer_rows = self.wh.publish("dim_customers", scd2.scd2_initial_load(snapshot, self.as_of))
            return self.customer_rows
        previous = self.wh.read("dim_customers")
        changed, changed_rows = self.wh.stage("dim_customers_changed", scd2.changed_ids(snapshot, previous))
        old = previous
        if changed_rows <= BROADCAST_KEYS:
            snapshot, old = (scd2.only_customers(rows, changed) for rows in (snapshot, previous))
        delta, delta_rows = self.wh.stage("dim_customers_delta", scd2.scd2_delta(snapshot, old, self.as_of))
        if delta_rows == 0:
            self.customer_rows = previous.count()
            return self.customer_rows
        dim = scd2.apply_delta(previous, delta, delta_rows)
        self.customer_rows = self.wh.publish("dim_customers", dim, delta=delta)
        return self.customer_rows

    def full_fact(self, name: str, calendar: Calendar, versions: bool = True) -> DataFrame:
        """A fact as a full load of the merged source gives it, with the customers' current versions.

        Without ``versions`` it has ``customer_id`` in place of ``customer_sk``.
        """
        current = facts.current_versions(self.wh.read("dim_customers")) if versions else None
        if name == "fct_flight_bookings":
            stg = staging.stg_flight_bookings(self.source("flight_source"), merged=True)
            return facts.fct_flight_bookings(stg, current, calendar, self.customer_rows)
        stg = staging.stg_hotel_bookings(self.source("hotel_source"), merged=True)
        return facts.fct_hotel_bookings(stg, current, calendar, self.customer_rows)

    def fact(self, name: str, views: dict[str, DataFrame], calendar: Calendar) -> int:
        """Load one fact: in full on the first run, else the delta after the watermark."""
        flights = name == "fct_flight_bookings"
        stg = views["stg_flight_bookings" if flights else "stg_hotel_bookings"]
        build = facts.fct_flight_bookings if flights else facts.fct_hotel_bookings
        date_col, key_col = ("departure_date", "date_key") if flights else ("check_in_date", "check_in_date_key")
        current = facts.current_versions(self.wh.read("dim_customers"))
        if self.first or not self.wh.exists(name):
            return self.wh.publish(name, build(stg, current, calendar, self.customer_rows), self.parents(name))
        watermark = facts.watermark_value(self.wh.latest_month(name), calendar, key_col)
        self.stats.watermarks[name] = watermark
        if self.track_late_rows:
            self.stats.late_rows[name] = self._late_rows(flights, date_col, watermark)
        delta = build(facts.after_watermark(stg, date_col, watermark), current, calendar, self.customer_rows)
        require_same_schema(self.wh.stored_schema(name), delta.schema, name)
        delta, delta_rows = self.wh.stage(f"{name}_delta", delta)
        return self.wh.upsert(name, delta, delta_rows, self.parents(name))

    def _late_rows(self, flights: bool, date_col: str, watermark: dt.date) -> dict[str, int]:
        """Loaded row count of this run, and how many rows of its own extract were delivered and skipped, in one pass."""
        staged = self.source("flight_source" if flights else "hotel_source").filter(F.col("price").isNotNull())
        d = F.col(date_col)
        delivered = F.col("extract_date") == F.lit(self.run_date)
        w = F.lit(watermark)
        row = staged.agg(
            F.count_if(delivered).alias("delivered"),
            F.count_if(d > w).alias("loaded"),
            F.count_if(delivered & (d.isNull() | (d <= w))).alias("skipped"),
            F.count_if(delivered & (d == w)).alias("skipped_on_watermark_day"),
        ).first()
        return row.asDict()

    def tests(self, views: dict[str, DataFrame]) -> DataFrame:
        tables = dict(views)
        for name in schemas.FINAL_TABLES:
            if self.wh.exists(name):
                tables[name] = self.wh.read(name)
        results = quality_suite(tables)
        self.wh.store_results("quality_results", results)
        return self.wh.final.read("quality_results")

    # -- whole runs --------------------------------------------------------------------

    def run(
        self,
        markers: DataFrame | None = None,
        keep_going: bool = False,
        models: set[str] | None = None,
        land: bool = True,
        land_again: bool = False,
    ) -> RunStats:
        """All steps of the run, or only the final ``models`` named.

        With ``keep_going`` a failed model marks its dependants skipped and the
        others still build (the manual full build); otherwise the first failure
        stops the run (the scheduled refresh). Without ``land`` the extracts
        are read straight from the source folder (replays that only rebuild
        models). ``land_again`` lands tables whatever earlier loads recorded.
        """
        started = time.perf_counter()
        if land:
            self.land(markers, land_again)
        self.stats.seconds["land"] = round(time.perf_counter() - started, 3)
        started = time.perf_counter()
        self.merge_sources()
        views = self.staged(landed=land)
        self.stats.seconds["merge"] = round(time.perf_counter() - started, 3)
        status = self.stats.statuses
        selected = set(MODELS) if models is None else set(models) | set(STAGING_MODELS)
        calendar: Calendar | None = None

        def wave(steps: dict[str, Callable[[], int]], always: dict[str, Callable[[], object]] | None = None) -> None:
            """Run independent steps concurrently; record built, failed or skipped.

            ``always`` holds helper steps that run whatever models are selected.
            """
            runnable = dict(always or {})
            for name, fn in steps.items():
                if name not in selected:
                    continue
                deps = [d for d in DEPENDS_ON.get(name, []) if d in selected]
                if any(status.get(dep, ("built",))[0] != "built" for dep in deps):
                    status[name] = ("skipped", None)
                else:
                    runnable[name] = fn
            results = run_concurrently(runnable)
            failures = []
            for name, (outcome, seconds) in results.items():
                if always and name in always:
                    if isinstance(outcome, Exception):
                        raise StepFailed(f"{name} failed on {self.run_date}: {outcome}") from outcome
                    self.stats.seconds[name] = seconds
                    continue
                if isinstance(outcome, Exception):
                    status[name] = ("failed", None)
                    log.error("model %s failed on %s: %s", name, self.run_date, outcome)
                    failures.append((name, outcome))
                else:
                    status[name] = ("built", outcome)
                    self.stats.seconds[name] = seconds
            if failures and not keep_going:
                name, exc = failures[0]
                raise StepFailed(f"{name} failed on {self.run_date}: {exc}") from exc

        if models is None:
            wave({name: (lambda name=name: evaluated(views[name])) for name in STAGING_MODELS})

        def build_dim_date() -> int:
            nonlocal calendar
            calendar = self.calendar(views)
            return self.unless_unchanged("dim_date", f"{calendar.first_day} {calendar.last_day}", lambda: calendar.table)

        type1 = {
            "dim_aircrafts": (dimensions.dim_aircrafts, "stg_aircrafts"),
            "dim_airlines": (dimensions.dim_airlines, "stg_airlines"),
            "dim_airports": (dimensions.dim_airports, "stg_airports"),
            "dim_hotel": (dimensions.dim_hotel, "stg_hotel"),
        }
        dims = {
            name: (lambda name=name, build=build, stg=stg: self.unless_unchanged(
                name, self.wh.staging.record(stg.removeprefix("stg_")).get("digest"), lambda: build(views[stg])))
            for name, (build, stg) in type1.items()
        }
        dims["dim_date"] = build_dim_date
        dims["dim_customers"] = lambda: self.customers(views)

        def calendar_only() -> Calendar:
            nonlocal calendar
            calendar = self.calendar(views)
            return calendar

        # Without a published dim_date the facts still need the calendar; it is
        # built alongside the dimensions.
        wave(dims, always=None if "dim_date" in selected else {"calendar": calendar_only})
        wave({name: (lambda name=name: self.fact(name, views, calendar)) for name in ("fct_flight_bookings", "fct_hotel_bookings")})
        wave(
            {
                name: (lambda name=name: self.summary(name, calendar))
                for name in ("fct_daily_flights_summary", "fct_daily_hotels_summary")
            }
        )
        if self.run_tests:
            started = time.perf_counter()
            self.tests(views)
            self.stats.seconds["tests"] = round(time.perf_counter() - started, 3)
        log.info("run %s took %s", self.run_date, self.stats.seconds)
        return self.stats

    def summary(self, name: str, calendar: Calendar) -> int:
        """Bring a daily summary up to date: only the days that its fact's upserts touched are computed again.

        The summary notes the version of the fact that it shows. So days that
        an earlier run touched before it was cut short are not forgotten; and
        after a full load of the fact all days are computed.
        """
        fact_name, build = {
            "fct_daily_flights_summary": ("fct_flight_bookings", summaries.fct_daily_flights_summary),
            "fct_daily_hotels_summary": ("fct_hotel_bookings", summaries.fct_daily_hotels_summary),
        }[name]
        shown, stored = self.wh.version(fact_name), {} if self.first else self.wh.final.record(name)
        days = self.wh.days_touched(fact_name, stored.get("shows"))
        if days is None:
            rows = build(self.wh.read(fact_name), calendar)
        elif not days:
            return stored["rows"]
        else:
            rows = self.wh.read(name).where(~F.col("date_key").isin(days)).union(build(self.wh.days(fact_name, days), calendar))
        return self.wh.publish(name, rows, self.parents(name), "full_date", shows=shown)

    def parents(self, name: str) -> list[tuple[str, str, str]]:
        """Foreign keys of a table whose parent table exists in the warehouse."""
        return [fk for fk in FOREIGN_KEYS.get(name, []) if self.wh.exists(fk[1])]


def warehouse_build(
    spark: SparkSession, source_dir: str, root: str, run_date: dt.date | None = None, run_tests: bool = True
) -> DataFrame:
    """Land everything and build all seventeen models from nothing, then test them.

    Returns one row per model: ``table_name``, ``status`` (built, failed or
    skipped) and ``row_count``. A model refused by its contract or keys is
    failed and its dependants are skipped; the others still build. Everything
    is landed anew, whatever earlier runs left in ``root``. A later refresh of
    the same warehouse goes on after this build's run date.
    """
    src = SourceFolder(spark, source_dir)
    if run_date is None:
        run_date = snapshot_dates(src.table("customer_snapshots"))[-1]
    run = WarehouseRun(Warehouse(spark, root), src, run_date, first=True, run_tests=run_tests, all_extracts=True)
    stats = run.run(keep_going=True, land_again=True)
    if all(stats.statuses.get(m, ("skipped",))[0] == "built" for m in MODELS):
        record_finished(run.wh, run_date)
    rows = [(m, *stats.statuses.get(m, ("skipped", None))) for m in MODELS]
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def last_finished(wh: Warehouse) -> dt.date | None:
    """Run date of the last run that finished on this warehouse."""
    row = wh.staging.read_or_empty("last_run", schemas.LAST_RUN).first()
    return None if row is None else row["run_date"]


def record_finished(wh: Warehouse, run_date: dt.date) -> None:
    """Note that a run has finished, and which version of every table it left."""
    sources = [*landing.SOURCE_TABLES, "flight_source", "hotel_source"]
    tables = {
        kind: {name: max(store.versions(name)) for name in names if store.exists(name)}
        for kind, store, names in (("staging", wh.staging, sources), ("final", wh.final, schemas.FINAL_TABLES))
    }
    version = wh.staging.write("last_run", wh.spark.createDataFrame([(run_date,)], schemas.LAST_RUN), publish=False)
    wh.staging.publish("last_run", version, run_date=str(run_date), tables=tables)


def warehouse_rollback(spark: SparkSession, root: str, run_date: dt.date) -> None:
    """Take a warehouse back to what the refresh of an earlier run date left.

    Final tables, merged sources and landed tables get a new version that lists
    the files of the old one, so no data is copied and nothing is deleted. The
    load markers of later dates are withdrawn, so the next refresh runs those
    dates again. Readers see whole tables all the time. A rollback that was cut
    short is finished by another call or by the next refresh.
    """
    wh = Warehouse(spark, root)
    finished = [v for v in wh.staging.versions("last_run") if wh.staging.record("last_run", v + 1).get("run_date") == str(run_date)]
    if not finished:
        raise StepFailed(f"no run for {run_date} has finished on the warehouse {root}")
    if last_finished(wh) != run_date:
        wh.staging.write("rollback", spark.createDataFrame([(run_date,)], schemas.LAST_RUN))
    left = wh.staging.record("last_run", finished[-1] + 1)["tables"]
    for kind, store in (("staging", wh.staging), ("final", wh.final)):
        for name, version in left[kind].items():
            if store.record(name)["folders"] != store.record(name, version + 1)["folders"]:
                store.restore(name, version)
    landing.withdraw_loads(wh.staging, run_date)
    if last_finished(wh) != run_date:
        wh.staging.restore("last_run", finished[-1])
        wh.staging.write("rollback", spark.createDataFrame([], schemas.LAST_RUN))


def finish_rollback(wh: Warehouse) -> None:
    """Finish a rollback that was cut short, if there is one."""
    pending = wh.staging.read_or_empty("rollback", schemas.LAST_RUN).first()
    if pending is not None:
        warehouse_rollback(wh.spark, wh.root, pending["run_date"])


def warehouse_refresh(
    spark: SparkSession, source_dir: str, root: str, run_tests: bool = True, run_date: dt.date | None = None
) -> list[RunStats]:
    """Bring the warehouse up to ``run_date``, or replay every pending run date, ascending.

    The first run is a full build; each later run lands its extracts,
    rebuilds staging, the type 1 dimensions and the calendar, applies its
    snapshot to the customer dimension, loads both facts incrementally and
    rebuilds the summaries. Stops at the first failed step.

    A finished run is recorded in the warehouse, and run dates up to the last
    finished one are passed over; so another call changes nothing, and a call
    after a stop repeats only the run that was cut short.
    """
    src, wh, out = SourceFolder(spark, source_dir), Warehouse(spark, root), []
    finish_rollback(wh)
    last = last_finished(wh)
    dates = snapshot_dates(src.table("customer_snapshots")) if run_date is None else [run_date]
    through = dates[-1] if last is None and len(dates) > 1 else None
    for date in dates:
        if last is None or date > last:
            out.append(WarehouseRun(wh, src, date, first=last is None, run_tests=run_tests, since=last, through=through).run())
            record_finished(wh, date)
            last = date
    return out


def warehouse_test(spark: SparkSession, root: str) -> DataFrame:
    """Run the declared data tests over a warehouse as it is stored, and store their results.

    Nothing is landed or rebuilt; the staging models show the landed tables,
    and the tests of one whose table is missing can't run.
    Returns one row per test with its ``failures`` and ``status``: pass, fail,
    or error (with NULL failures) for a test that could not run.
    """
    wh = Warehouse(spark, root)
    last = last_finished(wh)
    if last is None:
        raise StepFailed(f"no run has finished on the warehouse {root}")
    run = WarehouseRun(wh, None, last, first=False)
    failures = F.col("failures")
    status = F.when(failures.isNull(), "error").when(failures == 0, "pass").otherwise("fail")
    return run.tests(run.staged(missing_ok=True)).withColumn("status", status)


def final_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``(table_name, row_count)`` of each published final table."""
    rows = [(name, wh.read(name).count()) for name in schemas.FINAL_TABLES if wh.exists(name)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
