"""Jobs that keep tables for the read API and answer requests from them."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagepulse.functions.timecols import floor_time
from pagepulse.operators import history, lookups, reports, tables
from pagepulse.plans import jobs
from pagepulse.schemas import PAGES_BY_DOMAIN_COLUMNS, PAGES_BY_ID_COLUMNS, PAGE_EVENTS_COLUMNS
from pagepulse.session import table_dir, work_dir
from pagepulse.streaming.sinks import read_written, write_parts_once, written_numbers

# The report job runs every three hours and reports the six hours before.
RUN_HOURS, REPORT_HOURS = 3, 6


def written(df: DataFrame, name: str, *sort: str) -> DataFrame:
    """``df`` written to a new table and read back; ``sort`` keeps rows of near keys together,
    so that a lookup passes over most of each file."""
    path = work_dir(df.sparkSession, name)
    (df.sortWithinPartitions(*sort) if sort else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_tables(ev: DataFrame) -> dict[str, DataFrame]:
    """The three lookup tables with all their history, stored by author, page id and domain."""
    ev = ev.withColumn("minute", floor_time(F.col("dt"), 60))
    users = history.row_versions(ev.where("user_name is not null"), ("user_name", "minute", "dt"), ("page_id", "domain", "page_title"),
                                 ("minute", *PAGE_EVENTS_COLUMNS), together=("user_name", "minute"))
    pages = history.row_versions(ev, ("page_id",), ("dt", "user_name", "domain", "page_title"), PAGES_BY_ID_COLUMNS)
    domains = history.row_versions(ev.where("domain is not null"), ("domain", "minute", "dt", "page_id"), ("user_name", "page_title"),
                                   ("minute", *PAGES_BY_DOMAIN_COLUMNS), together=("domain", "minute"))
    return {
        lookups.ROUTE_USER_PAGES: written(history.newest_first(users, "user_name"), "pages-by-user", "user_name", "block"),
        lookups.ROUTE_PAGE: written(pages, "pages-by-id", "page_id").withColumn("page_key", F.lower("page_id")),
        lookups.ROUTE_DOMAIN_PAGES: written(history.newest_first(domains, "domain"), "pages-by-domain", "domain", "block"),
    }


def answers_at(validated: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """``request_id, rank, page_id`` of all pages in the answers to valid requests.

    ``validated`` comes from :func:`pagepulse.operators.lookups.validate_requests` and keeps
    ``at``, the time of the request.
    """
    valid = lambda route: validated.where((F.col("outcome") == "ok") & (F.col("endpoint") == route))
    store = lambda df: written(df, "answers")
    # No page is newer than this; it stands for an open end.
    end = F.lit(datetime(9999, 1, 1, tzinfo=UTC))
    users = valid(lookups.ROUTE_USER_PAGES).withColumn("to_ts", end)
    # Titles and the like would be copied into every answer.
    pages_of = lambda route, owner: stored[route].select(owner, "block", "dt", "page_id", "valid_from", "valid_to")
    parts = [history.newest_pages_at(users, pages_of(lookups.ROUTE_USER_PAGES, "user_name"), "user_name", store),
             history.page_details_at(valid(lookups.ROUTE_PAGE), stored[lookups.ROUTE_PAGE]),
             history.newest_pages_at(valid(lookups.ROUTE_DOMAIN_PAGES), pages_of(lookups.ROUTE_DOMAIN_PAGES, "domain"), "domain", store)]
    users, pages, domains = (part.select("request_id", "rank", "page_id") for part in parts)
    return users.unionByName(pages).unionByName(domains)


def live_lookup_service(spark: SparkSession, base: str) -> DataFrame:
    """Answer page, user and domain lookups as the tables stood when each request came in.

    ``request_id, endpoint, status, result_rows, first_page_id``; the last two are 0 and null
    unless the status is 200.
    """
    requests = jobs.api_requests(spark, base).where(
        F.col("endpoint").isin(lookups.ROUTE_USER_PAGES, lookups.ROUTE_PAGE, lookups.ROUTE_DOMAIN_PAGES)).withColumnRenamed("requested_at", "at")
    validated = lookups.validate_requests(requests.withColumn("requested_at", F.col("at")), keep=("at",))
    answers = answers_at(validated, lookup_tables(jobs.page_creations(spark, base)))
    counts = answers.groupBy("request_id").agg(F.count(F.lit(1)).alias("result_rows"), F.min_by("page_id", "rank").alias("first_page_id"))
    status = (F.when(F.col("outcome") == "invalid", 422).when(F.col("outcome") == "bad_range", 400)
              .when(F.col("result_rows").isNull(), 404).otherwise(200))
    return (validated.join(counts, "request_id", "left")
            .select("request_id", "endpoint", status.alias("status"), F.coalesce("result_rows", F.lit(0)).alias("result_rows"), "first_page_id"))


# ---------------------------------------------------------------- scheduled reports

def run_of(time, turn: int):
    """The run that reports ``time``: of two runs that do, the even (``turn`` 0) or the odd one.

    Runs of the same turn are as far apart as each looks back, so each hour belongs to one.
    """
    shift = F.make_dt_interval(hours=F.lit(turn * RUN_HOURS))
    return floor_time(time - shift, REPORT_HOURS * 3600) + shift + F.make_dt_interval(hours=F.lit(REPORT_HOURS))


def scheduled_reports(history_rows: DataFrame, ev: DataFrame, runs: list[datetime]) -> DataFrame:
    """The hourly reports of several ``runs``, each over the store as it stood then.

    All runs are computed together: the store is built for each turn of runs, with only the
    events that had arrived before the run that reports them. Output: ``run`` and the report's columns.
    """
    first, last = min(runs) - timedelta(hours=REPORT_HOURS), max(runs)
    near = lambda rows: rows.where((F.col("dt") >= F.lit(first)) & (F.col("dt") < F.lit(last)))
    parts = []
    for turn in range(REPORT_HOURS // RUN_HOURS):
        run = run_of(F.col("dt"), turn)
        store = tables.page_history_merge(near(history_rows), tables.page_events_table(near(ev).where(F.col("received_at") < run)))
        rows = store.withColumn("hour", floor_time(F.col("dt"), 3600)).where(run_of(F.col("hour"), turn).isin(runs))
        parts.append(reports.hourly_report(rows).withColumn("run", run_of(F.col("hour"), turn)))
    return parts[0].unionByName(parts[1])


def run_hourly_reports(spark: SparkSession, base: str, runs: list[datetime], folder: str) -> None:
    """Add the reports of ``runs`` to the table in ``folder``; runs that it has already are left out.

    A run is numbered by its hour since 1970, so repeating one changes nothing.
    """
    done = set(written_numbers(spark, folder))
    runs = [run for run in runs if int(run.timestamp()) // 3600 not in done]
    if runs:
        found = scheduled_reports(jobs.page_history(spark, base), jobs.page_creations(spark, base), runs)
        write_parts_once(found.withColumn("number", F.floor(F.unix_seconds("run") / 3600)), folder, "number")


def read_hourly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The table that :func:`run_hourly_reports` fills: of each hour and domain the latest run's report."""
    rows = read_written(spark, folder, reports.HOURLY_SCHEMA)
    return tables.latest_per_key(rows, ("hour", "domain"), ("run",), tuple(c for c in rows.columns if c != "run"))


def due_runs(*sources: DataFrame) -> list[datetime]:
    """Every run, in order, that reports an hour between the first and the last event."""
    ends = [s.agg(F.unix_seconds(F.min("dt")), F.unix_seconds(F.max("dt"))).first() for s in sources]
    ends = [e for e in ends if e[0] is not None]
    if not ends:
        return []
    step = RUN_HOURS * 3600
    first, last = min(e[0] for e in ends) // step + 1, (max(e[1] for e in ends) + REPORT_HOURS * 3600) // step
    return [datetime.fromtimestamp(n * step, UTC) for n in range(first, last + 1)]


def hourly_report_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Catch up with all due runs of the hourly report and return the lasting table."""
    folder = table_dir(spark, base, "scheduled_hourly_activity")
    run_hourly_reports(spark, base, due_runs(jobs.page_history(spark, base), jobs.page_creations(spark, base)), folder)
    return read_hourly_reports(spark, folder)
