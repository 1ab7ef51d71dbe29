"""Stage jobs: cleaning, profiling, analysis and comparison, and all three in order.

Each stage writes its outputs as Parquet tables into a new folder and returns a
small DataFrame of row counts read back from what it wrote. The registered
entry points commit that folder as the new version of the stage's outputs, so a
rerun replaces what readers see without removing anything. Counts
enter as scalar subqueries over the written tables, so nothing passes through
Spark's driver but the final handful of numbers.
"""

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.constants import AIRPORT_CODES, DEFAULT_YEAR
from citypulse.operators import airports as air
from citypulse.operators import cleaning, profiling, zips
from citypulse.plans import catalog
from citypulse.plans.inputs import Inputs
from citypulse.schemas import RAW_SCHEMAS
from citypulse.sources.sinks import write_named_csv, write_single_csv, write_table
from citypulse.sources.tables import read_raw_csv, read_stored, table_path
from citypulse.sources.versioned import VersionLog
from citypulse.sources.workspace import job_dir

# Cleaned dataset name -> (raw table, attribute of Inputs).
CLEANED = {
    "taxi": ("taxi_trips", "trips"),
    "uber": ("uber_pickups", "uber"),
    "lyft": ("lyft_pickups", "lyft"),
    "permits": ("permits", "permits"),
    "licences": ("licences", "licences"),
    "flights": ("flights", "flights"),
}


def _count(spark: SparkSession, path: str):
    return spark.read.parquet(path).agg(F.count(F.lit(1))).scalar()


def _rows(spark: SparkSession, items) -> DataFrame:
    """One row per (name, column expressions) item, built from scalar subqueries."""
    structs = [F.struct(*cols) for cols in items]
    return spark.range(1).select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def cleaned_tables(spark: SparkSession, clean_dir: str) -> dict[str, DataFrame]:
    """The tables a cleaning run wrote, under the attribute names of ``Inputs``."""
    out = {attr: spark.read.parquet(f"{clean_dir}/{name}") for name, (_, attr) in CLEANED.items()}
    try:
        out["address_zip_map"] = spark.read.parquet(f"{clean_dir}/address_zip")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return out


def run_cleaning(spark: SparkSession, raw_base: str, out: str, with_address_map: bool = False,
                 tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the six cleaned tables (and optionally the address-to-ZIP table) under ``out``.

    Rejected taxi lines go to their own quarantine table beside the trips. ``tables`` are raw tables
    that lie elsewhere than in ``raw_base``. Returns (dataset, rows_in, rows_out).
    """
    i = Inputs(spark, raw_base, tables)
    for name, (_, attr) in CLEANED.items():
        write_table(getattr(i, attr), f"{out}/{name}")
        setattr(i, attr, spark.read.parquet(f"{out}/{name}"))  # so that later tables don't clean it again
    write_table(cleaning.taxi_rejects(i.raw("taxi_trips")), f"{out}/taxi_rejects")
    if with_address_map:
        write_table(i.address_zip_map, f"{out}/address_zip")
    return _rows(spark, [
        (F.lit(name).alias("dataset"),
         i.raw(raw).agg(F.count(F.lit(1))).scalar().cast("long").alias("rows_in"),
         _count(spark, f"{out}/{name}").cast("long").alias("rows_out"))
        for name, (raw, _) in CLEANED.items()
    ])


def run_profile(spark: SparkSession, raw_base: str, clean_dir: str, out: str) -> DataFrame:
    """Write one flat report (dataset, metric, key, value) about raw and cleaned tables."""
    i = Inputs(spark, raw_base)
    cleaned = cleaned_tables(spark, clean_dir)
    parts = []
    counts = []
    for name, (raw, attr) in CLEANED.items():
        counts.append((F.lit(name).alias("dataset"), F.lit("rows_raw").alias("metric"), F.lit("").alias("key"),
                       i.raw(raw).agg(F.count(F.lit(1))).scalar().cast("long").alias("value")))
        counts.append((F.lit(name).alias("dataset"), F.lit("rows_clean").alias("metric"), F.lit("").alias("key"),
                       cleaned[attr].agg(F.count(F.lit(1))).scalar().cast("long").alias("value")))
        cols = profiling.column_rows(name, "column_raw", i.raw(raw).columns) + \
            profiling.column_rows(name, "column_clean", cleaned[attr].columns)
        parts.append(spark.createDataFrame(cols, "dataset string, metric string, key string, value bigint"))
    parts.append(_rows(spark, counts))
    parts.append(profiling.month_histogram(cleaned["trips"], "taxi", ["pickup_ts", "dropoff_ts"]))
    parts.append(profiling.month_histogram(cleaned["uber"], "uber", ["pickup_ts"]))
    parts.append(profiling.month_histogram(cleaned["lyft"], "lyft", ["pickup_ts"]))
    parts.append(profiling.month_histogram(cleaned["permits"], "permits", ["start_ts", "end_ts"]))
    parts.append(profiling.zip_histogram(cleaned["licences"]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    write_table(report, f"{out}/profile")
    return spark.read.parquet(f"{out}/profile")


ANALYTICS_OUTPUTS = ("enrich_trips_with_zips", "enrich_rides_with_zips", "enrich_permits_with_zips",
                     "pickups_vs_active_licences", "airport_pickups_daily", "airport_dropoffs_daily",
                     "flight_arrivals_daily", "flight_departures_daily", "counts_by_zip", "counts_by_year")
_AGGREGATES = ANALYTICS_OUTPUTS[3:]


def run_analysis(spark: SparkSession, raw_base: str, clean_dir: str, out: str) -> DataFrame:
    """Enrich the cleaned facts with ZIP codes and write the ZIP, year and airport-day tables.

    Each aggregate is also exported as one sorted, headered CSV file. Returns (output, rows).
    """
    i = Inputs(spark, raw_base, cleaned=cleaned_tables(spark, clean_dir))
    write_table(i.rides_with_zips, f"{out}/enrich_rides_with_zips", ("provider",))
    # Both counts below need the rides in their ZIPs, which are found by testing every ride against the areas.
    i.rides_with_zips = spark.read.schema(i.rides_with_zips.schema).parquet(f"{out}/enrich_rides_with_zips")
    tables = {
        "enrich_trips_with_zips": (i.trips_with_zips, ()),
        "enrich_permits_with_zips": (i.permits_with_zips, ()),
        "pickups_vs_active_licences": (i.pickups_vs_active_licences, ()),
        "airport_pickups_daily": (i.airport_pickups_daily, ()),
        "airport_dropoffs_daily": (i.airport_dropoffs_daily, ()),
        "flight_arrivals_daily": (i.flight_arrivals_daily, ()),
        "flight_departures_daily": (i.flight_departures_daily, ()),
        "counts_by_zip": (i.counts_by_zip, ("dataset",)),
        "counts_by_year": (i.counts_by_year, ("dataset",)),
    }
    for name, (df, parts) in tables.items():
        write_table(df, f"{out}/{name}", parts)
    for name in _AGGREGATES:
        table = spark.read.parquet(f"{out}/{name}")
        write_single_csv(table, f"{out}/csv/{name}", [F.col(c).asc_nulls_last() for c in table.columns])
    return _rows(spark, [(F.lit(n).alias("output"), _count(spark, f"{out}/{n}").cast("long").alias("rows"))
                         for n in ANALYTICS_OUTPUTS])


COMPARISON_OUTPUTS = ("pickups_vs_arrivals", "dropoffs_vs_departures", "correlation_report",
                      "permits_vs_pickups_in_year", "licences_vs_pickups_in_year")


def run_comparison_stage(spark: SparkSession, clean_dir: str, analysis_dir: str, out: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Pair airport taxi days with flight days, correlate them per month, compare ZIPs in ``year``.

    Reads only what the cleaning and analysis stages wrote. Each of the four
    correlation matrices is also written as one headered CSV file.
    """
    a = {n: spark.read.parquet(f"{analysis_dir}/{n}") for n in ANALYSIS_INPUTS}
    licences = spark.read.parquet(f"{clean_dir}/licences")
    pu = air.trips_vs_flights(a["airport_pickups_daily"], a["flight_arrivals_daily"])
    do = air.trips_vs_flights(a["airport_dropoffs_daily"], a["flight_departures_daily"])
    write_table(pu, f"{out}/pickups_vs_arrivals")
    write_table(do, f"{out}/dropoffs_vs_departures")
    pu_w = spark.read.parquet(f"{out}/pickups_vs_arrivals")
    do_w = spark.read.parquet(f"{out}/dropoffs_vs_departures")
    report = air.correlation_matrices(air.monthly_correlation(pu_w), air.monthly_correlation(do_w))
    write_table(report, f"{out}/correlation_report")
    stored = spark.read.parquet(f"{out}/correlation_report")
    for direction in ("pickup", "dropoff"):
        for measure in ("trips", "passengers"):
            m = stored.where((F.col("direction") == direction) & (F.col("measure") == measure))
            write_single_csv(m.select("month", *AIRPORT_CODES), f"{out}/csv/{direction}_{measure}", ["month"])
    trips_zip = a["enrich_trips_with_zips"]
    pickups_year = (trips_zip.where(zips.ts_year_range("pickup_ts", year)).where(F.col("pu_zip").isNotNull())
                    .groupBy(F.col("pu_zip").alias("zip")).agg(F.count(F.lit(1)).alias("n")))
    write_table(zips.permits_vs_pickups(a["enrich_permits_with_zips"], pickups_year, year),
                f"{out}/permits_vs_pickups_in_year")
    write_table(zips.licences_vs_pickups(licences, pickups_year, year), f"{out}/licences_vs_pickups_in_year")
    return _rows(spark, [(F.lit(n).alias("output"), _count(spark, f"{out}/{n}").cast("long").alias("rows"))
                         for n in COMPARISON_OUTPUTS])


ANALYSIS_INPUTS = ("airport_pickups_daily", "airport_dropoffs_daily", "flight_arrivals_daily",
                   "flight_departures_daily", "enrich_trips_with_zips", "enrich_permits_with_zips")


# Registered entry points: each commits its outputs as a new version in a stable
# folder per input folder; readers take the newest committed version.

def _run_versioned(spark: SparkSession, job: str, base: str, run) -> tuple[str, DataFrame]:
    log = VersionLog(spark, job_dir(spark, job, base))
    folder = log.new_folder()
    counts = run(folder)
    counts.collect()
    log.commit(folder)
    return folder, counts


def clean_all_datasets(spark: SparkSession, base: str, with_address_map: bool = False) -> DataFrame:
    """Cleaning stage over ``base``: six typed tables and (dataset, rows_in, rows_out)."""
    return _run_versioned(spark, "clean", base,
                          lambda out: run_cleaning(spark, base, out, with_address_map))[1]


def clean_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Cleaning stage over data as delivered: all ``<csv_dir>/<raw table>/*.csv``, each with a header line.

    Writes the same tables and returns the same counts as ``clean_all_datasets`` does for the same
    rows, however they are split into files.
    """
    tables = {raw: read_raw_csv(spark, f"{csv_dir.rstrip('/')}/{raw}/*.csv", raw) for raw, _ in CLEANED.values()}
    return _run_versioned(spark, "clean_csv", csv_dir, lambda out: run_cleaning(spark, csv_dir, out, tables=tables))[1]


def profile_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Profiling stage: cleans, then writes and returns the flat profile report."""
    clean_dir, _ = _run_versioned(spark, "clean", base, lambda out: run_cleaning(spark, base, out))
    folder, _ = _run_versioned(spark, "profile", base,
                               lambda out: run_profile(spark, base, clean_dir, out))
    return spark.read.parquet(f"{folder}/profile")


def run_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Analysis stage over freshly cleaned tables (with the address-to-ZIP table)."""
    clean_dir, _ = _run_versioned(spark, "clean", base,
                                  lambda out: run_cleaning(spark, base, out, with_address_map=True))
    return _run_versioned(spark, "analyse", base, lambda out: run_analysis(spark, base, clean_dir, out))[1]


def run_comparison(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Comparison stage; runs cleaning and analysis first so it reads their outputs."""
    clean_dir, _ = _run_versioned(spark, "clean", base,
                                  lambda out: run_cleaning(spark, base, out, with_address_map=True))
    analysis_dir, _ = _run_versioned(spark, "analyse", base,
                                     lambda out: run_analysis(spark, base, clean_dir, out))
    return _run_versioned(spark, "compare", base,
                          lambda out: run_comparison_stage(spark, clean_dir, analysis_dir, out, year))[1]


SERIES = ("permit_trip_series", "permit_trip_series_outer", "licence_trip_series")


def write_series_and_maps(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the daily ZIP series, with and without z-scores, and the two map tables under ``out``.

    Returns (output, rows).
    """
    i = Inputs(spark, base)
    names = []
    for name in SERIES:
        write_table(getattr(i, name), f"{out}/{name}_normalised")
        whole = spark.read.parquet(f"{out}/{name}_normalised")
        write_table(whole.drop(*[c for c in whole.columns if c.endswith("_z")]), f"{out}/{name}_raw")
        names += [f"{name}_raw", f"{name}_normalised"]
    for name, build in (("zip_activity_map", catalog.zip_activity_map),
                        ("zone_airport_activity", catalog.zone_airport_activity)):
        write_table(build(spark, base), f"{out}/{name}")
        names.append(name)
    return _rows(spark, [(F.lit(n).alias("output"), _count(spark, f"{out}/{n}").cast("long").alias("rows"))
                         for n in names])


def publish_series_and_maps(spark: SparkSession, base: str) -> DataFrame:
    """Renew the stored series and map tables that visualisations read; (output, rows) of each."""
    return _run_versioned(spark, "publish", base, lambda out: write_series_and_maps(spark, base, out))[1]


def busiest_zips_report(spark: SparkSession, base: str) -> DataFrame:
    """Every ZIP with pickups, permits or active licences, busiest first; also stored as one sorted CSV file."""
    def write(out: str) -> DataFrame:
        i = Inputs(spark, base)
        write_table(zips.busiest_zips(i.taxi_zip_counts, i.permit_zip_counts, i.active_licences_by_zip), f"{out}/report")
        report = spark.read.parquet(f"{out}/report")
        write_single_csv(report, f"{out}/csv", ["position"])
        return report

    return _run_versioned(spark, "busiest_zips", base, write)[1]


#: Dataset of the counts -> its name in exported files, and that of its count.
EXPORT_NAMES = {"permits": ("events", "event_count"), "licences": ("business", "business_count"), "uber": ("uber", "uber_count"),
                "taxi": ("taxi", "taxi_count"), "lyft": ("lyft", "lyft_count")}


def write_exploration_files(counts_by_zip: DataFrame, counts_by_year: DataFrame, out: str) -> None:
    """Ten files ``<dataset>_zip.csv`` and ``<dataset>_year.csv`` under ``out``: count and key, in order of the key."""
    for key, counts in (("zip", counts_by_zip), ("year", counts_by_year)):
        for dataset, (name, count) in EXPORT_NAMES.items():
            own = counts.where(F.col("dataset") == dataset).select(F.col("n").alias(count), key)
            write_named_csv(own, out, f"{name}_{key}.csv", [F.col(key).asc_nulls_last()])


def read_exploration_files(spark: SparkSession, folder: str) -> DataFrame:
    """The exported files line by line: file, line (from 1, without header), item and n."""
    lines = spark.read.text(f"{folder}/*.csv", wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), F.posexplode(F.split("value", "\n")).alias("line", "text"))
    fields = F.from_csv("text", "n bigint, item string", {"escape": '"'})
    return lines.where("line > 0 and text <> ''").select("file", "line", fields.alias("f")).select("file", "line", "f.item", "f.n")


def export_exploration_counts(spark: SparkSession, base: str) -> DataFrame:
    """Export the counts per ZIP and per year as ten sorted CSV files; returns their lines.

    The files of a run lie together in one new folder, which becomes the current one when all ten are
    complete. ``exported_files`` names it. A run that stops early leaves the earlier files current.
    """
    def write(out: str) -> DataFrame:
        i = Inputs(spark, base)
        for name in ("counts_by_zip", "counts_by_year"):
            write_table(getattr(i, name), f"{out}/{name}", ["dataset"])
        write_exploration_files(*[spark.read.parquet(f"{out}/{n}") for n in ("counts_by_zip", "counts_by_year")], f"{out}/files")
        return read_exploration_files(spark, f"{out}/files")

    return _run_versioned(spark, "export", base, write)[1]


def exported_files(spark: SparkSession, base: str) -> str | None:
    """The folder with the ten files of the last finished export over ``base``."""
    folder = VersionLog(spark, job_dir(spark, "export", base)).current()
    return folder and f"{folder}/files"


def _stored_or_run(spark: SparkSession, job: str, base: str, run) -> str:
    """The folder of the last finished run of ``job`` over ``base``, after a first run if there is none."""
    return VersionLog(spark, job_dir(spark, job, base)).current() or _run_versioned(spark, job, base, run)[0]


def run_lookups(spark: SparkSession, base: str, zip_code: str = "10001", year: int = DEFAULT_YEAR) -> DataFrame:
    """What the stored results say about one ZIP and one year, and all monthly airport correlations.

    Returns (question, item, value). Question 'zip' has the rows of each dataset at ``zip_code`` and
    'year' those of permits, licences and taxi trips in ``year``; what is unknown has no row. The four
    others, such as 'pickup_trips', have an item for each month and airport, such as '7_JFK'. Only
    stored tables are read; a stage runs first if it has never finished over ``base``.
    """
    clean = lambda: _stored_or_run(spark, "clean", base, lambda out: run_cleaning(spark, base, out, with_address_map=True))
    analysis = _stored_or_run(spark, "analyse", base, lambda out: run_analysis(spark, base, clean(), out))
    comparison = _stored_or_run(spark, "compare", base, lambda out: run_comparison_stage(spark, clean(), analysis, out))
    value = F.col("n").cast("double").alias("value")
    of_zip = spark.read.parquet(f"{analysis}/counts_by_zip").where(F.col("zip") == zip_code.strip(" ")).select(
        F.lit("zip").alias("question"), F.col("dataset").alias("item"), value)
    of_year = spark.read.parquet(f"{analysis}/counts_by_year").where(
        (F.col("year") == year) & F.col("dataset").isin("permits", "licences", "taxi")).select(
        F.lit("year").alias("question"), F.col("dataset").alias("item"), value)
    cells = F.explode(F.array(*[F.struct(F.concat_ws("_", "month", F.lit(a)).alias("item"), F.col(a).alias("value"))
                                for a in AIRPORT_CODES]))
    correlations = spark.read.parquet(f"{comparison}/correlation_report").select(
        F.concat_ws("_", "direction", "measure").alias("question"), cells.alias("c")).select("question", "c.*")
    return of_zip.unionByName(of_year).unionByName(correlations)


def stored_output(spark: SparkSession, job: str, base: str, name: str) -> DataFrame:
    """Table ``name`` as the last finished run of ``job`` over ``base`` has left it.

    Jobs are ``clean``, ``profile``, ``analyse``, ``compare``, ``publish``, ``busiest_zips``,
    ``export`` and ``clean_csv``.
    """
    folder = VersionLog(spark, job_dir(spark, job, base)).current()
    if folder is None:
        raise LookupError(f"No finished run of {job} over {base}")
    return spark.read.parquet(f"{folder}/{name}")


_MANIFEST = "stage string, output string, rows bigint, folder string, seq bigint"


_RUNS = "seq bigint, inputs string, folder string"


def _manifest(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """What ``stage`` has written in the run below ``root``, or None if it hasn't finished."""
    rows = read_stored(spark, f"{root}/_stages", _MANIFEST, "json").where(F.col("stage") == stage)
    last = rows.agg(F.max_by("folder", "seq")).first()[0]
    return None if last is None else rows.where(F.col("folder") == last)


def _inputs_identity(spark: SparkSession, base: str, year: int) -> str:
    """A key that changes with any file of the raw tables, and with the year asked for."""
    marks = [str(year)]
    for name in sorted(RAW_SCHEMAS):
        files = spark.read.parquet(table_path(base, name)).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        marks.append(str(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()))
    return hashlib.sha1("|".join(marks).encode()).hexdigest()


def _run_folder(spark: SparkSession, base: str, root: str, year: int) -> str:
    """The folder of the last run if it has stopped early over the same inputs, else a new one."""
    inputs = _inputs_identity(spark, base, year)
    last = read_stored(spark, f"{root}/_runs", _RUNS, "json").orderBy(F.desc("seq")).first()
    if last and last["inputs"] == inputs and _manifest(spark, last["folder"], "compare") is None:
        return last["folder"]
    folder = f"{root}/run-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(last["seq"] + 1 if last else 0, inputs, folder)], _RUNS).coalesce(1).write.mode(
        "append").json(f"{root}/_runs")
    return folder


def run_all(spark: SparkSession, base: str, root: str, year: int = DEFAULT_YEAR,
            stop_after: str | None = None) -> DataFrame:
    """Clean, analyse and compare in order, resuming a run that stopped at its first unfinished stage.

    Each stage writes into a fresh attempt folder; only after all its outputs are
    written are its outputs, counts and folder appended to the stage log. Later
    stages and readers find outputs only through that log, so an interrupted
    attempt leaves nothing visible and the next call simply starts that stage again.
    After a finished run, or if the inputs or the year have changed, everything is
    computed anew. ``stop_after`` ends the run after the named stage, as a stop would.
    """
    root = _run_folder(spark, base, root, year)
    folders: dict[str, str] = {}
    stages = ("clean", "analyse", "compare")
    for seq, stage in enumerate(stages):
        done = _manifest(spark, root, stage)
        if done is not None:
            folders[stage] = done.select("folder").first()[0]
        else:
            folder = f"{root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
            if stage == "clean":
                counts = run_cleaning(spark, base, folder, with_address_map=True).select(
                    F.col("dataset").alias("output"), F.col("rows_out").alias("rows"))
            elif stage == "analyse":
                counts = run_analysis(spark, base, folders["clean"], folder)
            else:
                counts = run_comparison_stage(spark, folders["clean"], folders["analyse"], folder, year)
            rows = counts.collect()
            manifest = spark.createDataFrame([(stage, r["output"], r["rows"], folder, seq) for r in rows],
                                             _MANIFEST)
            manifest.coalesce(1).write.mode("append").json(f"{root}/_stages")
            folders[stage] = folder
        if stop_after == stage:
            break
    finished = [m for m in (_manifest(spark, root, s) for s in stages) if m is not None]
    out = finished[0]
    for m in finished[1:]:
        out = out.unionByName(m)
    return out.select("stage", "output", "rows")


def run_all_stages(spark: SparkSession, base: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The restartable three-stage job over ``base`` in its stable folder."""
    return run_all(spark, base, job_dir(spark, "all", base), year)
