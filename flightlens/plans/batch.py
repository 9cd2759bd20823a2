"""The batch run: validate feeds, build every output table and write it.

Steps run in dependency order. Each step reads its inputs from the feed
folder or from the outputs already written by earlier steps, so a long run
never carries one ever-growing plan, and every output is a durable table in
the shared folder that survives the loss of executors.

Every output is written under a fingerprint of the step's code and of its
inputs (feed files with their sizes and modification times, or the
fingerprints of upstream outputs), and recorded in a manifest once its write
has completed. Running again over the same output folder reuses any output
whose fingerprint is in the manifest and recomputes the rest: a run stopped half-way
resumes where it stopped, and a changed feed or step recomputes exactly the
outputs that depend on it.
Nothing is deleted; an interrupted write is simply never used.
"""

from __future__ import annotations

import hashlib
import inspect
import sys
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import flightlens
from flightlens.plans import deliveries as dl
from flightlens.plans import features as ft
from flightlens.plans import segments as sgm
from flightlens.plans import warehouse as wh
from flightlens.settings import DEFAULTS, Settings
from flightlens.sources.sinks import shared_dir
from flightlens.sources.tables import table_path

FEED_TABLES = ["traveler", "member_lvl", "booking", "ticket", "checkin", "flight_leg_snapshot",
               "ref_geo", "feed_lines"]


@dataclass(frozen=True)
class Step:
    """One output: its name, the tables it reads, and how to build it.

    ``report`` names the quality report whose failed checks leave this output empty.
    """
    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    report: str | None = None


def _travel(segments: DataFrame, flights: DataFrame, settings: Settings) -> DataFrame:
    return ft.customer_travel_features(ft.flown_segments(segments, flights), settings)


def _segments(treated: DataFrame, settings: Settings) -> DataFrame:
    return sgm.kmeans_customer_segments(treated).labelled


def _segment_centres(labelled: DataFrame, settings: Settings) -> DataFrame:
    # Fitted centres are exactly their members' means, so they are read off
    # the labelled table instead of fitting again.
    return sgm.segment_means(labelled)


def _pca_segments(treated: DataFrame, settings: Settings) -> DataFrame:
    return sgm.pca_kmeans_customer_segments(treated).labelled


def _customer_delivery_rows(lines: DataFrame, settings: Settings) -> DataFrame:
    return dl.load_customer_deliveries(lines, settings).rows


def _customer_delivery_files(lines: DataFrame, settings: Settings) -> DataFrame:
    return dl.load_customer_deliveries(lines, settings).files


def _booking_delivery_rows(lines: DataFrame, settings: Settings) -> DataFrame:
    return dl.load_booking_deliveries(lines, settings).rows


def _booking_delivery_files(lines: DataFrame, settings: Settings) -> DataFrame:
    return dl.load_booking_deliveries(lines, settings).files


def _booking_history(facts: DataFrame, delivered: DataFrame, settings: Settings) -> DataFrame:
    # Stored versions plus delivered ones; a delivered line (file, line number)
    # enters once however often its file was re-sent or the run repeated.
    return dl.merge_booking_versions(facts, delivered)


def _delivery_history(facts: DataFrame, delivered: DataFrame, settings: Settings) -> DataFrame:
    return dl.booking_delivery_history(facts, delivered)


def _no_settings(fn):
    def build(*args, settings: Settings):
        return fn(*args)
    build.__wrapped__ = fn
    return build


def _with_settings(fn):
    def build(*args, settings: Settings):
        return fn(*args, settings)
    build.__wrapped__ = fn
    return build


STEPS: list[Step] = [
    Step("customer_quality_report", ("traveler",), _no_settings(wh.customer_quality_report)),
    Step("booking_quality_report", ("booking",), _with_settings(wh.booking_quality_report)),
    Step("dim_customer", ("traveler",), _no_settings(wh.dim_customer), "customer_quality_report"),
    Step("dim_member", ("member_lvl",), _no_settings(wh.dim_member)),
    Step("dim_geo", ("ref_geo",), _no_settings(wh.dim_geo)),
    Step("dim_flight_leg", ("flight_leg_snapshot",), _no_settings(wh.dim_flight_leg)),
    Step("fact_booking", ("booking",), _with_settings(wh.fact_booking), "booking_quality_report"),
    Step("fact_ticket", ("ticket",), _no_settings(wh.fact_ticket)),
    Step("fact_checkin", ("checkin",), _no_settings(wh.fact_checkin)),
    Step("customer_master", ("dim_customer", "dim_member"), _no_settings(wh.customer_master)),
    Step("flight_master", ("dim_flight_leg", "dim_geo"), _with_settings(wh.flight_master)),
    Step("segment_master", ("fact_booking", "fact_ticket", "fact_checkin"),
         _with_settings(wh.segment_master)),
    Step("customer_profile_features", ("customer_master",),
         _with_settings(ft.customer_profile_features)),
    Step("customer_travel_features", ("segment_master", "flight_master"), _with_settings(_travel)),
    Step("pnr_features", ("segment_master",), _no_settings(ft.pnr_features)),
    Step("station_features", ("flight_master",), _with_settings(ft.station_features)),
    Step("customer_features_joined", ("customer_profile_features", "customer_travel_features"),
         _no_settings(ft.customer_features_joined)),
    Step("customer_features_treated", ("customer_features_joined",),
         _no_settings(ft.customer_features_treated)),
    Step("customer_segments", ("customer_features_treated",), _with_settings(_segments)),
    Step("customer_segment_centres", ("customer_segments",), _with_settings(_segment_centres)),
    Step("customer_segments_pca", ("customer_features_treated",), _with_settings(_pca_segments)),
    Step("customer_delivery_files", ("feed_lines",), _with_settings(_customer_delivery_files)),
    Step("customer_deliveries", ("feed_lines",), _with_settings(_customer_delivery_rows)),
    Step("booking_delivery_files", ("feed_lines",), _with_settings(_booking_delivery_files)),
    Step("booking_deliveries", ("feed_lines",), _with_settings(_booking_delivery_rows)),
    Step("customer_current", ("traveler", "customer_deliveries"), _no_settings(dl.customer_upsert)),
    Step("booking_latest_versions", ("fact_booking", "booking_deliveries"), _with_settings(_booking_history)),
    Step("booking_delivery_history", ("fact_booking", "booking_deliveries"), _with_settings(_delivery_history)),
]


def _home(value: object) -> ModuleType | None:
    """The module of this package that ``value`` is or was defined in."""
    name = value.__name__ if inspect.ismodule(value) else getattr(value, "__module__", None)
    return sys.modules.get(name) if isinstance(name, str) and name.startswith("flightlens.") else None


def _reached_modules(fn: Callable) -> list[ModuleType]:
    """The modules whose code ``fn`` can run, through whatever they import from each other."""
    names = fn.__code__.co_names if fn.__module__ == __name__ else vars(sys.modules[fn.__module__])
    left = [_home(fn.__globals__.get(name)) for name in names] + [_home(fn)]
    found: dict[str, ModuleType] = {}
    while left:
        module = left.pop()
        if module is None or module.__name__ in found or module.__name__ == __name__:
            continue
        found[module.__name__] = module
        left += [_home(value) for value in vars(module).values()]
    return [found[name] for name in sorted(found)]


def _code_fingerprint(step: Step) -> str:
    fn = getattr(step.build, "__wrapped__", step.build)
    source = [inspect.getsource(fn), *map(inspect.getsource, _reached_modules(fn))]
    return hashlib.sha256("|".join([flightlens.__version__, fn.__qualname__, *source]).encode()).hexdigest()


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files of a Parquet table: paths, sizes and modification times.

    Spark lists the files without reading them and returns one aggregate row,
    so the file list never comes to the driver.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("path").alias("file_path"), F.col("length").alias("file_size"),
                     F.col("modificationTime").alias("file_modification_time")))
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("file_path", "file_size", "file_modification_time")
                          .cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha256(f"{path}|{row['n']}|{row['h']}".encode()).hexdigest()


MANIFEST_SCHEMA = "table_name string, fingerprint string, path string, run_id string"


def completed_outputs(spark: SparkSession, out_dir: str) -> dict[tuple[str, str], str]:
    """Completed outputs recorded under ``out_dir``: (table, fingerprint) to path.

    A step records its entry only after its output is fully written, so an
    interrupted write has no entry and is never reused.
    """
    try:
        entries = (spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
                   .parquet(f"{out_dir}/_manifest").collect())
    except AnalysisException:
        return {}
    return {(e.table_name, e.fingerprint): e.path for e in sorted(entries, key=lambda e: e.path)}


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def record_output(spark: SparkSession, out_dir: str, name: str, digest: str, path: str, run_id: str) -> None:
    entry = spark.createDataFrame([(name, digest, path, run_id)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("error").parquet(f"{out_dir}/_manifest/{name}-{digest}-{run_id}")


@dataclass
class Output:
    name: str
    fingerprint: str
    path: str
    status: str


class StopRun(Exception):
    """Raised to stop a run after a number of steps (used to rehearse restarts)."""


def _waves(steps: list[Step]) -> list[list[Step]]:
    """Steps grouped so that every step's inputs come from earlier groups."""
    done = set(FEED_TABLES)
    left = list(steps)
    waves = []
    while left:
        ready = [s for s in left if all(i in done for i in s.inputs)]
        if not ready:
            raise ValueError(f"unresolvable inputs: {[s.name for s in left]}")
        waves.append(ready)
        done.update(s.name for s in ready)
        left = [s for s in left if s not in ready]
    return waves


def _failed_checks(spark: SparkSession, steps: list[Step], paths: dict[str, str]) -> dict[str, list[str]]:
    """For each output the failed feed checks, as ``report.check``, that it or an output it reads depends on."""
    failed: dict[str, list[str]] = {}
    for report in {s.report for s in steps if s.report in paths}:
        checks = spark.read.parquet(paths[report]).where("failed").select("check_name").collect()  # a row per check
        failed[report] = [f"{report}.{c.check_name}" for c in checks]
    for wave in _waves(steps):
        for step in wave:
            behind = [*step.inputs, *([step.report] if step.report else [])]
            own = failed.get(step.name, [])
            failed[step.name] = sorted({*own, *(check for name in behind for check in failed.get(name, []))})
    return failed


def run_batch(spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS,
              steps: list[Step] | None = None, stop_after: int | None = None,
              parallelism: int = 4) -> DataFrame:
    """Build every output of the batch run into ``out_dir``; return a manifest.

    The manifest has one row per output: ``table_name``, ``fingerprint``,
    ``path``, ``status`` (``computed`` or ``reused``), ``rows`` and
    ``failed_checks``, the failed feed checks behind an empty or incomplete
    output. Steps whose inputs are ready run as concurrent Spark jobs (up to
    ``parallelism`` at a time), wave after wave in dependency order. With
    ``stop_after`` the run stops (raising ``StopRun``) once that many steps
    have been computed, as an interrupted run would.
    """
    steps = steps or STEPS
    run_id = new_run_id()
    prints: dict[str, str] = {t: files_fingerprint(spark, table_path(data_dir, t)) for t in FEED_TABLES}
    paths: dict[str, str] = {t: table_path(data_dir, t) for t in FEED_TABLES}
    outputs: dict[str, Output] = {}
    computed = 0

    done = completed_outputs(spark, out_dir)

    def plan(step: Step) -> tuple[Step, str, str | None]:
        digest = hashlib.sha256("|".join([step.name, _code_fingerprint(step), repr(settings),
                                          *[prints[i] for i in step.inputs]]).encode()).hexdigest()[:24]
        return step, digest, done.get((step.name, digest))

    def build(step: Step, digest: str) -> str:
        inputs = [spark.read.parquet(paths[i]) for i in step.inputs]
        target = f"{out_dir}/{step.name}/{digest}-{run_id}"
        step.build(*inputs, settings=settings).write.mode("error").parquet(target)
        record_output(spark, out_dir, step.name, digest, target, run_id)
        return target

    for wave in _waves(steps):
        planned = [plan(step) for step in wave]
        todo = [(step, digest) for step, digest, existing in planned if not existing]
        stopping = stop_after is not None and computed + len(todo) > stop_after
        if stopping:
            todo = todo[:stop_after - computed]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            built = dict(zip([s.name for s, _ in todo], pool.map(lambda sd: build(*sd), todo)))
        computed += len(built)
        if stopping:
            raise StopRun(f"stopped after {computed} computed steps")
        for step, digest, existing in planned:
            status = "reused" if existing else "computed"
            outputs[step.name] = Output(step.name, digest, existing or built[step.name], status)
            prints[step.name] = digest
            paths[step.name] = outputs[step.name].path
    ordered = [outputs[s.name] for s in steps]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(lambda o: spark.read.parquet(o.path).count(), ordered))
    failed = _failed_checks(spark, steps, paths)
    rows = [(o.name, o.fingerprint, o.path, o.status, n, failed[o.name]) for o, n in zip(ordered, counts)]
    return spark.createDataFrame(
        rows, "table_name string, fingerprint string, path string, status string, rows bigint, "
        "failed_checks array<string>")


def standing_dir(spark: SparkSession, data_dir: str) -> str:
    """The output folder that repeated runs over ``data_dir`` share."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/flightlens/batch/{digest}"
