"""Run the full study as a single resumable pipeline."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridegap import defaults, filesystem
from ridegap.jobs import bus, candidates, demand, subway
from ridegap.jobs.reporting import log
from ridegap.operators import gaps, trips
from ridegap.session import run_concurrently
from ridegap.sources.delimited import scan_result_csv
from ridegap.sources.inputs import BUS_TABLES, OPTIONAL_BUS_TABLES
from ridegap.study import Study

# Written last to a stage's directory. Holds a manifest of the stage's settings, input files and output files.
SUCCESS_MARKER = "_FINISHED"

_STAGE_INPUTS = {
    "demand": ("taxi_trips", "lookup"),
    "routes": ("polygons", *BUS_TABLES, *OPTIONAL_BUS_TABLES),
    "stations": ("polygons", "lookup", "stops"),
}


def _build_manifest(spark: SparkSession, folder: str, settings: list) -> str:
    file_sizes = {
        file.name: file.size for file in filesystem.glob(spark, f"{folder}/part-*")
    }
    return json.dumps({"settings": settings, "files": file_sizes})


def _run_stage(
    spark: SparkSession,
    folder: str,
    settings: list,
    write_fn: Callable[[str], object],
    resume: bool,
) -> str:
    """Run a stage and return its manifest. With ``resume``, skip the stage if its saved manifest still matches."""
    marker_path = f"{folder}/{SUCCESS_MARKER}"
    if resume and filesystem.exists(spark, marker_path):
        manifest = filesystem.read_text(spark, marker_path)
        if manifest == _build_manifest(spark, folder, settings):
            log.info("%s is finished already", folder)
            return manifest
    write_fn(folder)
    manifest = _build_manifest(spark, folder, settings)
    filesystem.publish_text(spark, marker_path, manifest)
    return manifest


def run(
    study: Study,
    output_dir: str,
    outlier_pct: float = 0.0,
    top_n: int = defaults.TOP_N,
    strict: bool = False,
    resume: bool = True,
) -> DataFrame:
    """Write ``demand``, ``routes``, ``stations`` and ``candidates``, and return one row of control totals.

    :param resume: skip stages that a previous run completed with the same settings and input
        files (compared by name, size and modification time).
    """
    trim_fraction = trips.get_trim_fraction(outlier_pct)
    study.inputs.check_all()

    def run_named_stage(
        name: str, settings: list, write_fn: Callable[[str], object]
    ) -> str:
        input_version = (
            study.inputs.edition(_STAGE_INPUTS[name]) if name in _STAGE_INPUTS else None
        )
        return _run_stage(
            study.spark,
            f"{output_dir}/{name}",
            [repr(study), input_version, *settings],
            write_fn,
            resume,
        )

    independent_stages = [
        partial(
            run_named_stage,
            "demand",
            [str(trim_fraction)],
            partial(demand.publish, study, outlier_pct=outlier_pct),
        ),
        partial(
            run_named_stage,
            "routes",
            [strict],
            partial(bus.publish, study, strict=strict),
        ),
        partial(
            run_named_stage,
            "stations",
            [strict],
            partial(subway.publish, study, strict=strict),
        ),
    ]
    manifests = run_concurrently(study.spark, independent_stages)
    results = candidates.StoredResults(
        study.spark,
        f"{output_dir}/demand",
        f"{output_dir}/routes",
        f"{output_dir}/stations",
    )
    ranked_candidates = results.transit_candidates(top_n)
    run_named_stage(
        "candidates",
        [top_n, *manifests],
        partial(candidates.publish, ranked_candidates),
    )
    stored_candidates = scan_result_csv(
        study.spark, f"{output_dir}/candidates", ranked_candidates.schema
    )
    return gaps.compute_coverage_metrics(
        results.demand,
        results.routes,
        results.stations,
        study.polygons,
        stored_candidates,
    )
