"""Run multi-stage jobs that can be resumed after an interruption."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from wordvote.jobs.progress import Progress
from wordvote.sources.versions import list_committed_versions, publish


def run_stages(
    spark: SparkSession,
    output_path: str,
    stages: Mapping[str, Callable[[str], None]],
    resume: bool,
) -> Progress:
    """Run the stages in order and publish the directory each one writes as ``output_path/name``.

    All stages of a run share a version number, which ``resume`` uses to skip those already committed
    by an incomplete run. Without ``resume``, or if the last run completed, every stage is rerun.
    """
    committed = {
        name: list_committed_versions(spark, f"{output_path}/{name}") for name in stages
    }
    first_stage_versions, *_, last_stage_versions = committed.values()
    last_run = max(first_stage_versions, default=0)
    version = (
        last_run
        if resume and last_run not in (0, *last_stage_versions)
        else last_run + 1
    )
    progress = Progress()
    for name, write in stages.items():
        if version not in committed[name]:
            publisher = publish(
                spark, f"{output_path}/{name}", overwrite=True, number=version
            )
            with progress.stage(name), publisher as path:
                write(path)
    return progress
