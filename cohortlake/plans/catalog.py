"""Registry of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortlake.charts import jobs as chart_jobs
from cohortlake.cohorts import jobs as cohort_jobs
from cohortlake.diagnoses import jobs as diagnosis_jobs
from cohortlake.genomics import jobs as genomics_jobs
from cohortlake.ingestion import jobs as ingestion_jobs
from cohortlake.labs import jobs as lab_jobs
from cohortlake.medications import jobs as medication_jobs
from cohortlake.models import jobs as model_jobs
from cohortlake.patients import jobs as patient_jobs
from cohortlake.plans import build
from cohortlake.quality import jobs as quality_jobs
from cohortlake.streaming import jobs as streaming_jobs

Job = Callable[..., DataFrame]

_MODULES = (
    build,
    ingestion_jobs,
    patient_jobs,
    lab_jobs,
    diagnosis_jobs,
    medication_jobs,
    genomics_jobs,
    cohort_jobs,
    quality_jobs,
    chart_jobs,
    streaming_jobs,
    model_jobs,
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: functions defined in a job module that take ``spark`` first."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and next(iter(inspect.signature(member).parameters)) == "spark"
    }


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
