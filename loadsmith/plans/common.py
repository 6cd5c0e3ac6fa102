"""Shared plumbing for the named jobs: a private warehouse per job run."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from loadsmith.operators.tables import Warehouse
from loadsmith.session import new_scratch


def job_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse whose databases and storage belong to this job run alone.

    Jobs that create targets with fixed names (``readings_main``...) can then
    run side by side in one session, and a rerun starts from empty targets.
    """
    tag = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    return Warehouse(spark, namespace=tag, location=new_scratch(spark, f"wh-{purpose}"))
