"""Read the exported tables and load them as the dashboard's data model."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from jobloom.distribute import run_concurrently
from jobloom.model import Model
from jobloom.operators.integrity import require_unique
from jobloom.plans import workspace as outputs
from jobloom.plans.workspace import Workspace
from jobloom.schemas import EXPORTS


def read_exports(workspace: Workspace) -> dict[str, DataFrame]:
    """Read all nine exported tables with their declared schemas. A header mismatch is an error."""
    return {name: workspace.export(name) for name in EXPORTS}


def build_export_manifest(workspace: Workspace) -> DataFrame:
    """Return each exported table's header, path and two control totals computed from its files."""
    entries = (
        df.select(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("header"),
            count("*").alias("row_count"),
            (F.sum("job_count") if "job_count" in df.columns else lit(None))
            .cast("long")
            .alias("job_count_total"),
            lit(workspace.path(outputs.EXPORTS, name)).alias("path"),
        )
        for name, df in read_exports(workspace).items()
    )
    return reduce(DataFrame.unionByName, entries)


def load_dashboard_model(workspace: Workspace) -> Model:
    """Load the exported jobs, skills and job-skill pairs, validating that job and skill ids are unique."""
    tables = read_exports(workspace)
    run_concurrently(
        workspace.spark,
        jobs=partial(require_unique, tables["jobs"], "job_id", "jobs"),
        skills=partial(require_unique, tables["skills"], "skill_id", "skills"),
    )
    return Model(tables["jobs"], tables["skills"], tables["job_skills"].drop("skill"))
