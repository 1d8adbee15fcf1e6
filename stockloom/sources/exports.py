"""Export tables to stable paths that external tools can read without knowing the warehouse layout."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stockloom.session import run_in_parallel
from stockloom.sources.filesystem import SharedPath, TemporaryFolder
from stockloom.sources.text_files import WRITE_OPTIONS

# Files with multiline records are not splittable, so cap the rows per file to keep reads parallel.
ROWS_PER_TEXT_FILE = 1_000_000

REPLACED_FOLDER = "_replaced"
_OWNER_MARKER = "_stockloom_exports"


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    export_dir: str,
    file_format: str = "parquet",
) -> None:
    """Export each table to ``export_dir/NAME``, replacing any previous export.

    All tables are written to a staging directory and then renamed into place, so readers never see a partial write.
    If a rename fails, earlier renames are rolled back, leaving the exported tables unchanged. Previous exports move
    to ``export_dir/_replaced`` for cleanup by a retention policy. Raises ``FileExistsError`` if a target directory
    exists but was not created by an export.
    """
    marker_dir = SharedPath(spark, f"{export_dir}/{_OWNER_MARKER}")
    targets = {name: SharedPath(spark, f"{export_dir}/{name}") for name in tables}
    if unmanaged := [
        name
        for name, target in targets.items()
        if target.exists() and name not in marker_dir.children()
    ]:
        raise FileExistsError(
            f"{export_dir} already holds {', '.join(unmanaged)}, which no export has made."
        )

    staging_dir = TemporaryFolder(spark, export_dir, "_draft")
    options = {
        **WRITE_OPTIONS[file_format],
        "maxRecordsPerFile": 0 if file_format == "parquet" else ROWS_PER_TEXT_FILE,
    }
    try:
        writes = {
            name: partial(
                df.write.save, f"{staging_dir.location}/{name}", file_format, **options
            )
            for name, df in tables.items()
        }
        run_in_parallel(spark, writes)
        backup_dir = f"{export_dir}/{REPLACED_FOLDER}/{uuid4().hex}"
        with ExitStack() as rollback:
            for name, target in targets.items():
                if name not in marker_dir.children():
                    SharedPath(spark, f"{marker_dir.location}/{name}").create_text("")
                moves = (
                    [(target.location, f"{backup_dir}/{name}")]
                    if target.exists()
                    else []
                )
                for source, destination in [
                    *moves,
                    (f"{staging_dir.location}/{name}", target.location),
                ]:
                    SharedPath(spark, source).move_to(destination)
                    rollback.callback(SharedPath(spark, destination).move_to, source)
            rollback.pop_all()
    finally:
        staging_dir.remove()
