"""The run ledger: one config per site, stage and day, and one logged run per attempt."""

from enum import Enum

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"


class Job(Enum):
    """A job type tracked in the ledger, with its process type and config name prefix."""

    def __init__(self, process_type: str, prefix: str) -> None:
        self.process_type = process_type
        self.prefix = prefix


class Stage(Job):
    """Daily pipeline stages, in execution order."""

    EXTRACT = "extract", "EXT"
    LAND = "load_staging", "LOD_STG"
    TRANSFORM = "transform", "TRF_STG"
    PUBLISH = "load_warehouse", "LOD_DW"


class MaintenanceJob(Job):
    """Maintenance jobs that run on demand."""

    IMPORT = "import_star", "IMP"
    PUBLISH_MERGES = "publish_merges", "MRG_DW"
    PROMOTE = "promote_column", "PRM"
    WITHDRAW = "withdraw_rows", "WDR"
