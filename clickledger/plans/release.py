"""Write-audit-publish releases: promote newly built marts only if their data tests pass."""

from dataclasses import asdict, dataclass

from pyspark.sql import Row

from clickledger.plans.build import Project
from clickledger.quality.checks import STANDARD_SUITE, Suite, run_checks
from clickledger.storage.warehouse import MART_COLUMNS, Draft, Warehouse

_STATUS_FILE = "_release.json"


@dataclass(frozen=True)
class ReleaseStatus:
    """The numbers of the last attempted release (``offered``) and the live one (``served``)."""

    offered: int = 0
    served: int | None = None

    @property
    def stale(self) -> bool:
        """Whether the served release differs from the last attempted one."""
        return self.served != self.offered


@dataclass(frozen=True)
class Release:
    """A release attempt, with one ``run_checks`` result row per test."""

    number: int
    tests: list[Row]

    @property
    def failed_tests(self) -> list[Row]:
        """The tests that block the release."""
        return [test for test in self.tests if not test.passed]

    @property
    def promoted(self) -> bool:
        """Whether the release passed all tests and was published."""
        return not self.failed_tests


def get_release_status(warehouse: Warehouse) -> ReleaseStatus:
    """Return the warehouse's release status, or the default if none has been recorded."""
    status_file = warehouse.folder / _STATUS_FILE
    return (
        ReleaseStatus(**status_file.read_json())
        if status_file.exists()
        else ReleaseStatus()
    )


def build_and_promote_release(
    project: Project, suite: Suite = STANDARD_SUITE
) -> Release:
    """Build the project in a temporary directory and promote all three marts if the tests pass.

    The attempt is recorded first, so the served release is reported as stale if the candidate is
    rejected, or if the build raises or is killed.
    """
    warehouse = project.warehouse
    with warehouse.change() as draft:
        previous_status = get_release_status(warehouse)
        release_number = previous_status.offered + 1
        _set_status(draft, ReleaseStatus(release_number, previous_status.served))
    with warehouse.change() as draft, warehouse.folder.temporary_child(
        "_candidate"
    ) as temp_dir:
        candidate = project.building_in(Warehouse(project.spark, temp_dir.path))
        candidate.build(only=MART_COLUMNS).raise_for_failures()
        models = {name: candidate.as_built(name) for name in suite}
        test_results = (
            run_checks(models, suite).collect() if any(suite.values()) else []
        )
        release = Release(release_number, test_results)
        if release.promoted:
            for mart in MART_COLUMNS:
                (temp_dir / mart).move_to(draft.place(mart))
            project.save(draft)
            _set_status(draft, ReleaseStatus(release_number, release_number))
    return release


def _set_status(draft: Draft, status: ReleaseStatus) -> None:
    draft.place(_STATUS_FILE).write_json(asdict(status))
