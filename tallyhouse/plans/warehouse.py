"""Output paths for the jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Warehouse:
    """The standard directory layout under a warehouse root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def objects(self) -> str:
        return f"{self.root}/objects"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def index(self) -> str:
        return f"{self.root}/index"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"
