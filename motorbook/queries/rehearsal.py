"""Stage temporary row-for-row copies of warehouse data in the jobs' input formats."""

from __future__ import annotations

from motorbook.files import Files
from motorbook.schemas import CLAIM, FEEDS, POLICY, TableSchema
from motorbook.scratch import create_scratch_folder
from motorbook.session import map_concurrently
from motorbook.sources.csv_files import write_table
from motorbook.sources.serving import ParquetServing
from motorbook.sources.store import Store
from motorbook.sources.topics import FolderTopic
from motorbook.sources.upload_files import UploadFolder
from motorbook.sources.warehouse import Warehouse
from motorbook.sources.zones import Zones


class JobSandbox(Warehouse):
    """A warehouse with scratch space for running jobs. Each method below uses a new location on every call."""

    def location(self, label: str) -> str:
        """Return an unused path in the shared scratch directory."""
        return f"{create_scratch_folder(self.spark, label)}/{label}"

    def store(self) -> Store:
        return Store(self.spark, self.location("store"))

    def empty_topic(self) -> FolderTopic:
        return FolderTopic(self.spark, self.location("topic"))

    def policy_file(self) -> str:
        """Write the policies as CSV with a header and return the path."""
        path = self.location("policies")
        write_table(self.policies(), path, POLICY)
        return path

    def branch_files(self) -> list[str]:
        """Write each branch's claims as CSV with a header and return the paths ordered by source rank."""
        path = self.location("branches")
        write_table(self.claims(), path, CLAIM, split_by=["source_rank"])
        partitions = Files(self.spark).names(path, "source_rank=*")
        if not partitions:
            partitions = ["source_rank=0"]
            write_table(self.claims(), f"{path}/{partitions[0]}", CLAIM)
        return [
            f"{path}/{name}"
            for name in sorted(partitions, key=lambda name: int(name.partition("=")[2]))
        ]

    def zones_with_uploads(self) -> Zones:
        """Create zones with both feeds' uploaded files restored to the raw zone."""
        zones = Zones(self.location("zones"))
        folders = {feed: UploadFolder(self.spark, zones.raw(feed)) for feed in FEEDS}
        map_concurrently(
            self.spark,
            FEEDS,
            lambda feed: folders[feed].restore(self.upload_lines(feed)),
        )
        return zones

    def serving(self, *schemas: TableSchema) -> ParquetServing:
        """Create a serving store, seeding the given tables from the warehouse and leaving the rest empty."""
        serving = ParquetServing(self.spark, self.location("serving"))
        serving.restore({schema: self.served(schema) for schema in schemas})
        return serving
