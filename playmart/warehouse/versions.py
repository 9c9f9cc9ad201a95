"""Track table versions and the folders that store their data.

Files are never overwritten. New data is written to a new folder and committed with a single journal entry, so an
interruption at any point leaves either the old or the new version, and an accidental load or reset never destroys
data written by an earlier application.
"""

from dataclasses import asdict, dataclass, field

from playmart.storage import Folder, ManagedFolder
from playmart.warehouse.journal import Journal, SequentialJournal


@dataclass(frozen=True)
class Version:
    """A table version: the data in ``folder`` plus the ``kept`` partitions, each mapped to its older folder.

    ``origin`` is the number of the version that last replaced or reset the table, and ``note`` holds job metadata
    that must be committed atomically with the data.
    """

    number: int = 0
    origin: int = 0
    folder: str = "version-initial"
    kept: dict[str, str] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    @property
    def folders(self) -> set[str]:
        return {self.folder, *self.kept.values()}


class Versions:
    """Manages the versions under a table's folder.

    Data that this instance wrote and then superseded is deleted one version later, which gives active readers
    time to finish. Everything else is retained until its owner deletes the ``stale_folders``.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._journal = SequentialJournal(Journal(folder.child("_versions")))
        self._own: dict[str, ManagedFolder] = {}
        self._retiring: list[tuple[str, str | None]] = []
        self._latest = Version(**self._journal.latest() or {})

    def current(self) -> Version:
        while entry := self._journal.get(self._latest.number + 1):
            self._latest = Version(**entry)
        return self._latest

    def create_first_folder(self) -> None:
        """Create the initial folder for appends to a new table, unless it already exists."""
        if self._latest.number == 0 and not self._folder.holds(self._latest.folder):
            self.new_folder("initial")

    def new_folder(self, suffix: str | None = None) -> ManagedFolder:
        version_folder = ManagedFolder(self._folder, "version", suffix)
        self._own[version_folder.name] = version_folder
        return version_folder

    def start_afresh(self, version_folder: ManagedFolder) -> None:
        number = self.current().number + 1
        self.publish(Version(number, origin=number, folder=version_folder.name))

    def publish(
        self, version: Version, replaced_partitions: dict[str, str] | None = None
    ) -> None:
        """Commit ``version`` as the current version. Fails if another writer has already used its number."""
        self._journal.put(version.number, asdict(version))
        self.remove_superseded()
        self._retiring = [
            (folder, partition)
            for partition, folder in (replaced_partitions or {}).items()
        ]
        self._retiring += [
            (folder, None) for folder in self._latest.folders - version.folders
        ]
        self._latest = version

    def remove_superseded(self) -> None:
        """Delete data that this instance wrote and then superseded, without waiting for active readers."""
        for folder, partition in self._retiring:
            if folder in self._own:
                (self._own[folder] if partition else self._own.pop(folder)).remove(
                    partition
                )
        self._retiring = []

    def stored_folders(self) -> set[str]:
        return {name for name in self._folder.names() if name.startswith("version-")}

    def stale_folders(self) -> list[str]:
        """Return the paths of superseded versions and partitions, and of uncommitted writes."""
        current = self.current()
        stale = self.stored_folders() - current.folders
        paths = set(current.kept.values())
        for _ in range(
            max((partition.count("=") for partition in current.kept), default=0)
        ):
            paths = {
                f"{path}/{name}"
                for path in paths
                for name in self._folder.child(path).names()
                if "=" in name
            }
        stale |= paths - {
            f"{folder}/{partition}" for partition, folder in current.kept.items()
        }
        return [f"{self._folder.path}/{name}" for name in sorted(stale)]
