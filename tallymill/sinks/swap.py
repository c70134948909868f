"""Crash-safe replacement of a directory or a subset of its partitions."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tallymill import storage


@dataclass(frozen=True)
class FolderSwap:
    """Stages new data next to ``folder`` and commits it by renaming it into place.

    Replaced data is never deleted. It is archived in the sibling directory ``_NAME/replaced/TIME``,
    where a storage retention policy can expire it. Planned renames are recorded in a manifest
    before the first one runs, so that `finish` can complete them after a crash.
    """

    spark: SparkSession
    folder: str

    @property
    def side_folder(self) -> str:
        """The hidden sibling directory, which persists across swaps."""
        parent, name = self.folder.rsplit("/", 1)
        return f"{parent}/_{name}"

    @property
    def is_unfinished(self) -> bool:
        """Whether a swap has started but not completed."""
        return bool(storage.read_metadata(self.spark, self._note))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging path and delete it on exit, unless a swap is still pending."""
        self.finish()
        swap_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_path = f"{self.side_folder}/staged/{swap_id}"
        try:
            yield staging_path
        finally:
            if not self.is_unfinished:
                file_system, path = storage.resolve_hadoop_path(
                    self.spark, staging_path
                )
                file_system.delete(path, True)

    def publish(self, staging_path: str, depth: int = 0) -> None:
        """Commit the whole staging directory, or only its subdirectories ``depth`` levels down."""
        subpaths = [""]
        for _ in range(depth):
            subpaths = [
                f"{subpath}/{name}"
                for subpath in subpaths
                for name in self._names(staging_path + subpath)
            ]
        name = staging_path.rsplit("/", 1)[1]
        storage.write_metadata(
            self.spark, self._note, {"name": name, "parts": subpaths}
        )
        self.finish()

    def finish(self) -> None:
        """Apply any pending renames from the manifest. Only the writer may call this."""
        if not (manifest := storage.read_metadata(self.spark, self._note)):
            return
        for subpath in manifest["parts"]:
            staging_path = f"{self.side_folder}/staged/{manifest['name']}{subpath}"
            if storage.exists(self.spark, staging_path):
                if storage.exists(self.spark, self.folder + subpath):
                    archive_path = (
                        f"{self.side_folder}/replaced/{manifest['name']}{subpath}"
                    )
                    storage.rename(self.spark, self.folder + subpath, archive_path)
                storage.rename(self.spark, staging_path, self.folder + subpath)
        storage.write_metadata(self.spark, self._note, {})

    @property
    def _note(self) -> str:
        return f"{self.side_folder}/swap.json"

    def _names(self, folder: str) -> Sequence[str]:
        return storage.list_names(self.spark, folder)
