"""A versioned folder with exactly one current version at any time."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from terrapanel.errors import InputChangedError, MissingInputError
from terrapanel.sources.folders import Folder

_LOG_DIR = "_log"
_LOG_ENTRY_PATTERN = re.compile(r"\d{10}\.json")


@dataclass(frozen=True)
class Version:
    """An immutable ``folder`` and the metadata (``facts``) published with it."""

    number: int
    folder: Folder
    facts: dict


class VersionedFolder:
    """Stores versions in sibling folders and tracks the current one in a commit log. Assumes a single writer.

    Switching versions only requires an atomic write of one log entry. Readers resolve the latest entry and then read
    a version that no later publish or rollback modifies. An unpublished draft has the same path as the next version,
    which overwrites it.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._log = folder / _LOG_DIR

    def current(self) -> Version | None:
        """Return the current version, or None before the first publish."""
        entry = self._newest()
        return (
            self._version(entry["version"], entry["facts"]) if entry["entry"] else None
        )

    def history(self) -> list[dict]:
        """Return the ``action``, ``version`` and ``facts`` of every log entry, oldest first."""
        return [self._log.read_note(name) for name in self._entry_names()]

    def draft(self, metadata: Mapping) -> Version:
        """Return the next version for the caller to write tables to, overwriting those of an interrupted attempt."""
        return self._version(self._newest()["highest"] + 1, metadata)

    def publish(self, draft: Version) -> None:
        """Commit a fully written draft as the current version."""
        latest = self._newest()
        if draft.number != latest["highest"] + 1:
            raise InputChangedError(
                f"Version {draft.number} of {self._folder.path} has been published meanwhile"
            )
        entry = {
            "version": draft.number,
            "facts": draft.facts,
            "highest": draft.number,
            "replaces": latest["entry"],
        }
        self._append(latest, entry | {"action": "published"})

    def roll_back(self) -> None:
        """Restore the version that the current one replaced. No data is written."""
        latest = self._newest()
        if not latest["replaces"]:
            raise MissingInputError(
                f"{self._folder.path} has no earlier version to go back to"
            )
        previous = self._log.read_note(_format_log_entry_name(latest["replaces"]))
        self._append(
            latest, previous | {"action": "rolled_back", "highest": latest["highest"]}
        )

    def _version(self, number: int, metadata: Mapping) -> Version:
        return Version(number, self._folder / f"version-{number}", dict(metadata))

    def _entry_names(self) -> list[str]:
        return list(filter(_LOG_ENTRY_PATTERN.fullmatch, self._log.names()))

    def _newest(self) -> dict:
        names = self._entry_names()
        return (
            self._log.read_note(names[-1])
            if names
            else {"entry": 0, "highest": 0, "replaces": 0}
        )

    def _append(self, latest: dict, entry: dict) -> None:
        self._log.write_note("next.json", entry | {"entry": latest["entry"] + 1})
        (self._log / "next.json").move_to(
            self._log / _format_log_entry_name(latest["entry"] + 1)
        )


def _format_log_entry_name(number: int) -> str:
    return f"{number:010}.json"
